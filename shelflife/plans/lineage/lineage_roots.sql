-- needs: ancestors
WITH ends AS (FROM ancestors QUALIFY steps = max(steps) OVER (PARTITION BY uid)),
loops AS (
    SELECT e.uid, min(member.ancestor) AS least_uid
    FROM ends e JOIN ancestors entry ON entry.uid = e.uid AND entry.ancestor = e.next_uid
    JOIN ancestors member ON member.uid = e.uid AND member.steps >= entry.steps
    GROUP BY e.uid
)
SELECT uid, coalesce(least_uid, ancestor) AS root_uid, if(least_uid IS NULL, steps, NULL) AS depth, CASE
    WHEN next_uid IS NULL THEN 'rooted' WHEN least_uid IS NULL THEN 'broken'
    WHEN next_uid = uid THEN 'in_loop' ELSE 'below_loop'
END AS lineage
FROM ends LEFT JOIN loops USING (uid)
