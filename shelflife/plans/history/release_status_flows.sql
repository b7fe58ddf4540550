-- needs: archived_tracker as tracker, pulls, plans
WITH states AS (
    SELECT pull_no, u_id, release_status, plan_at FROM plans JOIN pulls USING (snapshot_id) WHERE u_id IS NOT NULL
)
SELECT snapshot_id, coalesce(earlier.release_status, 'absent') AS from_status,
    coalesce(later.release_status, 'absent') AS to_status, count(*) AS n_plans,
    count(*) FILTER (later.plan_at > earlier.plan_at) AS n_postponed
FROM (SELECT * REPLACE (pull_no + 1 AS pull_no) FROM states) earlier
FULL JOIN states later USING (pull_no, u_id)
JOIN pulls USING (pull_no)
WHERE pull_no > 1 GROUP BY 1, 2, 3
