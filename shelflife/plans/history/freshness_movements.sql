-- needs: archived_inventory as inventory, pulls, verdicts
WITH assessed AS (SELECT v.*, pull_no FROM verdicts v JOIN pulls USING (snapshot_id)),
moves AS (
    SELECT greatest(here.pull_no, here.pull_no + step) AS pull_no, here.agency, step = -1 AS is_gain, CASE
        WHEN there.uid IS NULL THEN 'coverage_changed'
        WHEN there.agency <> here.agency THEN 'owner_changed'
        WHEN there.frequency <> here.frequency THEN 'frequency_changed'
        WHEN there.last_updated IS NULL OR here.last_updated IS NULL THEN 'date_lost_or_found'
        WHEN is_gain THEN 'updated' ELSE 'aged'
    END AS cause
    FROM (SELECT *, unnest([-1, 1]) AS step FROM assessed WHERE fresh = 'Yes') here
    LEFT JOIN assessed there ON there.uid = here.uid AND there.pull_no = here.pull_no + step
    WHERE (there.fresh = 'Yes' AND there.agency = here.agency) IS NOT TRUE
)
SELECT snapshot_id, agency, cause, count(*) FILTER (is_gain) AS n_gained, count(*) FILTER (NOT is_gain) AS n_lost
FROM moves JOIN pulls USING (pull_no) WHERE pull_no > 1 GROUP BY 1, 2, 3
