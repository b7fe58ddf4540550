-- needs: snapshot_gate
WITH ids AS (
    SELECT snapshot_id FROM pull_manifests
    UNION SELECT snapshot_id FROM inventory_snapshots
    UNION SELECT snapshot_id FROM tracker_snapshots
), judged AS (
    SELECT snapshot_id, as_of, CASE
            WHEN as_of IS NULL THEN 'unannounced'
            WHEN as_of > DATE '2024-05-31' THEN 'recent'
            WHEN snapshot_id IN (
                SELECT max(snapshot_id) FROM snapshot_gate WHERE verdict = 'good' GROUP BY year(as_of), month(as_of)
            ) THEN 'monthly'
            ELSE 'expired'
        END AS outcome,
        (SELECT count(DISTINCT uid) FROM inventory_snapshots i WHERE i.snapshot_id = ids.snapshot_id) AS n_listed,
        (SELECT count(*) FROM tracker_snapshots t WHERE t.snapshot_id = ids.snapshot_id) AS n_tracked
    FROM ids LEFT JOIN snapshot_gate USING (snapshot_id)
)
SELECT snapshot_id, as_of, outcome, if(outcome = 'expired', 0, n_listed) AS n_inventory_rows,
    if(outcome = 'expired', 0, n_tracked) AS n_tracker_rows,
    if(outcome = 'expired', n_listed + n_tracked, 0) AS n_removed
FROM judged
