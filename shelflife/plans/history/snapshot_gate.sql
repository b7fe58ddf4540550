-- needs: date_rejects
WITH counted AS (
    SELECT DISTINCT snapshot_id, as_of, pull_status,
        (SELECT count(DISTINCT uid) FROM inventory_snapshots i WHERE i.snapshot_id = m.snapshot_id) AS n_assets,
        (SELECT count(*) FROM tracker_snapshots t WHERE t.snapshot_id = m.snapshot_id) AS n_plans,
        (SELECT count(*) FROM date_rejects r WHERE r.snapshot_id = m.snapshot_id AND blocking AND source = 'inventory')
            AS n_bad_inventory_dates,
        (SELECT count(*) FROM date_rejects r WHERE r.snapshot_id = m.snapshot_id AND blocking AND source = 'tracker')
            AS n_bad_tracker_dates
    FROM pull_manifests m
)
SELECT * EXCLUDE (pull_status), CASE
    WHEN pull_status <> 'complete' THEN 'failed'
    WHEN n_bad_inventory_dates + n_bad_tracker_dates > 0 THEN 'refused' ELSE 'good'
END AS verdict
FROM counted
