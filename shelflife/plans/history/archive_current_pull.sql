SELECT DISTINCT snapshot_id, as_of, pull_status,
    (SELECT count(DISTINCT uid) FROM inventory_snapshots i WHERE i.snapshot_id = m.snapshot_id) AS n_inventory_rows,
    (SELECT count(*) FROM tracker_snapshots t WHERE t.snapshot_id = m.snapshot_id) AS n_tracker_rows
FROM pull_manifests m
UNION ALL
SELECT coalesce(max(snapshot_id), 0) + 1, DATE '2024-06-30', 'complete',
    (SELECT count(*) FROM asset_inventory), (SELECT count(*) FROM release_tracker)
FROM (
    SELECT snapshot_id FROM pull_manifests
    UNION SELECT snapshot_id FROM inventory_snapshots
    UNION SELECT snapshot_id FROM tracker_snapshots
)
