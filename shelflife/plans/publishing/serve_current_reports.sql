-- needs: snapshot_gate, datasets, due, scorecards
WITH kept AS (SELECT snapshot_id, as_of FROM snapshot_gate WHERE verdict = 'good' ORDER BY snapshot_id DESC LIMIT 3),
places AS (
    SELECT 'edition' AS place, * FROM kept
    UNION ALL SELECT 'current', * FROM kept WHERE snapshot_id = (SELECT max(snapshot_id) FROM kept)
), listed AS (
    SELECT snapshot_id, unnest(['citywide', 'dates']) AS table_name FROM kept
    UNION ALL SELECT snapshot_id, 'agency' FROM scorecards
    UNION ALL SELECT snapshot_id, 'datasets' FROM datasets
    UNION ALL SELECT snapshot_id, 'datasets' FROM due ANTI JOIN datasets USING (snapshot_id, uid)
    UNION ALL SELECT snapshot_id, 'datasets_not_released' FROM due WHERE overdue
    UNION ALL SELECT snapshot_id, 'dates' FROM inventory WHERE uid IN ('meta-inv1', 'meta-trk1')
), named AS (
    SELECT *, unnest(['citywide', 'agency', 'datasets', 'datasets_not_released', 'dates']) AS table_name FROM places
)
SELECT place, snapshot_id, table_name, as_of,
    (SELECT count(*) FROM listed l WHERE l.snapshot_id = n.snapshot_id AND l.table_name = n.table_name) AS n_rows
FROM named n
