-- needs: pulls
WITH cells AS (
    FROM (SELECT DISTINCT snapshot_id, uid, COLUMNS(* EXCLUDE (snapshot_id, uid))::VARCHAR FROM inventory_snapshots)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_id, uid))))
), steps AS (
    SELECT b.snapshot_id, a.snapshot_id AS previous_id FROM pulls a JOIN pulls b ON b.pull_no = a.pull_no + 1
), earlier AS (
    SELECT s.*, uid, column_name, cell, true AS present FROM steps s JOIN cells c ON c.snapshot_id = s.previous_id
), later AS (
    SELECT s.*, uid, column_name, cell, true AS present FROM steps s JOIN cells USING (snapshot_id)
)
SELECT snapshot_id, uid, previous_id,
    CASE WHEN earlier.present IS NULL THEN 'added' WHEN later.present IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    string_agg(column_name, ',' ORDER BY column_name) FILTER (earlier.present AND later.present) AS changed_columns
FROM earlier FULL JOIN later USING (snapshot_id, previous_id, uid, column_name)
WHERE earlier.cell IS DISTINCT FROM later.cell OR earlier.present IS DISTINCT FROM later.present
GROUP BY 1, 2, 3, 4
