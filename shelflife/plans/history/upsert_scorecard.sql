-- needs: all_inventories as inventory, all_trackers as tracker, snapshot_gate, scorecards
WITH cards AS (
    SELECT snapshot_id, agency, struct_pack(n_datasets, total_rows, fresh_ratio, on_time_ratio, n_overdue) AS figures
    FROM scorecards
), earlier AS (FROM cards WHERE snapshot_id = (SELECT max(snapshot_id) FROM snapshot_gate WHERE verdict = 'good')),
today AS (FROM cards WHERE snapshot_id = -9223372036854775807)
SELECT agency, unnest(coalesce(today.figures, earlier.figures)), CASE
    WHEN earlier.figures IS NULL THEN 'inserted' WHEN today.figures IS NULL THEN 'deleted'
    WHEN earlier.figures IS DISTINCT FROM today.figures THEN 'updated' ELSE 'unchanged'
END AS change_kind
FROM earlier FULL JOIN today USING (agency)
