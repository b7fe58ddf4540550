-- needs: snapshot_gate, scorecards
WITH good AS (
    SELECT snapshot_id, as_of, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_id
    FROM snapshot_gate WHERE verdict = 'good'
)
SELECT s.snapshot_id, as_of, s.agency, s.n_datasets, s.total_rows, s.fresh_ratio, s.on_time_ratio, s.n_overdue,
    s.fresh_ratio - p.fresh_ratio AS fresh_change, s.n_overdue - p.n_overdue AS overdue_change
FROM scorecards s JOIN good USING (snapshot_id)
LEFT JOIN scorecards p ON p.snapshot_id = previous_id AND p.agency = s.agency
