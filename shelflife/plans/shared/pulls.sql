-- The complete pulls, numbered in order.
SELECT *, row_number() OVER (ORDER BY snapshot_id) AS pull_no
FROM (SELECT DISTINCT snapshot_id, as_of FROM pull_manifests WHERE pull_status = 'complete')
