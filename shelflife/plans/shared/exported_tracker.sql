-- The tracker of the raw pull.
-- needs: ingest_tracker_pages
SELECT 0 AS snapshot_id, DATE '2024-06-26' AS as_of, * FROM ingest_tracker_pages
