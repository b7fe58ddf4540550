-- The inventory of the raw pull: the last accepted record of each uid.
-- needs: typed_records
SELECT 0 AS snapshot_id, DATE '2024-06-26' AS as_of, * FROM typed_records
QUALIFY record_id = max(record_id) OVER (PARTITION BY uid)
