-- The inventory at the end of the change feed.
-- needs: merge_inventory_changes
SELECT 0 AS snapshot_id, DATE '2024-07-14' AS as_of, * FROM merge_inventory_changes
