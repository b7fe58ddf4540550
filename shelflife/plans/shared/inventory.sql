-- Today's inventory, in the shape of an archived pull.
SELECT 0 AS snapshot_id, DATE '2024-06-30' AS as_of, * FROM asset_inventory
