-- The archived inventories, and today's as one more pull under an id that no pull has.
-- needs: archived_inventory
FROM archived_inventory
UNION ALL BY NAME
SELECT -9223372036854775807 AS snapshot_id, DATE '2024-06-30' AS as_of, * FROM asset_inventory
