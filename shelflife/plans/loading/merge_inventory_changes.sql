SELECT *, NULL::BIGINT AS last_change_id FROM asset_inventory ANTI JOIN inventory_changes USING (uid)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, received_at, is_deleted), change_id AS last_change_id
FROM inventory_changes
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY changed_at DESC, change_id DESC) = 1 AND NOT is_deleted
