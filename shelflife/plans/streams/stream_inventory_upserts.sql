-- needs: merge_inventory_changes
SELECT m.* EXCLUDE (last_change_id), changed_at AS last_changed_at
FROM merge_inventory_changes m
LEFT JOIN (SELECT DISTINCT change_id, changed_at FROM inventory_changes) ON change_id = last_change_id
