WITH used AS (
    SELECT DISTINCT change_id, changed_at, uid, unnest(['type', 'frequency']) AS field,
        unnest([type, update_updatefrequency]) AS label
    FROM inventory_changes WHERE NOT is_deleted
), known AS (
    SELECT 'type' AS field, type AS label FROM asset_inventory
    UNION SELECT 'frequency', update_updatefrequency FROM asset_inventory
    UNION SELECT 'frequency', frequency_label FROM cadence_rules
)
SELECT field, label, count(*) AS n_changes, count(DISTINCT uid) AS n_assets, min(changed_at) AS first_changed_at,
    first(uid ORDER BY changed_at, change_id) AS first_uid
FROM used ANTI JOIN known USING (field, label) WHERE label IS NOT NULL GROUP BY field, label
