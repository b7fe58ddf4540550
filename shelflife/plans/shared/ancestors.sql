-- Each asset with itself and with every asset that its parent links lead to, at the first visit.
WITH RECURSIVE walk AS (
    SELECT uid, uid AS ancestor, parent_uid AS next_uid, 0 AS steps, [uid] AS seen FROM asset_inventory
    UNION ALL
    SELECT w.uid, p.uid, p.parent_uid, steps + 1, list_append(seen, p.uid)
    FROM walk w JOIN asset_inventory p ON p.uid = w.next_uid
    WHERE NOT list_contains(seen, p.uid)
)
SELECT uid, ancestor, next_uid, steps FROM walk
