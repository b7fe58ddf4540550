-- needs: plans
WITH arrivals AS (
    SELECT uid AS u_id, min(changed_at) AS arrived_at
    FROM inventory_changes WHERE NOT is_deleted AND type IN ('dataset', 'filter', 'map') GROUP BY uid
)
SELECT u_id, agency, plan_at, arrived_at,
    floor(date_diff('microsecond', plan_at, arrived_at) / 86400e6)::INT AS delay_days,
    CASE WHEN arrived_at IS NULL THEN 'waiting' WHEN plan_at IS NULL THEN 'undated'
        WHEN arrived_at < plan_at + INTERVAL 14 DAY THEN 'on_time' ELSE 'late' END AS outcome
FROM plans ANTI JOIN asset_inventory ON uid = u_id LEFT JOIN arrivals USING (u_id)
WHERE release_status = 'Scheduled for release' AND u_id IS NOT NULL
