-- The unreadable dates of each pull, and whether they block it.
-- needs: inventory, tracker, moments, datasets
FROM (
    SELECT snapshot_id, 'inventory' AS source, i.uid, 'last_data_updated_date' AS column_name,
        last_data_updated_date AS bad_text, d.uid IS NOT NULL AS blocking
    FROM inventory i LEFT JOIN datasets d USING (snapshot_id, uid)
    UNION ALL
    SELECT snapshot_id, 'tracker', u_id, unnest(['original_plan_date', 'latest_plan_date', 'release_date']),
        unnest([original_plan_date, latest_plan_date, release_date]),
        coalesce(release_status IN ('Released', 'Scheduled for release', 'Under Review'), false)
    FROM tracker
)
ANTI JOIN moments ON text = bad_text
WHERE trim(bad_text, ' ') <> ''
