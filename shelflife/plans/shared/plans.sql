-- The live tracker rows of each pull: the earliest release per asset, and all rows without an asset id.
-- needs: tracker, moments
SELECT snapshot_id, as_of, u_id, agency, dataset, dataset_description AS description, release_status,
    o.moment AS original_at, p.moment AS plan_at, r.moment AS released_at,
    floor(date_diff('microsecond', p.moment, r.moment) / 86400e6)::INT AS delay_days,
    coalesce(delay_days < 14, false) AS on_time,
    CASE WHEN NOT json_valid(url1) THEN 'NA'
        WHEN len(json_keys(url1)) > 0 THEN (url1 ->> '$.*')[1] ELSE 'NA' END AS url,
    coalesce(nullif(agency, ''), 'Not filled out') AS planner
FROM tracker
LEFT JOIN moments o ON o.text = original_plan_date
LEFT JOIN moments p ON p.text = latest_plan_date
LEFT JOIN moments r ON r.text = release_date
WHERE release_status IN ('Released', 'Scheduled for release', 'Under Review')
QUALIFY u_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY snapshot_id, u_id
    ORDER BY r.moment, p.moment, o.moment, release_status, agency, dataset, dataset_description, url1
)
