-- needs: moments
WITH facts AS (
    SELECT u_id, release_status AS status, u_id IN (SELECT uid FROM asset_inventory) AS listed,
        moment IS NOT NULL AS dated, count(DISTINCT release_status) OVER (PARTITION BY u_id) > 1 AS mixed
    FROM release_tracker LEFT JOIN moments ON text = release_date WHERE u_id IS NOT NULL
)
SELECT u_id, issue, count(*) AS n_rows
FROM (
    SELECT u_id, 'released_not_listed' AS issue FROM facts WHERE status = 'Released' AND NOT listed
    UNION ALL SELECT u_id, 'scheduled_but_listed' FROM facts WHERE status = 'Scheduled for release' AND listed
    UNION ALL SELECT u_id, 'removed_but_listed' FROM facts WHERE status = 'Removed from the portal' AND listed
    UNION ALL SELECT u_id, 'released_without_date' FROM facts WHERE status = 'Released' AND NOT dated
    UNION ALL SELECT u_id, 'scheduled_with_date' FROM facts WHERE status = 'Scheduled for release' AND dated
    UNION ALL SELECT u_id, 'mixed_statuses' FROM facts WHERE mixed
)
GROUP BY u_id, issue
