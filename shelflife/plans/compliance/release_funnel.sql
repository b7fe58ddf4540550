-- needs: plans, datasets
WITH entered AS (
    SELECT coalesce(nullif(agency, ''), 'Not filled out') AS planner,
        coalesce(release_status IN ('Released', 'Scheduled for release', 'Under Review'), false) AS is_live
    FROM release_tracker
)
SELECT planner AS agency, outcome, count(*) AS n_rows
FROM (
    SELECT planner, 'excluded_status' AS outcome FROM entered WHERE NOT is_live
    UNION ALL
    SELECT planner, 'duplicate' FROM (SELECT planner FROM entered WHERE is_live EXCEPT ALL SELECT planner FROM plans)
    UNION ALL
    SELECT planner, CASE
        WHEN plan_at IS NULL THEN 'no_plan_date'
        WHEN plan_at > as_of::TIMESTAMP THEN 'not_yet_due'
        WHEN plan_at <= (as_of - 365)::TIMESTAMP THEN 'too_old'
        WHEN release_status = 'Scheduled for release' OR u_id IN (SELECT uid FROM datasets) THEN 'counted'
        ELSE 'not_a_counted_asset'
    END FROM plans
)
GROUP BY 1, 2
