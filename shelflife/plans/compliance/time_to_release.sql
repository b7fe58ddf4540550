-- needs: plans
WITH waits AS (
    SELECT planner AS agency, released_at IS NOT NULL AS is_out,
        if(is_out, greatest(delay_days, 0), floor(date_diff('microsecond', plan_at, as_of::TIMESTAMP) / 86400e6))::INT
            AS wait_days
    FROM plans WHERE plan_at <= as_of::TIMESTAMP AND (released_at IS NOT NULL OR release_status <> 'Released')
), steps AS (
    SELECT agency, wait_days,
        (SELECT count(*) FROM waits o WHERE o.agency = w.agency AND o.wait_days >= w.wait_days) AS n_at_risk,
        count(*) AS n_released
    FROM waits w WHERE is_out GROUP BY agency, wait_days
)
SELECT *, product(1 - n_released / n_at_risk) OVER (PARTITION BY agency ORDER BY wait_days) AS share_waiting FROM steps
