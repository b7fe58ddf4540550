-- needs: plans
SELECT planner AS agency, count(*) AS n_plans, count(*) FILTER (slip > 0) AS n_postponed,
    count(*) FILTER (slip < 0) AS n_advanced, quantile_disc(slip, 0.5) FILTER (slip > 0) AS median_slip_days,
    quantile_disc(slip, 0.9) FILTER (slip > 0) AS p90_slip_days,
    count(*) FILTER (on_time AND released_at >= original_at + INTERVAL 14 DAY) AS n_saved_by_delay
FROM (SELECT *, floor(date_diff('microsecond', original_at, plan_at) / 86400e6)::INT AS slip FROM plans)
WHERE slip IS NOT NULL GROUP BY 1
