-- needs: plans
SELECT planner AS agency,
    CASE WHEN age IS NULL THEN 'undated' WHEN age < -90 THEN 'later' WHEN age <= -1 THEN 'next_90_days'
        WHEN age <= 29 THEN '0_29' WHEN age <= 89 THEN '30_89' WHEN age <= 179 THEN '90_179'
        WHEN age <= 364 THEN '180_364' ELSE '365_plus' END AS age_band,
    count(*) AS n_plans, min(plan_at)::DATE AS oldest_plan_date
FROM (SELECT *, floor(date_diff('microsecond', plan_at, as_of::TIMESTAMP) / 86400e6) AS age FROM plans)
WHERE release_status = 'Scheduled for release' GROUP BY 1, 2
