-- needs: matched_plans
SELECT month_end AS as_of, agency, count(*) AS n_due, count(*) FILTER (on_time) AS n_on_time,
    count(*) FILTER (overdue) AS n_overdue, n_on_time / n_due AS on_time_ratio
FROM matched_plans, (SELECT last_day(DATE '2023-07-01' + to_months(n)) AS month_end FROM range(12) months(n))
WHERE agency IS NOT NULL AND plan_at > (month_end - 365)::TIMESTAMP AND plan_at <= month_end::TIMESTAMP
GROUP BY 1, 2
