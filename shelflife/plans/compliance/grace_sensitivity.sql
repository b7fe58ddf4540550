-- needs: due
SELECT agency, grace_days, count(*) AS n_due, count(*) FILTER (delay_days < grace_days) AS n_on_time,
    n_on_time / n_due AS on_time_ratio, n_on_time - count(*) FILTER (on_time) AS n_gained
FROM due, unnest([1, 7, 14, 30, 60, 90]) choices(grace_days) WHERE agency IS NOT NULL GROUP BY 1, 2
