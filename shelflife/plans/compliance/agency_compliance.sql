-- needs: due
SELECT agency, count(*) AS n_due, count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (overdue) AS n_overdue,
    n_on_time / n_due AS on_time_ratio, count(*) FILTER (delay_days >= 14) AS n_late,
    median(delay_days) FILTER (delay_days >= 14) AS median_late_days,
    max(delay_days) FILTER (delay_days >= 14) AS max_late_days
FROM due WHERE agency IS NOT NULL GROUP BY agency
