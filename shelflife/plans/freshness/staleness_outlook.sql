-- needs: verdicts
SELECT agency, as_of + ahead::INT AS as_of, count(*) AS n_measurable,
    count(*) FILTER (age_days IS NULL OR (age_days + ahead) * 24 < limit_hours) AS n_fresh,
    n_fresh / n_measurable AS fresh_ratio,
    count(*) FILTER ((age_days + ahead) * 24 >= limit_hours AND (age_days + ahead - 1) * 24 < limit_hours)
        AS n_turning_stale
FROM verdicts, range(31) days(ahead) GROUP BY 1, 2
