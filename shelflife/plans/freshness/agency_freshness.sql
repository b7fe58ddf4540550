-- needs: verdicts
SELECT agency, count(*) AS n_measurable, count(*) FILTER (fresh = 'Yes') AS n_fresh,
    n_fresh / n_measurable AS fresh_ratio, count(*) FILTER (last_updated IS NULL) AS n_undated,
    count(*) FILTER (automation = 'Yes') AS n_automated,
    count(*) FILTER (automation = 'Yes' AND fresh = 'No') AS n_automated_stale
FROM verdicts GROUP BY agency
