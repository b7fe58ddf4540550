-- needs: agency_scorecard, overall_summary
SELECT agency, a.n_datasets, a.fresh_ratio, a.on_time_ratio, rank() OVER (ORDER BY a.n_datasets DESC) AS size_rank,
    if(a.fresh_ratio IS NULL, NULL, rank() OVER (ORDER BY a.fresh_ratio DESC)) AS fresh_rank,
    if(a.on_time_ratio IS NULL, NULL, rank() OVER (ORDER BY a.on_time_ratio DESC)) AS on_time_rank,
    coalesce(a.fresh_ratio < o.fresh_ratio AND a.on_time_ratio < o.on_time_ratio, false) AS below_overall
FROM agency_scorecard a, overall_summary o
