-- needs: datasets, verdicts
SELECT grouping(agency, asset_type, frequency)::INT AS rolled_up, agency, asset_type, frequency,
    count(*) AS n_datasets, coalesce(sum(row_count), 0)::BIGINT AS total_rows, count(fresh) AS n_measurable,
    count(*) FILTER (fresh = 'Yes') AS n_fresh, n_fresh / nullif(n_measurable, 0) AS fresh_ratio
FROM datasets LEFT JOIN (SELECT uid, fresh FROM verdicts) USING (uid)
GROUP BY CUBE (agency, asset_type, frequency) HAVING count(*) > 0
