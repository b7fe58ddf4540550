-- needs: scorecards, agency_alias_groups
SELECT coalesce(canonical_agency, agency) AS agency, sum(n_datasets)::BIGINT AS n_datasets,
    sum(total_rows)::BIGINT AS total_rows, sum(n_fresh) / sum(n_measurable) AS fresh_ratio,
    sum(n_on_time) / sum(n_due) AS on_time_ratio, sum(n_overdue)::BIGINT AS n_overdue
FROM scorecards LEFT JOIN agency_alias_groups USING (agency) GROUP BY 1
