-- needs: datasets, verdicts, due
SELECT 'Citywide' AS scope, coalesce(sum(row_count), 0)::BIGINT AS total_rows, count(*) AS n_datasets,
    (SELECT count(*) FILTER (fresh = 'Yes') / nullif(count(*), 0) FROM verdicts) AS fresh_ratio,
    (SELECT count(*) FILTER (on_time) / nullif(count(*), 0) FROM due) AS on_time_ratio,
    (SELECT count(*) FROM due WHERE overdue) AS n_overdue
FROM datasets
