-- needs: overall_summary, verdicts, due
SELECT scope, total_rows, n_datasets,
    (SELECT (2000000 * count(*) FILTER (fresh = 'Yes') + count(*)) // nullif(2 * count(*), 0) * 0.000001
        FROM verdicts)::VARCHAR AS fresh_text,
    (SELECT (2000000 * count(*) FILTER (on_time) + count(*)) // nullif(2 * count(*), 0) * 0.000001
        FROM due)::VARCHAR AS on_time_text,
    n_overdue
FROM overall_summary
