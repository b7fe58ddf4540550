-- needs: scorecards
SELECT agency, n_datasets, total_rows,
    coalesce(((2000000 * n_fresh + n_measurable) // (2 * n_measurable) * 0.000001)::VARCHAR, 'No automated datasets')
        AS fresh_text,
    coalesce(((2000000 * n_on_time + n_due) // (2 * n_due) * 0.000001)::VARCHAR, 'No datasets in the tracker')
        AS on_time_text,
    n_overdue
FROM scorecards
