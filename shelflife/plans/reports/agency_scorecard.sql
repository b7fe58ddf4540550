-- needs: scorecards
SELECT agency, n_datasets, total_rows, fresh_ratio, on_time_ratio, n_overdue FROM scorecards
