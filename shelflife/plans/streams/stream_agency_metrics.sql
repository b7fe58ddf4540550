-- needs: changed_inventory as inventory, scorecards
SELECT agency, n_datasets, total_rows, coalesce(n_measurable, 0) AS n_measurable, coalesce(n_fresh, 0) AS n_fresh
FROM scorecards WHERE n_datasets > 0
