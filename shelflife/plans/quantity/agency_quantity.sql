-- needs: datasets
WITH fates AS (
    SELECT coalesce(nullif(datasetinformation_agency, ''), 'Not filled out') AS agency, row_count, CASE
        WHEN uid IN (SELECT uid FROM datasets) THEN 'counted'
        WHEN type IS NULL OR type NOT IN ('dataset', 'filter', 'map') THEN 'other'
        WHEN derived_view THEN 'view' ELSE 'sibling'
    END AS fate
    FROM asset_inventory
)
SELECT agency, count(*) AS n_assets, count(*) FILTER (fate = 'counted') AS n_datasets,
    coalesce(sum(row_count) FILTER (fate = 'counted'), 0)::BIGINT AS total_rows,
    count(*) FILTER (fate = 'other') AS n_other_type, count(*) FILTER (fate = 'view') AS n_dropped_views,
    count(*) FILTER (fate = 'sibling') AS n_dropped_siblings,
    coalesce(sum(row_count) FILTER (fate IN ('view', 'sibling')), 0)::BIGINT AS dropped_rows
FROM fates GROUP BY agency
