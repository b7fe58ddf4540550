-- needs: datasets
WITH candidates AS (FROM asset_inventory WHERE type IN ('dataset', 'filter', 'map'))
SELECT p.uid, p.uid IN (SELECT uid FROM datasets) AS is_counted, count(*) FILTER (c.derived_view) AS n_views,
    count(*) FILTER (c.derived_view IS NOT TRUE) AS n_siblings, coalesce(sum(c.row_count), 0)::BIGINT AS dropped_rows
FROM candidates p JOIN candidates c ON c.parent_uid = p.uid GROUP BY p.uid HAVING n_views > 0
