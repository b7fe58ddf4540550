-- needs: datasets
SELECT field, (row_number() OVER (PARTITION BY field ORDER BY label))::INT AS sort_no, label, count(*) AS n_rows
FROM (
    SELECT 'type' AS field, type AS label FROM asset_inventory
    UNION ALL SELECT 'frequency', frequency FROM datasets
    UNION ALL SELECT 'release_status', release_status FROM release_tracker
)
GROUP BY field, label
