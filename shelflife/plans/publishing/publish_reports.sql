-- needs: faults, overall_summary, agency_scorecard, dataset_detail, overdue_backlog, source_recency
SELECT table_name, published, if(published, n_rows, NULL) AS n_rows
FROM (
    SELECT 'citywide' AS table_name, count(*) AS n_rows FROM overall_summary
    UNION ALL SELECT 'agency', count(*) FROM agency_scorecard
    UNION ALL SELECT 'datasets', count(*) FROM dataset_detail
    UNION ALL SELECT 'datasets_not_released', count(*) FROM overdue_backlog
    UNION ALL SELECT 'dates', count(*) FROM source_recency
), (SELECT count(*) = 0 AS published FROM faults WHERE blocking)
