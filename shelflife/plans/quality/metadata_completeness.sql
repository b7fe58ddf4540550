-- needs: datasets
SELECT agency, field, count(*) AS n_datasets, count(*) FILTER (usable IS NOT TRUE) AS n_unusable,
    count(*) FILTER (usable) / count(*) AS usable_ratio
FROM (
    SELECT agency,
        unnest(['name', 'url', 'made_public', 'last_updated', 'automation', 'frequency', 'row_count']) AS field,
        unnest([trim(name, ' ') <> '', trim(url, ' ') <> '', made_public <= as_of, last_updated <= as_of,
            automation IN ('Yes', 'No'), trim(frequency, ' ') <> '', row_count >= 0]) AS usable
    FROM datasets
)
GROUP BY agency, field
