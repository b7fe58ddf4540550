-- needs: datasets
WITH wanted AS (
    SELECT agency, dataset, list_distinct(regexp_extract_all(lower(dataset), '[\p{L}\p{N}]+')) AS words
    FROM release_tracker WHERE u_id IS NULL AND release_status = 'Scheduled for release' GROUP BY agency, dataset
), offered AS (
    SELECT agency, uid, name, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{N}]+')) AS words FROM datasets
), compared AS (
    SELECT agency, dataset, uid, name, len(list_intersect(w.words, o.words)) AS n_shared,
        len(w.words) + len(o.words) - n_shared AS n_either
    FROM wanted w JOIN offered o USING (agency)
)
SELECT agency, dataset, uid, name, n_shared / n_either AS similarity,
    count(*) OVER (PARTITION BY agency, dataset) AS n_matches
FROM compared WHERE n_shared > 0 AND 5 * n_shared >= 4 * n_either
QUALIFY row_number() OVER (PARTITION BY agency, dataset ORDER BY n_shared / n_either DESC, uid) = 1
