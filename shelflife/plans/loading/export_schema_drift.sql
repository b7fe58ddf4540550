-- needs: export_records
WITH objects AS MATERIALIZED (FROM export_records WHERE file_format = 'json' AND fields IS NOT NULL),
sightings AS (SELECT record_id, file_name, unnest(list_distinct(json_keys(body))) AS field FROM objects),
wanted AS (SELECT column_name AS field, true AS expected FROM (DESCRIBE asset_inventory))
SELECT field, coalesce(expected, false) AS expected, count(record_id) AS n_present,
    (SELECT count(*) FROM objects) - count(record_id) AS n_absent,
    count(DISTINCT file_name) AS n_files, min(record_id) AS first_record_id
FROM sightings FULL JOIN wanted USING (field) GROUP BY 1, 2
