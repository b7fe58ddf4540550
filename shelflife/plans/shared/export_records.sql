-- Every raw record but the CSV headers, with its twelve fields as text and the reason to reject it, if any.
WITH layout AS (
    SELECT ['uid', 'datasetinformation_agency', 'name', 'url', 'update_datemadepublic', 'update_automation',
        'update_updatefrequency', 'last_data_updated_date', 'type', 'row_count', 'derived_view', 'parent_uid'] AS names
), split AS (
    SELECT record_id, file_name, file_format, body, CASE
        WHEN file_format = 'csv' AND regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),){12}') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-3], '""', '"') WHEN f <> ',' THEN f[:-2] END
            FOR f IN regexp_extract_all(body || ',', '("([^"]|"")*"|[^",]*),')
        ]
        WHEN file_format <> 'json' OR NOT json_valid(body) THEN NULL
        WHEN json_type(body) = 'OBJECT' THEN [json_extract_string(body, n) FOR n IN names]
    END AS fields
    FROM inventory_export, layout
    WHERE file_format <> 'csv' OR body IS DISTINCT FROM array_to_string(names, ',')
)
SELECT *, CASE
    WHEN file_format NOT IN ('json', 'csv') THEN 'unknown_format'
    WHEN fields IS NULL THEN 'malformed'
    WHEN coalesce(fields[1], '') = '' THEN 'no_uid'
    WHEN lower(fields[11]) NOT IN ('true', 'false') OR NOT regexp_full_match(fields[10], '-?\d+')
        OR fields[10] IS NOT NULL AND try_cast(fields[10] AS BIGINT) IS NULL THEN 'bad_value'
END AS reason
FROM split
