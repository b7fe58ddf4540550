-- The accepted raw records as inventory rows.
-- needs: export_records
SELECT file_format, record_id, fields[1] AS uid, fields[2] AS datasetinformation_agency, fields[3] AS name,
    fields[4] AS url, fields[5] AS update_datemadepublic, fields[6] AS update_automation,
    fields[7] AS update_updatefrequency, fields[8] AS last_data_updated_date, fields[9] AS type,
    try_cast(fields[10] AS BIGINT) AS row_count, lower(fields[11]) = 'true' AS derived_view, fields[12] AS parent_uid
FROM export_records WHERE reason IS NULL
