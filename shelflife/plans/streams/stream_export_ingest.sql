-- needs: export_records, typed_records
SELECT file_name, count(uid) AS n_accepted, coalesce(sum(row_count), 0)::BIGINT AS total_rows,
    count(reason) AS n_rejected, count(*) FILTER (reason = 'malformed') AS n_malformed
FROM export_records LEFT JOIN typed_records USING (record_id) GROUP BY file_name
