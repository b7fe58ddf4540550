-- needs: export_records
SELECT record_id, file_name, reason, body FROM export_records WHERE reason IS NOT NULL
