-- needs: typed_records
SELECT * EXCLUDE (file_format) FROM typed_records WHERE file_format = 'csv'
