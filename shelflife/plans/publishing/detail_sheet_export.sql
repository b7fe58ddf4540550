-- needs: dataset_detail
SELECT COLUMNS(*)::VARCHAR FROM dataset_detail
