-- needs: pulls, archived_inventory
WITH states AS (
    SELECT uid, datasetinformation_agency AS agency, name, type AS asset_type, update_updatefrequency AS frequency,
        update_automation AS automation, pull_no,
        pull_no - row_number() OVER (PARTITION BY uid, agency, name, asset_type, frequency, automation ORDER BY pull_no)
            AS run
    FROM archived_inventory JOIN pulls USING (snapshot_id)
), runs AS (SELECT * EXCLUDE (pull_no), min(pull_no) AS first_no, max(pull_no) AS last_no FROM states GROUP BY ALL)
SELECT uid, (row_number() OVER (PARTITION BY uid ORDER BY first_no))::INT AS version_no, agency, name, asset_type,
    frequency, automation, opening.as_of AS valid_from, closing.as_of AS valid_to
FROM runs JOIN pulls opening ON opening.pull_no = first_no LEFT JOIN pulls closing ON closing.pull_no = last_no + 1
