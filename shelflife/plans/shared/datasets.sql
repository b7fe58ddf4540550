-- The counted assets of each pull.
-- needs: inventory, moments
WITH candidates AS (FROM inventory WHERE type IN ('dataset', 'filter', 'map')),
parents AS (
    SELECT p.snapshot_id, p.uid FROM candidates p
    SEMI JOIN candidates v ON v.snapshot_id = p.snapshot_id AND v.parent_uid = p.uid AND v.derived_view
)
SELECT c.snapshot_id, as_of, c.uid, coalesce(nullif(datasetinformation_agency, ''), 'Not filled out') AS agency,
    name, url, type AS asset_type, made.moment::DATE AS made_public, updated.moment::DATE AS last_updated,
    row_count, update_automation AS automation, update_updatefrequency AS frequency
FROM candidates c
ANTI JOIN parents p ON p.snapshot_id = c.snapshot_id AND p.uid = c.parent_uid
LEFT JOIN moments made
    ON made.text = if(update_datemadepublic = 'August 9, 2-019', 'August 9, 2019', update_datemadepublic)
LEFT JOIN moments updated ON updated.text = last_data_updated_date
