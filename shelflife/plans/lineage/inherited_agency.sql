-- needs: ancestors
WITH nearest AS (
    SELECT a.uid, datasetinformation_agency AS agency, ancestor AS source_uid, steps AS n_steps
    FROM ancestors a JOIN asset_inventory i ON i.uid = ancestor WHERE datasetinformation_agency <> ''
    QUALIFY steps = min(steps) OVER (PARTITION BY a.uid)
)
SELECT uid, agency, source_uid, n_steps
FROM asset_inventory LEFT JOIN nearest USING (uid) WHERE coalesce(datasetinformation_agency, '') = ''
