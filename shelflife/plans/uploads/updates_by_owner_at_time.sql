-- needs: logged, pulls
WITH listings AS (
    SELECT uid, snapshot_id, as_of, coalesce(nullif(datasetinformation_agency, ''), 'Not filled out') AS owner
    FROM inventory_snapshots JOIN pulls USING (snapshot_id)
), credited AS (
    SELECT update_id, u.uid, day, coalesce(arg_max(owner, snapshot_id), 'Not yet listed') AS agency
    FROM logged u LEFT JOIN listings l ON l.uid = u.uid AND as_of <= day GROUP BY 1, 2, 3
)
SELECT agency, date_trunc('week', day)::DATE AS week_start, count(*) AS n_uploads, count(DISTINCT uid) AS n_assets
FROM credited GROUP BY 1, 2
