-- needs: ancestors, datasets
SELECT ancestor AS uid, count(*) AS n_dependants, count(*) FILTER (steps = 1) AS n_direct, count(d.uid) AS n_counted,
    count(DISTINCT nullif(datasetinformation_agency, '')) AS n_agencies, max(steps) AS max_depth
FROM ancestors a JOIN asset_inventory i ON i.uid = a.uid LEFT JOIN datasets d ON d.uid = a.uid
WHERE steps > 0 GROUP BY ancestor
