-- The plans that count for compliance once they are due, with their asset and the agency charged.
-- needs: inventory, plans, datasets
SELECT p.* REPLACE (
        if(release_status = 'Released', coalesce(datasetinformation_agency, p.agency), p.agency) AS agency
    ),
    i.uid, i.type AS asset_type, release_status = 'Scheduled for release' AS overdue
FROM plans p
LEFT JOIN inventory i ON i.snapshot_id = p.snapshot_id AND i.uid = p.u_id
LEFT JOIN datasets d ON d.snapshot_id = p.snapshot_id AND d.uid = p.u_id
WHERE d.uid IS NOT NULL OR release_status = 'Scheduled for release'
