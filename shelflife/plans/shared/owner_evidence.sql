-- The two agency names of every released plan whose asset is listed with one.
-- needs: plans
SELECT agency AS tracker_agency, datasetinformation_agency AS inventory_agency
FROM plans JOIN asset_inventory ON uid = u_id
WHERE release_status = 'Released' AND datasetinformation_agency IS NOT NULL
