-- needs: moments
SELECT '1. Dashboard' AS source, DATE '2024-06-30' AS updated_on
UNION ALL
SELECT if(uid = 'meta-inv1', '2. Published Asset Inventory', '3. Open Plan Tracker'), moment::DATE
FROM asset_inventory LEFT JOIN moments ON text = last_data_updated_date WHERE uid IN ('meta-inv1', 'meta-trk1')
