-- needs: exported_inventory as inventory, exported_tracker as tracker, agency_scorecard, faults
FROM agency_scorecard WHERE NOT EXISTS (FROM faults WHERE blocking)
