-- needs: dev_verdicts as verdicts, agency_scorecard, faults
FROM agency_scorecard WHERE NOT EXISTS (FROM faults WHERE blocking)
