-- needs: plans
SELECT * EXCLUDE (snapshot_id, as_of, planner) FROM plans
