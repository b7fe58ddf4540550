-- needs: backfill_scorecards, snapshot_gate
SELECT * EXCLUDE (fresh_change, overdue_change) FROM backfill_scorecards
WHERE snapshot_id = (SELECT max(snapshot_id) FROM snapshot_gate WHERE verdict = 'good')
