-- needs: verdicts
SELECT uid, agency, frequency, last_updated, age_days, fresh FROM verdicts
