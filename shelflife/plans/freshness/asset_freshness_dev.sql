-- needs: dev_verdicts
SELECT uid, agency, frequency, last_updated, age_days, fresh FROM dev_verdicts
