-- needs: datasets, verdicts, dev_verdicts, due
SELECT uid, d.agency, d.frequency, d.automation,
    if(coalesce(prod.frequency, d.frequency) IN ('Historical data', 'As needed'), 'No regular updates',
        coalesce(prod.fresh, 'Not determined')) AS prod_status,
    if(d.frequency IN ('Historical Data', 'As needed'), 'No regular updates',
        coalesce(dev.fresh, 'Not determined')) AS dev_status
FROM datasets d LEFT JOIN verdicts prod USING (uid) LEFT JOIN dev_verdicts dev USING (uid)
ANTI JOIN (FROM due WHERE overdue) USING (uid)
WHERE prod_status <> dev_status
