-- needs: ancestors, verdicts, datasets
SELECT a.uid, ancestor AS source_uid, steps AS n_steps, agency AS source_agency, age_days AS source_age_days,
    a.uid IN (SELECT uid FROM datasets) AS is_counted
FROM ancestors a JOIN verdicts v ON v.uid = ancestor WHERE steps > 0 AND fresh = 'No'
QUALIFY steps = min(steps) OVER (PARTITION BY a.uid)
