-- needs: datasets, due
SELECT coalesce(d.agency, r.agency) AS agency, coalesce(name, dataset) AS dataset_name, description,
    plan_at::DATE AS plan_date
FROM due r LEFT JOIN datasets d USING (uid) WHERE overdue
