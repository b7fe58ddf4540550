-- needs: datasets, logged
SELECT agency, day AS upload_day, count(*) AS n_uploads, count(DISTINCT uid) AS n_assets,
    count(*) FILTER (received_at > updated_at + INTERVAL 1 HOUR) AS n_late, max(updated_at) AS last_updated_at
FROM logged JOIN datasets USING (uid) GROUP BY 1, 2
