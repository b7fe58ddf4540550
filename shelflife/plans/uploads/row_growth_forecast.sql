-- needs: datasets, logged
WITH points AS (
    SELECT uid, day - DATE '2024-04-01' AS x, last(row_count ORDER BY updated_at, update_id) AS y
    FROM logged WHERE row_count IS NOT NULL GROUP BY uid, day
), lines AS (
    SELECT uid, greatest(regr_intercept(y, x) + regr_slope(y, x) * (DATE '2024-09-30' - DATE '2024-04-01'), 0) AS fitted
    FROM points GROUP BY uid HAVING count(*) >= 3
)
SELECT agency, count(*) AS n_assets, count(fitted) AS n_fitted, sum(row_count)::BIGINT AS total_rows,
    sum(coalesce(fitted, row_count)) AS projected_rows
FROM datasets LEFT JOIN lines USING (uid) WHERE row_count IS NOT NULL GROUP BY agency
