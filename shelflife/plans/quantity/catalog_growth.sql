-- needs: datasets
WITH dated AS (
    SELECT *, date_trunc('month', made_public)::DATE AS month_start FROM datasets WHERE made_public <= as_of
), months AS (
    SELECT agency, unnest(generate_series(min(month_start), DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated GROUP BY agency
)
SELECT agency, month_start, count(uid) AS n_new, coalesce(sum(row_count), 0)::BIGINT AS new_rows,
    (sum(n_new) OVER so_far)::BIGINT AS n_to_date, (sum(new_rows) OVER so_far)::BIGINT AS rows_to_date
FROM months LEFT JOIN dated USING (agency, month_start) GROUP BY agency, month_start
WINDOW so_far AS (PARTITION BY agency ORDER BY month_start)
