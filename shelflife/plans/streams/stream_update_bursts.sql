-- needs: logged
WITH spaced AS (
    SELECT *, updated_at > lag(updated_at) OVER (PARTITION BY uid ORDER BY updated_at, update_id) + INTERVAL 30 MINUTE
        AS starts_burst
    FROM logged
)
SELECT uid, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS n_uploads,
    min(row_count) AS min_rows, max(row_count) AS max_rows
FROM (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY uid ORDER BY updated_at, update_id) AS burst FROM spaced
)
GROUP BY uid, burst HAVING count(*) >= 2
