-- needs: logged
WITH sized AS (
    SELECT *, row_number() OVER in_order AS place, lag(row_count) OVER in_order AS previous_rows
    FROM logged WHERE row_count IS NOT NULL WINDOW in_order AS (PARTITION BY uid ORDER BY updated_at, update_id)
), drops AS MATERIALIZED (FROM sized WHERE previous_rows >= 100 AND 2 * row_count::HUGEINT <= previous_rows)
SELECT update_id, uid, updated_at, row_count, previous_rows, (
    SELECT min(updated_at) FROM sized s WHERE s.uid = d.uid AND s.place > d.place AND s.row_count >= d.previous_rows
) AS recovered_at
FROM drops d
