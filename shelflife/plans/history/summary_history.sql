-- needs: snapshot_gate, datasets, verdicts, due
SELECT snapshot_id, as_of, 'Citywide' AS scope, coalesce(total_rows, 0)::BIGINT AS total_rows,
    coalesce(n_datasets, 0) AS n_datasets, fresh_ratio, on_time_ratio, coalesce(n_overdue, 0) AS n_overdue
FROM (SELECT snapshot_id, sum(row_count) AS total_rows, count(*) AS n_datasets FROM datasets GROUP BY 1)
FULL JOIN (SELECT snapshot_id, avg((fresh = 'Yes')::INT) AS fresh_ratio FROM verdicts GROUP BY 1) USING (snapshot_id)
FULL JOIN (
    SELECT snapshot_id, avg(on_time::INT) AS on_time_ratio, count(*) FILTER (overdue) AS n_overdue FROM due GROUP BY 1
) USING (snapshot_id)
JOIN snapshot_gate USING (snapshot_id)
WHERE verdict = 'good'
