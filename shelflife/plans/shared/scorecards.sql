-- The agency scorecard of each pull, with the counts behind its ratios.
-- needs: datasets, verdicts, due
SELECT snapshot_id, agency, coalesce(n_datasets, 0) AS n_datasets, coalesce(total_rows, 0)::BIGINT AS total_rows,
    n_fresh / n_measurable AS fresh_ratio, n_on_time / n_due AS on_time_ratio, coalesce(n_overdue, 0) AS n_overdue,
    n_fresh, n_measurable, n_on_time, n_due
FROM (SELECT snapshot_id, agency, count(*) AS n_datasets, sum(row_count) AS total_rows FROM datasets GROUP BY ALL)
FULL JOIN (
    SELECT snapshot_id, agency, count(*) AS n_measurable, count(*) FILTER (fresh = 'Yes') AS n_fresh
    FROM verdicts GROUP BY ALL
) USING (snapshot_id, agency)
FULL JOIN (
    SELECT snapshot_id, agency, count(*) AS n_due, count(*) FILTER (on_time) AS n_on_time,
        count(*) FILTER (overdue) AS n_overdue
    FROM due WHERE agency IS NOT NULL GROUP BY ALL
) USING (snapshot_id, agency)
