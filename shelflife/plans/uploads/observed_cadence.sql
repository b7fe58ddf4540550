-- needs: verdicts, upload_days
SELECT uid, agency, frequency, count(day) AS n_upload_days, median(next_day - day) AS median_gap_days,
    max(next_day - day)::INT AS max_gap_days, count(*) FILTER ((next_day - day - 1) * 24 >= limit_hours) AS n_missed,
    max(day) AS last_upload, (max(day) - last_updated)::INT AS inventory_lag_days
FROM verdicts LEFT JOIN upload_days USING (uid) GROUP BY uid, agency, frequency, last_updated
