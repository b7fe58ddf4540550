-- needs: verdicts, upload_days
WITH tracked AS (
    SELECT agency, uid, limit_hours, today, max(day) AS last_upload
    FROM verdicts JOIN upload_days USING (uid)
    JOIN (SELECT DATE '2024-04-01' + n::INT AS today FROM range(91) days(n)) ON day <= today
    GROUP BY ALL
)
SELECT agency, today AS as_of, count(*) AS n_tracked,
    count(*) FILTER ((today - last_upload) * 24 < limit_hours) AS n_fresh,
    count(*) FILTER (last_upload = today) AS n_uploaded, n_fresh / n_tracked AS fresh_ratio
FROM tracked GROUP BY 1, 2
