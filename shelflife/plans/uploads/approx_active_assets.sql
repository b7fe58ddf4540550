-- needs: datasets, upload_days
SELECT agency, today AS as_of, count(DISTINCT uid) FILTER (day > today - 7) AS active_7d,
    count(DISTINCT uid) AS active_30d
FROM datasets JOIN upload_days USING (uid)
JOIN (SELECT DATE '2024-04-01' + n::INT AS today FROM range(91) days(n)) ON day BETWEEN today - 29 AND today
GROUP BY 1, 2
