-- needs: verdicts, upload_days
SELECT uid, day AS last_upload, agency, day + ceil(limit_hours / 24)::INT AS stale_from,
    if(next_day <= as_of, next_day, NULL) AS resolved_on
FROM upload_days JOIN verdicts USING (uid)
WHERE day <= as_of AND stale_from <= as_of AND (resolved_on IS NULL OR resolved_on > stale_from)
