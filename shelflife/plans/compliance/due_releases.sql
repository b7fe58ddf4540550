-- needs: due
SELECT uid, agency, asset_type, dataset, description, release_status, plan_at::DATE AS plan_date,
    released_at::DATE AS release_date, delay_days, on_time, overdue, url
FROM due
