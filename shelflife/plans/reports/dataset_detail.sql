-- needs: datasets, verdicts, due
WITH listed AS (
    SELECT d.uid, d.agency, coalesce(name, dataset) AS dataset_name, d.url, d.asset_type, made_public, last_updated,
        row_count, plan_at, released_at, on_time, release_status, description
    FROM datasets d LEFT JOIN due USING (uid)
    UNION ALL BY NAME
    SELECT uid, agency, dataset AS dataset_name, url, asset_type, plan_at, released_at, on_time, release_status,
        description
    FROM due ANTI JOIN datasets USING (uid)
)
SELECT l.agency, dataset_name, l.url, l.asset_type, l.made_public, l.last_updated, update_automation AS automation,
    coalesce(v.frequency, update_updatefrequency) AS frequency,
    CASE
        WHEN release_status = 'Scheduled for release' THEN 'Not yet released'
        WHEN coalesce(v.frequency, update_updatefrequency) IN ('Historical data', 'As needed') THEN 'No regular updates'
        ELSE coalesce(fresh, 'Not determined')
    END AS updated_on_time,
    plan_at::DATE AS plan_date, released_at::DATE AS release_date,
    CASE on_time WHEN true THEN 'Yes' WHEN false THEN 'No' ELSE 'Not in Open Plan Tracker' END AS released_on_time,
    l.row_count, release_status, description
FROM listed l LEFT JOIN asset_inventory USING (uid) LEFT JOIN verdicts v USING (uid)
