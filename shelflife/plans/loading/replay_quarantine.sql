-- needs: export_records
WITH mended AS (
    SELECT record_id, reason, fields, if(reason IN ('no_uid', 'bad_value'), coalesce(
        nullif(fields[1], ''),
        (SELECT min(uid) FROM asset_inventory WHERE url = fields[4] AND url <> '' HAVING count(*) = 1)
    ), NULL) AS uid
    FROM export_records WHERE reason IS NOT NULL
)
SELECT record_id, reason, if(uid IS NULL, 'held', 'replayed') AS outcome, uid,
    if(uid IS NOT NULL AND regexp_full_match(fields[10], '-?\d+'), try_cast(fields[10] AS BIGINT), NULL) AS row_count,
    if(uid IS NOT NULL AND lower(fields[11]) IN ('true', 'false'), lower(fields[11]) = 'true', NULL) AS derived_view
FROM mended
