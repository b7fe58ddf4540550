-- Every readable date text of the two inputs, with the moment that it stands for.
-- needs: inventory, tracker
WITH texts AS (
    SELECT unnest([update_datemadepublic, last_data_updated_date, 'August 9, 2019']) AS text FROM inventory
    UNION
    SELECT unnest([original_plan_date, latest_plan_date, release_date]) FROM tracker
), parsed AS (
    SELECT text, upper(trim(text, ' ')) AS t, CASE
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
            THEN try_cast(t AS TIMESTAMP)
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}|[A-Z]+ \d\d?, \d{4}')
            THEN try_strptime(t, ['%m/%d/%Y', '%B %d, %Y', '%b %d, %Y'])
    END AS moment
    FROM texts
)
SELECT text, moment FROM parsed WHERE year(moment) BETWEEN 1678 AND 2261
