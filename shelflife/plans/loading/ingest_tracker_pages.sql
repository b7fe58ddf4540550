WITH usable AS MATERIALIZED (
    SELECT page_no, body FROM tracker_pages
    WHERE http_status = 200 AND CASE WHEN json_valid(body)
        THEN json_type(body) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(body, '$[*]')) END
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY page_no)
), entries AS (
    SELECT page_no, generate_subscripts(body -> '$[*]', 1)::INT AS entry_no, unnest(body -> '$[*]') AS e FROM usable
)
SELECT page_no, entry_no, e ->> 'u_id' AS u_id, e ->> 'agency' AS agency, e ->> 'dataset' AS dataset,
    e ->> 'dataset_description' AS dataset_description, e ->> 'original_plan_date' AS original_plan_date,
    e ->> 'latest_plan_date' AS latest_plan_date, e ->> 'release_date' AS release_date,
    e ->> 'release_status' AS release_status, e ->> 'url1' AS url1
FROM entries
