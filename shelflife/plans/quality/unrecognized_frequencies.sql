-- needs: datasets
WITH accepted AS (SELECT frequency_label FROM cadence_rules WHERE prod_limit_hours IS NOT NULL)
SELECT frequency, count(*) AS n_assets, count(DISTINCT agency) AS n_agencies, (
    SELECT min(frequency_label) FROM accepted
    WHERE regexp_replace(lower(frequency_label), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
        = regexp_replace(lower(frequency), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
) AS near_label
FROM datasets ANTI JOIN accepted ON frequency = frequency_label GROUP BY frequency
