-- The measurable datasets of each pull, assessed by the dev rules.
-- needs: datasets
SELECT d.* REPLACE (regexp_replace(frequency, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS frequency),
    dev_limit_hours AS limit_hours, (as_of - last_updated)::INT AS age_days,
    if(age_days * 24 < limit_hours OR automation = 'Yes', 'Yes', 'No') AS fresh
FROM datasets d JOIN cadence_rules ON frequency_label = d.frequency AND dev_limit_hours IS NOT NULL
