-- needs: moments
SELECT uid, made.moment::DATE AS made_public,
    CASE WHEN made.moment IS NOT NULL THEN 'readable' WHEN trim(update_datemadepublic, ' ') <> '' THEN 'unreadable'
        ELSE 'missing' END AS made_public_state,
    updated.moment AS last_updated_at,
    CASE WHEN updated.moment IS NOT NULL THEN 'readable' WHEN trim(last_data_updated_date, ' ') <> '' THEN 'unreadable'
        ELSE 'missing' END AS last_updated_state
FROM asset_inventory
LEFT JOIN moments made
    ON made.text = if(update_datemadepublic = 'August 9, 2-019', 'August 9, 2019', update_datemadepublic)
LEFT JOIN moments updated ON updated.text = last_data_updated_date
