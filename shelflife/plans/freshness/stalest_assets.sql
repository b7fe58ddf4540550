-- needs: verdicts
SELECT agency, (row_number() OVER (PARTITION BY agency ORDER BY stale_since, row_count DESC, uid))::INT AS list_no,
    uid, name, frequency, row_count, stale_since, (as_of - stale_since)::INT AS days_stale
FROM (SELECT *, last_updated + ceil(limit_hours / 24)::INT AS stale_since FROM verdicts WHERE fresh = 'No')
QUALIFY list_no <= 10
