-- needs: datasets
SELECT row_number() OVER by_size AS list_no, uid, agency, row_count,
    (sum(row_count) OVER by_size)::BIGINT AS running_rows, running_rows / sum(row_count) OVER () AS running_share
FROM datasets WHERE row_count > 0
WINDOW by_size AS (ORDER BY row_count DESC, uid)
QUALIFY 10 * (running_rows - row_count)::HUGEINT < 9 * sum(row_count) OVER ()
