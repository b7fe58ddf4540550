-- Each asset's upload days, with the next one.
-- needs: logged
SELECT uid, day, lead(day) OVER (PARTITION BY uid ORDER BY day) AS next_day FROM logged GROUP BY uid, day
