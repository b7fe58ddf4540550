-- needs: datasets, logged
SELECT uid, agency, (sum(count(*)) OVER (PARTITION BY agency))::BIGINT AS agency_uploads, count(*) AS est_uploads
FROM datasets JOIN logged USING (uid) GROUP BY uid, agency QUALIFY 50 * est_uploads >= agency_uploads
