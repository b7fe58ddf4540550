-- needs: datasets
SELECT * EXCLUDE (snapshot_id, as_of) FROM datasets
