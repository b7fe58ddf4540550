-- Every archived tracker, repeated entries included, with the day of its pull.
SELECT s.*, m.as_of
FROM tracker_snapshots s LEFT JOIN (SELECT DISTINCT * FROM pull_manifests) m USING (snapshot_id)
