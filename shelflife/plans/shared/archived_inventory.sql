-- Every archived inventory without its copies, with the day of its pull.
SELECT DISTINCT s.*, m.as_of FROM inventory_snapshots s LEFT JOIN pull_manifests m USING (snapshot_id)
