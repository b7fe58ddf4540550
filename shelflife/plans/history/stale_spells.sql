-- needs: archived_inventory as inventory, pulls, verdicts
WITH assessed AS (SELECT v.*, pull_no FROM verdicts v JOIN pulls USING (snapshot_id)),
spells AS (
    SELECT uid, min(snapshot_id) AS first_snapshot_id, max(pull_no) AS last_no, count(*)::INT AS n_snapshots
    FROM (
        SELECT *, pull_no - row_number() OVER (PARTITION BY uid ORDER BY pull_no) AS run
        FROM assessed WHERE fresh = 'No'
    )
    GROUP BY uid, run
)
SELECT s.uid, first_snapshot_id, l.snapshot_id AS last_snapshot_id, n_snapshots, l.agency, l.age_days AS last_age_days,
    CASE
        WHEN last_no = (SELECT max(pull_no) FROM pulls) THEN 'ongoing' WHEN n.uid IS NULL THEN 'not_measured'
        WHEN n.frequency <> l.frequency THEN 'frequency_changed' WHEN n.last_updated IS NULL THEN 'date_lost'
        ELSE 'updated'
    END AS ended_by
FROM spells s JOIN assessed l ON l.uid = s.uid AND l.pull_no = last_no
LEFT JOIN assessed n ON n.uid = s.uid AND n.pull_no = last_no + 1
