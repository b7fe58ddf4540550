-- needs: owner_evidence
WITH RECURSIVE names AS (
    SELECT agency, sum(n)::BIGINT AS n_assets, regexp_replace(lower(trim(agency, ' ')), ' +', ' ', 'g') AS spelling
    FROM (
        SELECT datasetinformation_agency AS agency, 1 AS n FROM asset_inventory
        UNION ALL SELECT agency, 0 FROM release_tracker
    )
    WHERE trim(agency, ' ') <> '' GROUP BY agency
), aliases AS (
    SELECT tracker_agency AS a, inventory_agency AS b FROM owner_evidence
    WHERE trim(tracker_agency, ' ') <> '' AND trim(inventory_agency, ' ') <> '' GROUP BY 1, 2
    QUALIFY count(*) >= 2 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY tracker_agency)
), links AS (
    FROM (
        SELECT a, b FROM aliases UNION SELECT b, a FROM aliases
        UNION SELECT x.agency, y.agency FROM names x JOIN names y USING (spelling)
    )
), reach AS (
    SELECT agency, agency AS other FROM names
    UNION
    SELECT agency, b FROM reach JOIN links ON a = other
)
SELECT n.agency, n.n_assets, first(o.agency ORDER BY o.n_assets DESC, o.agency) AS canonical_agency,
    count(*) AS group_size
FROM names n JOIN reach USING (agency) JOIN names o ON o.agency = other GROUP BY 1, 2
