-- needs: owner_evidence
SELECT tracker_agency, inventory_agency, count(*) AS n_releases,
    count(*) / sum(count(*)) OVER (PARTITION BY tracker_agency) AS share_of_tracker_agency,
    regexp_replace(lower(trim(tracker_agency, ' ')), ' +', ' ', 'g')
        IS NOT DISTINCT FROM regexp_replace(lower(trim(inventory_agency, ' ')), ' +', ' ', 'g') AS spelling_only
FROM owner_evidence GROUP BY 1, 2 QUALIFY tracker_agency IS DISTINCT FROM inventory_agency
