-- needs: archived_inventory as inventory, archived_tracker as tracker, faults
FROM faults
