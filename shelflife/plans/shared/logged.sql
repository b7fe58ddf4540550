-- The upload log without redeliveries.
SELECT DISTINCT *, updated_at::DATE AS day FROM asset_updates
