WITH asset_hours AS (
    SELECT DISTINCT date_trunc('hour', event_time), site_id, building_id, asset_id FROM silver_readings
)
SELECT table_name, loaded, candidates - loaded AS rejected
FROM (VALUES
    ('dim_site', (SELECT count(*) FROM accepted_sites), (SELECT count(*) FROM sites)),
    ('dim_building', (SELECT count(*) FROM accepted_buildings), (SELECT count(*) FROM buildings)),
    ('dim_asset', (SELECT count(*) FROM accepted_assets), (SELECT count(*) FROM assets)),
    ('fact_telemetry', (SELECT count(*) FROM accepted_telemetry), (SELECT count(*) FROM silver_readings)),
    ('fact_energy', (SELECT count(*) FROM accepted_energy), (SELECT count(*) FROM asset_hours)),
    ('fact_event', (SELECT count(*) FROM accepted_events), (SELECT count(*) FROM unique_events))
) AS counts(table_name, loaded, candidates)
