-- Every reading under each of the seven rules; `broken` is null where the rule skips it.
SELECT telemetry_id, asset_id, UTC(ingestion_timestamp) AS ingestion_timestamp,
       unnest([1, 2, 3, 4, 5, 6, 7]) AS place,
       unnest(['timestamp_text', 'site_id', 'asset_id', 'temperature', 'humidity', 'power_consumption',
               'operating_mode']) AS column_name,
       unnest(['not_null', 'not_null', 'not_null', 'between', 'between', 'between', 'in_set']) AS rule,
       unnest([timestamp_text IS NULL, site_id IS NULL, asset_id IS NULL,
               nullif(temperature, 'NaN'::DOUBLE) NOT BETWEEN -10 AND 50,
               nullif(humidity, 'NaN'::DOUBLE) NOT BETWEEN 0 AND 100,
               nullif(power_consumption, 'NaN'::DOUBLE) NOT BETWEEN 0 AND 1000,
               operating_mode NOT IN ('Normal', 'Idle', 'Maintenance', 'Fault')]) AS broken
FROM readings
