-- Telemetry messages with the columns of a reading.
SELECT message_id AS telemetry_id, j->>'timestamp' AS timestamp_text,
       j->>'site_id' AS site_id, j->>'building_id' AS building_id,
       j->>'asset_id' AS asset_id, j->>'sensor_id' AS sensor_id,
       -- As JSON text a string keeps its quotes, so only numbers survive these casts.
       try_cast(concat(j->'temperature', '') AS DOUBLE) AS temperature,
       try_cast(concat(j->'humidity', '') AS DOUBLE) AS humidity,
       try_cast(concat(j->'pressure', '') AS DOUBLE) AS pressure,
       try_cast(concat(j->'vibration', '') AS DOUBLE) AS vibration,
       try_cast(concat(j->'power_consumption', '') AS DOUBLE) AS power_consumption,
       j->>'operating_mode' AS operating_mode, ingestion_timestamp
FROM (SELECT *, JSON_OBJECT_OF(payload) AS j FROM telemetry_messages)
