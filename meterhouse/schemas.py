"""Schemas of the messages, feeds and master data that the library reads.

A schema maps column names to Spark SQL types, so that derived tables can extend it with `|`.
"""

Schema = dict[str, str]

# The measure columns of a reading, and the allowed asset operating modes.
MEASURES = ("temperature", "humidity", "pressure", "vibration", "power_consumption")
OPERATING_MODES = ("Normal", "Idle", "Maintenance", "Fault")

# JSON payload fields of the three message types.
TELEMETRY_FIELDS: Schema = {
    "timestamp_text": "string",
    "site_id": "string",
    "building_id": "string",
    "asset_id": "string",
    "sensor_id": "string",
    **dict.fromkeys(MEASURES, "double"),
    "operating_mode": "string",
}
EVENT_FIELDS: Schema = dict.fromkeys(
    ("event_id", "timestamp_text", "asset_id", "event_type", "severity", "message"),
    "string",
)
METADATA_FIELDS: Schema = dict.fromkeys(
    (
        "asset_id",
        "asset_name",
        "asset_type",
        "manufacturer",
        "installation_date",
        "site_id",
    ),
    "string",
)

# Maps column names to JSON field names where the two differ.
JSON_NAMES = {"timestamp_text": "timestamp"}

_INGESTION_FIELDS: Schema = {"ingestion_timestamp": "timestamp"}

MESSAGES: Schema = {"message_id": "bigint", "payload": "string"} | _INGESTION_FIELDS
READINGS: Schema = {"telemetry_id": "bigint"} | TELEMETRY_FIELDS | _INGESTION_FIELDS
DEVICE_EVENTS: Schema = {"record_id": "bigint"} | EVENT_FIELDS | _INGESTION_FIELDS
ASSET_METADATA: Schema = {"record_id": "bigint"} | METADATA_FIELDS | _INGESTION_FIELDS

_SITE: Schema = {"site_id": "string", "site_name": "string", "region_name": "string"}
_BUILDING: Schema = {
    "building_id": "string",
    "site_id": "string",
    "building_name": "string",
    "floors": "int",
}

SITES: Schema = _SITE | {"created_at": "timestamp"}
BUILDINGS: Schema = _BUILDING | {"created_at": "timestamp"}
ASSETS: Schema = {
    "asset_id": "string",
    "building_id": "string",
    "asset_name": "string",
    "asset_type": "string",
    "manufacturer": "string",
    "installation_date": "date",
    "created_at": "timestamp",
}
SITE_UPDATES: Schema = {"update_id": "bigint"} | _SITE | {"updated_at": "timestamp"}
BUILDING_UPDATES: Schema = (
    {"update_id": "bigint"} | _BUILDING | {"updated_at": "timestamp"}
)

# Maintenance work orders and their allowed failure causes.
FAILURE_CAUSES = ("Wear", "Supply", "NothingFound")
MAINTENANCE_LOG: Schema = {
    "work_order_id": "bigint",
    "asset_id": "string",
    "cause": "string",
    "component": "string",
    "failed_at": "timestamp",
    "repaired_at": "timestamp",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
