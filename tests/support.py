"""Helpers for building small test tables and comparing results."""

import itertools
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.schemas import DEVICE_EVENTS, READINGS, to_ddl
from meterhouse.sources.landing import TABLES
from meterhouse.statements import get_sql_statement

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_feed_offsets = itertools.count(1)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_reading(timestamp_text="2024-03-01T10:00:00Z", **overrides):
    """Build a default reading at the next feed offset, with `overrides` applied."""
    return {
        "telemetry_id": next(_feed_offsets),
        "timestamp_text": timestamp_text,
        "site_id": "north",
        "building_id": "hall",
        "asset_id": "pump",
        "sensor_id": "probe",
        "temperature": 20.0,
        "humidity": 50.0,
        "pressure": 1013.25,
        "vibration": 1.0,
        "power_consumption": 100.0,
        "operating_mode": "Normal",
        "ingestion_timestamp": utc("2024-03-01 12:00"),
    } | overrides


def event(timestamp_text="2024-03-01T10:00:00Z", **overrides):
    """Build a fault event with a unique ID at the next feed offset, with `overrides` applied."""
    offset = next(_feed_offsets)
    return {
        "record_id": offset,
        "event_id": f"e{offset}",
        "timestamp_text": timestamp_text,
        "asset_id": "pump",
        "event_type": "Fault",
        "severity": "Low",
        "message": "stalled",
        "ingestion_timestamp": utc("2024-03-01 12:00"),
    } | overrides


def message(payload):
    return {
        "message_id": next(_feed_offsets),
        "payload": payload,
        "ingestion_timestamp": utc("2024-03-18 12:00"),
    }


MASTER_DATA = {
    "sites": [{"site_id": "north"}],
    "buildings": [{"building_id": "hall", "site_id": "north"}],
    "assets": [{"asset_id": "pump", "building_id": "hall", "asset_type": "Pump"}],
}


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    records = (
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records), to_ddl(schema))


def make_readings_df(spark, rows):
    return make_df(spark, READINGS, rows)


def make_events_df(spark, rows):
    return make_df(spark, DEVICE_EVENTS, rows)


def append_landing_file(landing_dir, table_name, rows):
    """Append a Parquet file to a landing table."""
    table_dir = Path(landing_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[table_name], rows),
        table_dir / f"part-{next(_feed_offsets)}.parquet",
    )


def write_landing(landing_dir, **tables):
    """Write the given rows to a landing directory and return its path. Unspecified tables are written empty."""
    for table_name in TABLES:
        append_landing_file(landing_dir, table_name, tables.get(table_name, []))
    return str(landing_dir)


def data_files(directory):
    return {str(path) for path in Path(directory).rglob("*.parquet")}


@contextmanager
def unreadable(paths):
    """Temporarily overwrite files with zeros so that any job that reads one of them fails."""
    original_contents = {Path(path): Path(path).read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        assert path.exists(), f"{path} was rewritten"
        path.write_bytes(content)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_dicts(data):
    """Collect a DataFrame or Arrow table as dicts, with all timestamps in UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    utc_fields = [
        f.with_type(_ARROW_TYPES["timestamp"]) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def collect_tuples(data, *columns):
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row[name] for name in columns or row) for row in collect_dicts(data)]


def assert_rows_equal(actual, expected):
    """Assert that two collections of tuples are equal within floating-point tolerance, ignoring row order."""

    def sort_key(row):
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [
            f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in itertools.zip_longest(
        actual, expected, fillvalue=()
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result_df, query, data_dir):
    """Assert that `result_df` matches the columns and rows of the query's SQL statement, and return the row count."""
    expected = run_sql(get_sql_statement(query), data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(collect_tuples(result_df), collect_tuples(expected))
    return expected.num_rows
