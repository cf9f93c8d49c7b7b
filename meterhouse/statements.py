"""Reference implementations of the queries in plain DuckDB SQL, used by the tests to verify results.

A query's reference SQL is in `sql/<name>.sql` next to its module. It is written for clarity, not for scale,
and may use the shared views below, which are prepended as common table expressions (CTEs).
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# In dependency order: later views may reference earlier ones.
SHARED_VIEWS = (
    "decoded_telemetry",
    "silver_readings",
    "silver_messages",
    "timed_readings",
    "timed_deliveries",
    "unique_events",
    "timed_faults",
    "sited_fault_hours",
    "logged_callouts",
    "rule_outcomes",
    "tree_nodes",
    "accepted_sites",
    "accepted_buildings",
    "accepted_assets",
    "placed_readings",
    "accepted_telemetry",
    "accepted_energy",
    "accepted_events",
)
_VIEW_FOLDER = Path(__file__).parent / "sql"

# SQL macros that statements may call with a single simple argument, such as a column name.
_MACROS = {
    "EVENT_TIME": (
        r"CASE WHEN regexp_full_match(trim({0}, ' '),"
        r" '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?')"
        r" THEN try_cast(regexp_replace(trim({0}, ' '), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
        r" - to_minutes(coalesce(60 * try_cast(regexp_extract({0}, '([+-]\d\d):\d\d *$', 1) AS INT)"
        r" + try_cast(regexp_replace({0}, '.*([+-])\d\d:(\d\d) *$', '\1\2') AS INT), 0)) END"
    ),
    "UTC": "make_timestamp(epoch_us({0}))",
    "ROUNDED": "round(try_cast(CAST({0} AS VARCHAR) AS DECIMAL(34, 16)), 2)",
    "KILOWATTS": "round(try_cast(CAST({0} AS VARCHAR) AS DECIMAL(34, 16)) * 0.001, 2)",
    "STRICT_DATE": r"CASE WHEN regexp_full_match({0}, ' *\d{{4}}-\d\d-\d\d *') THEN try_cast(trim({0}) AS DATE) END",
    "JSON_OBJECT_OF": "CASE WHEN json_valid({0}) THEN CASE WHEN json_type({0}) = 'OBJECT' THEN {0} END END",
}


def get_sql_statement(query: Callable) -> str | None:
    """Return the query's self-contained reference SQL over the landing tables, or None if it has no SQL version."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    body, ctes = path.read_text(), []
    for name in reversed(SHARED_VIEWS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (body, *ctes)):
            ctes.insert(
                0, f"{name} AS (\n{(_VIEW_FOLDER / f'{name}.sql').read_text()})"
            )
    statement = (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})" if ctes else body
    )
    return re.sub(
        rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)",
        lambda match: _MACROS[match[1]].format(match[2]),
        statement,
    )
