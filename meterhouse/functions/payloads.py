"""Strict decoding and encoding of JSON payloads."""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    replace,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)

from meterhouse.functions.measures import finite_or_null
from meterhouse.schemas import JSON_NAMES, Schema, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TYPE_BY_FIRST_CHARACTER = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Randomly generated so that a payload cannot forge it.
_SENTINEL = secrets.token_hex(8)


def _parse_object(payload: Column, data_type: str, sentinel_field: str) -> Column:
    """Parse the payload as `data_type`, returning null unless it is exactly one JSON object.

    `from_json` ignores trailing content, so the payload is wrapped in an array with a sentinel object and
    parsed in a single pass. An intact sentinel shows that the whole payload was consumed.
    `data_type` must accept a string in `sentinel_field`.
    """
    suffix = f",{json.dumps({sentinel_field: _SENTINEL})}]"
    pair = from_json(
        concat(lit("["), payload, lit(suffix)),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_valid_payload(parsed: Column) -> Column:
        return when(get(parsed, 1)[sentinel_field] == _SENTINEL, parsed[0])

    return transform(array(pair), extract_valid_payload)[0]


def decode_fields(payload: str, fields: Schema) -> Column:
    """Decode the payload into one column per field, all null unless it is exactly one JSON object.

    A type mismatch nulls only the affected field. The result is a generator expression, which blocks
    predicate pushdown so that downstream filters do not reparse the payload for each column.
    """
    json_schema = {
        JSON_NAMES.get(name, name): data_type for name, data_type in fields.items()
    }
    sentinel_field = next(
        name for name, data_type in json_schema.items() if data_type == "string"
    )
    return inline(
        array(
            _parse_object(
                col(payload), f"struct<{to_ddl(json_schema)}>", sentinel_field
            )
        )
    ).alias(*fields)


def encode_fields(fields: Schema) -> Column:
    """Serialize all fields as single-line JSON. JSON has no NaN or infinity, so those are written as null."""
    values = [
        (finite_or_null(name) if data_type == "double" else col(name)).alias(
            JSON_NAMES.get(name, name)
        )
        for name, data_type in fields.items()
    ]
    return to_json(struct(*values), {"ignoreNullFields": "false"})


def infer_field_types(payload: str) -> Column:
    """Return (field_name, json_type) per top-level field, in order, or null unless the payload is one JSON object.

    When parsed as strings, "17" and 17 are indistinguishable. Inserting a space after every quote
    keeps the JSON valid and makes strings the only values that start with a space.
    """
    padded_payload = replace(col(payload), lit('"'), lit('" '))
    type_lookup = create_map(
        *(lit(text) for pair in _TYPE_BY_FIRST_CHARACTER.items() for text in pair)
    )

    def describe_field(entry: Column) -> Column:
        name = replace(substr(entry["key"], lit(2)), lit('" '), lit('"'))
        first_char = substring(coalesce(entry["value"], lit("null")), 1, 1)
        json_type = coalesce(try_element_at(type_lookup, first_char), lit("number"))
        return struct(name.alias("field_name"), json_type.alias("json_type"))

    return transform(
        map_entries(_parse_object(padded_payload, "map<string, string>", "end")),
        describe_field,
    )
