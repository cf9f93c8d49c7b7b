"""Database-style insert constraints, implemented as Spark checks that quarantine invalid rows instead of failing."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, length, lit, when

from meterhouse.functions.measures import is_finite, to_decimal
from meterhouse.operators.joins import lookup
from meterhouse.warehouse.model import TableSpec

# Maps each foreign key column to the parent table it references.
Parents = Mapping[str, DataFrame]


def too_long(column: str, limit: int) -> Column:
    return length(column) > limit


def overflows(column: str, limit: int) -> Column:
    """Check for overflow after rounding, so 999.995 overflows a limit of 1000. Non-finite values load as null."""
    return is_finite(column) & (F.abs(column) >= (200 * limit - 1) / 200)


def with_unknown_parent(df: DataFrame, parents: Parents) -> DataFrame:
    """Add an `unknown_parent` column naming the first unmatched foreign key, such as `unknown_site`.

    This runs one join per parent table, so `df` should already be aggregated by its keys.
    """
    columns, reasons = df.columns, []
    for key, parent_df in parents.items():
        df = df.join(parent_df.select(key, lit(True).alias(f"_has_{key}")), key, "left")
        is_unknown = col(key).isNotNull() & col(f"_has_{key}").isNull()
        reasons.append(when(is_unknown, f"unknown_{key.removesuffix('_id')}"))
    return df.select(*columns, coalesce(*reasons).alias("unknown_parent"))


def with_reject_reason(
    df: DataFrame,
    spec: TableSpec,
    parents: Parents,
    row_id: Sequence[str],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add `reject_reason`: the first failed check (missing_id, unknown_<parent>, too_long, overflow), or null.

    Only declared columns present in `df` are checked. Foreign keys are validated on their distinct
    combinations, and only the few that fail are joined back, so `df` is normally not shuffled.
    To save a scan of `df`, pass a smaller `keys_df` that contains all of those combinations.
    """
    columns = df.columns
    reasons = [when(col(spec.key).isNull(), "missing_id")]
    if foreign_keys := [key for key in spec.foreign_keys if key in columns]:
        distinct_keys_df = (
            (df if keys_df is None else keys_df).select(foreign_keys).distinct()
        )
        resolved_df = with_unknown_parent(
            distinct_keys_df, {key: parents[key] for key in foreign_keys}
        )
        df = lookup(
            df,
            resolved_df.filter(col("unknown_parent").isNotNull()),
            foreign_keys,
            row_id,
            rare=True,
        )
        reasons.append(col("unknown_parent"))
    reasons += [
        when(too_long(c, limit), "too_long")
        for c, limit in spec.max_lengths.items()
        if c in columns
    ]
    reasons += [
        when(overflows(c, limit), "overflow")
        for c, limit in spec.magnitude_limits.items()
        if c in columns
    ]
    return df.select(*columns, coalesce(*reasons).alias("reject_reason"))


def conform(
    df: DataFrame,
    spec: TableSpec,
    parents: Parents,
    load_time: datetime,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Validate each row once and cast valid rows to the table's types. Rows with a `reject_reason` keep raw values."""
    checked_df = with_reject_reason(df, spec, parents, [spec.key], keys_df)
    is_valid = isnull("reject_reason")
    column_exprs = {name: when(~is_valid, col(name)) for name in spec.evidence}
    for name in spec.magnitude_limits:
        column_exprs[name] = when(
            is_valid & is_finite(name), to_decimal(name, spec.columns[name])
        )
        column_exprs[f"raw_{name}"] = when(~is_valid, col(name))
    column_exprs[spec.audit_column] = coalesce(
        spec.audit_column, when(is_valid, lit(load_time))
    )
    return checked_df.withColumns(column_exprs)
