"""Audits for warehouse constraint violations. Feeds are aggregated by key before any join."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from meterhouse.functions.measures import exact_sum, to_kilowatts, zero_if_null
from meterhouse.functions.times import parse_event_time, utc_date
from meterhouse.lake.bronze import is_valid, filter_valid
from meterhouse.operators.joins import union_by_name
from meterhouse.sources.landing import MasterData
from meterhouse.warehouse.constraints import (
    Parents,
    overflows,
    too_long,
    with_unknown_parent,
)
from meterhouse.warehouse.model import ALL_TABLES


def find_duplicate_keys(df: DataFrame, key_col: str, record_id_col: str) -> DataFrame:
    """Return key values that occur in multiple rows. A `record_count` of 1 means one record was redelivered."""
    return (
        df.filter(col(key_col).isNotNull())
        .groupBy(col(key_col).alias("key_value"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(record_id_col).alias("record_count"),
        )
        .filter(col("row_count") > 1)
    )


def find_orphan_keys(df: DataFrame, parents: Parents) -> DataFrame:
    """Return foreign key values missing from their parent table, with row counts, in a single scan of `df`."""
    key_counts_df = df.groupBy(*parents).agg(count("*").alias("rows"))
    foreign_keys_df = key_counts_df.unpivot(
        "rows", list(parents), "column_name", "missing_value"
    ).dropna()
    parent_keys_df = union_by_name(
        parent_df.select(lit(key).alias("column_name"), col(key).alias("missing_value"))
        for key, parent_df in parents.items()
    )
    value_counts_df = foreign_keys_df.groupBy(parent_keys_df.columns).agg(
        F.sum("rows").alias("row_count")
    )
    return value_counts_df.join(parent_keys_df, parent_keys_df.columns, "left_anti")


def count_domain_violations(
    df: DataFrame, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Count null, length and overflow violations per column, against the warehouse column of the same name."""
    columns = df.columns
    checks = {(name, "missing"): isnull(name) for name in required_cols}
    for spec in ALL_TABLES:
        checks |= {
            (c, "too_long"): too_long(c, limit)
            for c, limit in spec.max_lengths.items()
            if c in columns
        }
        checks |= {
            (c, "overflow"): overflows(c, limit)
            for c, limit in spec.magnitude_limits.items()
            if c in columns
        }
    counts = [
        struct(
            lit(name).alias("column_name"),
            lit(kind).alias("violation"),
            count_if(condition).alias("row_count"),
        )
        for (name, kind), condition in checks.items()
    ]
    return (
        df.agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .filter(col("row_count") > 0)
    )


def reconcile_layers(readings_df: DataFrame, master_data: MasterData) -> DataFrame:
    """Reconcile bronze row counts and energy with downstream layers, by ingestion date and site.

    Silver drops invalid rows, the warehouse rejects orphans, and date-based reports exclude rows with no event time.
    """
    totals_df = readings_df.groupBy(
        utc_date("ingestion_timestamp").alias("arrival_date"),
        *master_data.by_key(),
        is_valid().alias("is_valid"),
        parse_event_time("timestamp_text").isNull().alias("is_undated"),
    ).agg(count("*").alias("rows"), exact_sum(to_kilowatts()).alias("energy"))
    status = (
        when(~col("is_valid"), "invalid")
        .when(col("unknown_parent").isNotNull(), "orphan")
        .when(col("is_undated"), "undated")
        .otherwise("reportable")
    )
    is_reportable = col("fate") == "reportable"
    return (
        with_unknown_parent(totals_df, master_data.by_key())
        .withColumn("fate", status)
        .groupBy("arrival_date", "site_id")
        .agg(
            F.sum("rows").alias("bronze_rows"),
            *(
                zero_if_null(F.sum(when(col("fate") == name, col("rows")))).alias(
                    f"{name}_rows"
                )
                for name in ("invalid", "orphan", "undated", "reportable")
            ),
            zero_if_null(exact_sum(when(is_reportable, col("energy")))).alias(
                "reportable_energy"
            ),
            zero_if_null(exact_sum(when(~is_reportable, col("energy")))).alias(
                "lost_energy"
            ),
        )
    )


def find_hierarchy_mismatches(
    readings_df: DataFrame, master_data: MasterData
) -> DataFrame:
    """Return locations reported by registered assets that differ from their site or building in master data."""
    reported_df = (
        filter_valid(readings_df)
        .groupBy("asset_id", "site_id", "building_id")
        .agg(
            count("*").alias("reading_count"),
            F.min("ingestion_timestamp").alias("first_seen"),
            F.max("ingestion_timestamp").alias("last_seen"),
        )
    )
    registered_df = master_data.assets.join(
        master_data.buildings, "building_id", "left"
    ).selectExpr(
        "asset_id",
        "site_id AS registered_site_id",
        "building_id AS registered_building_id",
    )
    return (
        reported_df.join(registered_df, "asset_id")
        .filter(
            "site_id != registered_site_id OR building_id != registered_building_id"
        )
        .select(
            "asset_id",
            "site_id",
            "building_id",
            "registered_site_id",
            "registered_building_id",
            "reading_count",
            "first_seen",
            "last_seen",
        )
    )
