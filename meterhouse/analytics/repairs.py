"""Work order analytics: repair times, downtime, repeat failures and warning coverage."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    sequence,
    struct,
    trim,
    try_divide,
    when,
)

from meterhouse.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    WEEK,
    seconds_between,
    shift_timestamp,
    day_bucket_to_date,
    time_bucket_start,
    time_bucket,
)
from meterhouse.lake.events import select_faults, filter_timeline_events
from meterhouse.operators.picks import first_per_key
from meterhouse.operators.sequences import merge_intervals
from meterhouse.operators.temporal_joins import aggregate_in_time_range, join_next
from meterhouse.schemas import FAILURE_CAUSES


def callouts(work_orders: DataFrame) -> DataFrame:
    """Deduplicate work orders by asset and failure time, keeping the one with the lowest id.

    Orders with a null asset or failure time are dropped. `cause` is trimmed and matched case-insensitively,
    defaulting to "Unknown". If a repair predates its failure, `repaired_at` is set to null but `is_open` stays false.
    """
    valid_orders = work_orders.dropna(subset=["asset_id", "failed_at"])
    cause_matches = (
        when(lower(trim("cause")) == cause.lower(), cause) for cause in FAILURE_CAUSES
    )
    return first_per_key(
        valid_orders, ["asset_id", "failed_at"], ["work_order_id"]
    ).select(
        "asset_id",
        "failed_at",
        coalesce(*cause_matches, lit("Unknown")).alias("cause"),
        "component",
        when(col("repaired_at") >= col("failed_at"), col("repaired_at")).alias(
            "repaired_at"
        ),
        isnull("repaired_at").alias("is_open"),
    )


def _filter_breakdowns(work_orders: DataFrame) -> DataFrame:
    return callouts(work_orders).filter(col("cause") != "NothingFound")


def _hours_between(start_col: str, end_col: str) -> Column:
    return seconds_between(start_col, end_col) / HOUR.total_seconds()


def summarize_repair_times(work_orders: DataFrame, assets: DataFrame) -> DataFrame:
    """Summarize call-outs and repair hours per asset type, cause and component. Unregistered assets get a null type."""
    repair_hours = _hours_between("failed_at", "repaired_at")
    return (
        callouts(work_orders)
        .groupBy("asset_id", "cause", "component")
        .agg(
            count("*").alias("callouts"),
            count_if("is_open").alias("still_open"),
            count(repair_hours).alias("timed_repairs"),
            F.sum(repair_hours).alias("hours"),
            F.max(repair_hours).alias("longest"),
        )
        .join(assets, "asset_id", "left")
        .groupBy("asset_type", "cause", "component")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("callouts", "still_open", "timed_repairs")
            ),
            try_divide(F.sum("hours"), F.sum("timed_repairs")).alias(
                "mean_repair_hours"
            ),
            F.max("longest").alias("max_repair_hours"),
        )
    )


def compute_daily_downtime(work_orders: DataFrame) -> DataFrame:
    """Compute outage counts and downtime hours per asset and day from completed repairs, merging overlaps.

    Repair intervals are split at midnight first, so each sort covers at most one day of an asset.
    """
    day_buckets = sequence(
        time_bucket("failed_at", DAY),
        time_bucket(shift_timestamp("repaired_at", -MICROSECOND), DAY),
    )
    daily_intervals = (
        _filter_breakdowns(work_orders)
        .filter(col("repaired_at") > col("failed_at"))
        .withColumn("day", explode(day_buckets))
        .select(
            "asset_id",
            day_bucket_to_date(col("day")).alias("date"),
            greatest("failed_at", time_bucket_start(col("day"), DAY)).alias("start"),
            least("repaired_at", time_bucket_start(col("day") + 1, DAY)).alias("end"),
        )
    )
    outages = merge_intervals(
        daily_intervals, ["asset_id", "date"], timedelta(0)
    ).groupBy("asset_id", "date")
    return outages.agg(
        count("*").alias("outages"),
        F.sum(_hours_between("start", "end")).alias("down_hours"),
    )


def find_repeat_failures(
    work_orders: DataFrame, horizon: timedelta = WEEK
) -> DataFrame:
    """Find wear repairs followed by another wear failure of the same asset and component within `horizon`."""
    wear_failures = callouts(work_orders).filter(
        (col("cause") == "Wear") & col("component").isNotNull()
    )
    wear_failures = wear_failures.select(
        struct("asset_id", "component").alias("part"), "failed_at", "repaired_at"
    )
    repairs = wear_failures.dropna(subset="repaired_at")
    failure_times = wear_failures.select(
        "part", col("failed_at").alias("failed_again_at")
    )
    hours_to_failure = _hours_between("repaired_at", "failed_again_at").alias(
        "lasted_hours"
    )
    return (
        join_next(
            repairs, failure_times, "part", "repaired_at", "failed_again_at", horizon
        )
        .dropna(subset="failed_again_at")
        .select(
            "part.*", "failed_at", "repaired_at", "failed_again_at", hours_to_failure
        )
    )


def compute_warning_coverage(
    work_orders: DataFrame,
    events: DataFrame,
    lookback: timedelta = DAY,
    tolerance: timedelta = HOUR,
) -> DataFrame:
    """Count the logged breakdowns that devices warned of, reported or missed, per cause and component.

    A breakdown is `warned` if a warning or alarm occurs in the preceding `lookback` period; the earliest one sets the
    lead time. It is `reported` if a fault occurs within `tolerance` on either side, which allows for clock skew
    between the maintenance log and the devices. `events` must be deduplicated by id.
    """
    alerts = filter_timeline_events(
        events.filter(col("event_type").isin("Warning", "Alarm"))
    )
    breakdowns = _filter_breakdowns(work_orders).select(
        "asset_id", "failed_at", "cause", "component"
    )
    for output_col, source_events, time_col, offsets in (
        ("warned_at", alerts, "event_time", (-lookback, -MICROSECOND)),
        ("reported_at", select_faults(events), "fault_time", (-tolerance, tolerance)),
    ):
        breakdowns = aggregate_in_time_range(
            breakdowns,
            source_events,
            "asset_id",
            "failed_at",
            time_col,
            offsets,
            {output_col: (F.min, col(time_col))},
        )
    return breakdowns.groupBy("cause", "component").agg(
        count("*").alias("breakdowns"),
        count("warned_at").alias("warned"),
        count("reported_at").alias("reported"),
        count_if(coalesce("warned_at", "reported_at").isNull()).alias("unannounced"),
        avg(_hours_between("warned_at", "failed_at")).alias("mean_lead_hours"),
    )
