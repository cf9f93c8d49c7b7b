"""Per-asset time ranges for filtering stored tables to the rows that a batch affects.

The tables are partitioned by the `week` of the filtered time column, so partition pruning skips other weeks.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, sequence

from meterhouse.functions.times import (
    HOUR,
    shift_timestamp,
    time_bucket_start,
    time_bucket,
    utc_week,
)
from meterhouse.operators.joins import join_totals
from meterhouse.sources.tables import partition_filter, collect_partition_values


@dataclass(frozen=True)
class Tails:
    """Open-ended time ranges, one per asset, each starting at that asset's `since` timestamp."""

    starts: DataFrame

    @cached_property
    def _first_week(self) -> str | None:
        return self.starts.agg(utc_week(F.min("since")).cast("string")).first()[0]

    def earlier_by(self, lookback: timedelta) -> "Tails":
        return Tails(
            self.starts.withColumn("since", shift_timestamp("since", -lookback))
        )

    def select(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter `df` to these ranges. A null `time_col` (in the null week partition) counts as a future time."""
        pruned_df = df.filter(
            isnull("week") | (col("week") >= lit(self._first_week).cast("date"))
        )
        is_in_range = isnull(time_col) | (col(time_col) >= col("since"))
        return (
            join_totals(pruned_df, self.starts, ["asset_id"])
            .filter(is_in_range)
            .drop("since")
        )


@dataclass(frozen=True)
class Hours:
    """A set of hourly buckets per asset, represented as distinct (asset_id, slot) rows."""

    cells: DataFrame

    @classmethod
    def covering(
        cls, intervals: DataFrame, start: Column | str, end: Column | str
    ) -> "Hours":
        return cls(
            _explode_hourly_slots(intervals, start, end)
            .select("asset_id", "slot")
            .distinct()
        )

    @classmethod
    def around(cls, df: DataFrame, margin: timedelta) -> "Hours":
        """Return the hourly buckets within `margin` of each row's event time."""
        return cls.covering(
            df,
            shift_timestamp("event_time", -margin),
            shift_timestamp("event_time", margin),
        )

    def __or__(self, other: "Hours") -> "Hours":
        return Hours(self.cells.union(other.cells).distinct())

    def tails(self) -> Tails:
        """Return an open-ended range for each asset, starting at its earliest hour."""
        return Tails(
            self.cells.groupBy("asset_id").agg(
                time_bucket_start(F.min("slot"), HOUR).alias("since")
            )
        )

    @cached_property
    def _weeks(self) -> list[str | None]:
        return collect_partition_values(
            self.cells.withColumn(
                "week", utc_week(time_bucket_start(col("slot"), HOUR))
            ),
            "week",
        )

    def select(self, df: DataFrame, time_col: str) -> DataFrame:
        pruned_df = df.filter(partition_filter("week", self._weeks)).withColumn(
            "slot", time_bucket(time_col, HOUR)
        )
        return pruned_df.join(self.cells, ["asset_id", "slot"], "left_semi").drop(
            "slot"
        )

    def overlapping(self, intervals: DataFrame, start: str, end: str) -> DataFrame:
        """Return the distinct intervals that overlap any of these hourly buckets."""
        return (
            _explode_hourly_slots(intervals, start, end)
            .join(self.cells, ["asset_id", "slot"], "left_semi")
            .drop("slot")
            .distinct()
        )


def _explode_hourly_slots(
    intervals: DataFrame, start: Column | str, end: Column | str
) -> DataFrame:
    return intervals.withColumn(
        "slot", explode(sequence(time_bucket(start, HOUR), time_bucket(end, HOUR)))
    )
