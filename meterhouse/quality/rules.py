"""Column-level validation rules, and suites that evaluate them in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    greatest,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from meterhouse.lake.bronze import REQUIRED_COLUMNS
from meterhouse.schemas import OPERATING_MODES

# Inclusive ranges of the values that a working sensor can report.
PLAUSIBLE_RANGES = {
    "temperature": (-10, 50),
    "humidity": (0, 100),
    "power_consumption": (0, 1000),
}


def is_plausible(measure: str) -> Column:
    return col(measure).between(*PLAUSIBLE_RANGES[measure])


def null_if_implausible(measure: str) -> Column:
    """Return the measure if it is within its plausible range, otherwise null."""
    return when(is_plausible(measure), col(measure))


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. `applies` and `broken` are never null, and `broken` implies `applies`."""

    column: str
    kind: str
    applies: Column
    broken: Column


def not_null(column: str) -> Rule:
    return Rule(column, "not_null", lit(True), isnull(column))


def between(column: str, low: float, high: float) -> Rule:
    """Build an inclusive range rule. Nulls and NaN are skipped; infinities are out of range."""
    applies = isnotnull(column) & ~isnan(column)
    return Rule(column, "between", applies, applies & ~col(column).between(low, high))


def in_set(column: str, allowed_values: Sequence[str]) -> Rule:
    """Build an allowed-values rule. Nulls are skipped; matching is case- and whitespace-sensitive."""
    applies = isnotnull(column)
    return Rule(column, "in_set", applies, applies & ~col(column).isin(*allowed_values))


@dataclass(frozen=True)
class Suite:
    """A named list of rules. It reports and flags violations, but never fails a job or modifies a value."""

    name: str
    rules: Sequence[Rule]

    def tally(self, df: DataFrame, *group_cols: Column) -> DataFrame:
        """Count `evaluated` and `unexpected` rows per group and rule. Also supports streaming DataFrames."""
        rule_metrics = [
            struct(
                lit(rule.column).alias("column_name"),
                lit(rule.kind).alias("rule"),
                count_if(rule.applies).alias("evaluated"),
                count_if(rule.broken).alias("unexpected"),
            )
            for rule in self.rules
        ]
        counts_df = df.groupBy(*group_cols).agg(array(*rule_metrics).alias("outcomes"))
        results_df = counts_df.select("*", inline("outcomes")).drop("outcomes")
        return results_df.withColumn("success", col("unexpected") == 0)

    def report(self, df: DataFrame) -> DataFrame:
        """Return one result row per rule. Any violation fails its rule, and any failed rule fails the suite."""
        unexpected_pct = try_divide(100 * col("unexpected"), "evaluated").alias(
            "unexpected_pct"
        )
        results_df = self.tally(df).select(
            "column_name", "rule", "evaluated", "unexpected", unexpected_pct, "success"
        )
        return _with_suite_success(results_df, col("success"))

    def spot_check(
        self, df: DataFrame, newest_by: Sequence[str], sample_size: int = 1000
    ) -> DataFrame:
        """Validate the latest `sample_size` rows, returning per-row `failed_rules` and overall `suite_success`."""
        failed_rule_count = sum(
            (rule.broken.cast("int") for rule in self.rules), lit(0)
        )
        results_df = df.select(*newest_by, failed_rule_count.alias("failed_rules"))
        sample_df = results_df.orderBy(*(desc(column) for column in newest_by)).limit(
            sample_size
        )
        return _with_suite_success(sample_df, col("failed_rules") == 0)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into unchanged valid rows and invalid rows with a comma-separated `failed_columns` column."""
        is_invalid = greatest(lit(False), *(rule.broken for rule in self.rules))
        failed_columns = concat_ws(
            ",", *(when(rule.broken, rule.column) for rule in self.rules)
        )
        return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
            "failed_columns", failed_columns
        )


def _with_suite_success(results_df: DataFrame, passed: Column) -> DataFrame:
    """Add `suite_success` to a small, bounded result, such as one row per rule or a sample."""
    collected_df = results_df.agg(
        collect_list(struct("*")).alias("rows"), bool_and(passed).alias("suite_success")
    )
    return collected_df.select(inline("rows"), "suite_success")


def build_telemetry_suite() -> Suite:
    """Build the suite of seven telemetry rules: required columns, measure ranges and allowed operating modes."""
    return Suite(
        "telemetry",
        [
            *(not_null(column) for column in REQUIRED_COLUMNS),
            *(
                between(measure, low, high)
                for measure, (low, high) in PLAUSIBLE_RANGES.items()
            ),
            in_set("operating_mode", OPERATING_MODES),
        ],
    )
