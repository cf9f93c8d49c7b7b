"""PageRank over a temporal precedence graph, without materializing the edges.

Within a slot of a scope, every member has an edge to each member that appeared strictly earlier. The edge
count is quadratic in the slot size, but computing the inflow is not: a member's inflow is the sum of the
per-edge contributions of all later members, which is a running total.

Dangling nodes and the random jump both contribute equally to every member, so the scores are
proportional to the solution of `weight = 1 + damping * inflow`. That is a series whose first term is 1 and
in which each later term is the damped inflow of the previous one. Terms are computed in small batches and the
rest of each scope's series is extrapolated from them, which converges in far fewer steps than plain iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from meterhouse.functions.times import SECOND, time_bucket
from meterhouse.operators.joins import join_totals
from meterhouse.operators.ranking import add_running_totals
from meterhouse.session import make_iteration_materializer

# Slots are summed in bands of about this many members, to distribute a large slot across many tasks.
BAND_SIZE = 500_000

_SLOT_KEYS = ["scope", "slot"]
_TERM_COLUMNS = [f"term{step}" for step in range(9)]


def compute_precedence_rank(
    occurrences: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-10,
    band_size: int = BAND_SIZE,
) -> DataFrame:
    """Return (scope, member, score) for each member with at least one edge. Scores sum to 1.

    `occurrences` has one (scope, slot, member, time) row per member and slot, with each member in exactly one
    scope. It is read several times, so pass a stored table. Iteration stops only when no member's absolute
    residual exceeds `tolerance`, which also bounds the relative error of every weight.
    """
    materialize = make_iteration_materializer(occurrences.sparkSession)
    state = materialize(_init_rank_state(occurrences, damping, band_size))
    while not state.filter(F.abs(_TERM_COLUMNS[-1]) > tolerance).isEmpty():
        for _ in _TERM_COLUMNS[1:]:
            state = _with_next_term(state, band_size)
        state = materialize(_extrapolate_weights(materialize(state)))
    weights = state.groupBy("scope", "member").agg(F.max("weight").alias("weight"))
    (total_weight,) = weights.agg(F.sum("weight")).first()
    return weights.select(
        "scope", "member", (col("weight") / (total_weight or 1.0)).alias("score")
    )


def _init_rank_state(
    occurrences: DataFrame, damping: float, band_size: int
) -> DataFrame:
    """Initialize the member's per-edge `share`, `weight` and terms for each occurrence in a slot with edges.

    `place` is the number of strictly earlier occurrences in the slot. Bands follow `place` but may split ties.
    """
    time_counts = occurrences.groupBy(*_SLOT_KEYS, "time").count()
    ranked = add_running_totals(
        time_counts,
        _SLOT_KEYS,
        ["time"],
        time_bucket("time", SECOND),
        {"reached": col("count")},
    )
    ranked = ranked.filter("count < reached_overall").withColumn(
        "place", col("reached") - col("count")
    )
    band = floor((col("place") + pmod(xxhash64("member"), "count")) / band_size)
    out_degree = greatest(F.sum("place").over(Window.partitionBy("member")), lit(1))
    return (
        join_totals(occurrences, ranked, [*_SLOT_KEYS, "time"])
        .select(
            *_SLOT_KEYS,
            band.alias("band"),
            "place",
            "member",
            (damping / out_degree).alias("share"),
        )
        .withColumns(
            {
                name: lit(float(name == _TERM_COLUMNS[-1]))
                for name in ("weight", *_TERM_COLUMNS)
            }
        )
    )


def _with_next_term(state: DataFrame, band_size: int) -> DataFrame:
    """Add the next term and drop the oldest, using an aggregate, a per-band running total and a per-member sum.

    Each occurrence also emits its contribution to the end of every earlier band. These contributions are
    pre-aggregated before the shuffle and let each band be processed independently.
    """
    band_window_sql = "PARTITION BY scope, slot, band ORDER BY place DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    state_columns = {
        "share": "share",
        "weight": "weight",
        **dict(zip(_TERM_COLUMNS, _TERM_COLUMNS[1:])),
    }
    keys = [*_SLOT_KEYS, "band", "place", "member"]
    return (
        state.selectExpr("*", "explode(sequence(0, band)) AS target")
        .selectExpr(
            *_SLOT_KEYS,
            "target AS band",
            f"least(place, (target + 1) * {band_size}) AS place",
            *(
                f"if(target = band, {source}, NULL) AS {name}"
                for name, source in {"member": "member", **state_columns}.items()
            ),
            f"share * {_TERM_COLUMNS[-1]} AS sent",
        )
        .groupBy(*keys, *state_columns)
        .agg(F.sum("sent").alias("sent"))
        .selectExpr("*", f"coalesce(sum(sent) OVER ({band_window_sql}), 0) AS received")
        .filter("member IS NOT NULL")
        .selectExpr(
            *keys,
            *state_columns,
            f"sum(received) OVER (PARTITION BY member) AS {_TERM_COLUMNS[-1]}",
        )
    )


def _least_squares_coefficients(inner_products: Column) -> Column:
    """Solve for the coefficients that minimize the norm of a linear combination of a scope's terms.

    The system is built from the terms' inner products, and the coefficients sum to 1.
    """
    num_unknowns = len(_TERM_COLUMNS) - 1

    @arrow_udf("array<double>")
    def solve(systems: pa.Array) -> pa.Array:
        equations = (
            systems.flatten().to_numpy().reshape(-1, num_unknowns, num_unknowns + 1)
        )
        coefficients = -(np.linalg.pinv(equations[:, :, :-1]) @ equations[:, :, -1:])[
            :, :, 0
        ]
        return pa.array(
            list(np.column_stack([coefficients, 1 - coefficients.sum(axis=1)]))
        )

    return solve(inner_products)


def _extrapolate_weights(state: DataFrame) -> DataFrame:
    """Add the terms to the weights and store each member's residual as the latest term.

    The residual of a partial sum of the series is exactly the next term, so the residual of a linear combination
    of partial sums is the same combination of terms. A scope uses its least-squares combination only if it has
    a lower total error than the longest partial sum, whose total error is guaranteed to have decreased.
    """
    *earlier_terms, last_term = _TERM_COLUMNS
    term_diffs = [f"({term} - {last_term})" for term in earlier_terms]
    inner_products = expr(
        f"array({', '.join(f'sum({x} * {y})' for x in term_diffs for y in (*term_diffs, last_term))})"
    )
    coefficients = state.groupBy("scope").agg(inner_products.alias("products"))
    coefficients = coefficients.select(
        "scope", _least_squares_coefficients(col("products")).alias("mix")
    )
    residual_sql = " + ".join(
        f"mix[{step}] * {term}" for step, term in enumerate(_TERM_COLUMNS)
    )
    increment_sql = " + ".join(
        f"mix[{step}] * ({' + '.join(_TERM_COLUMNS[:step])})"
        for step in range(1, len(_TERM_COLUMNS))
    )
    extrapolated = join_totals(state, coefficients, ["scope"]).selectExpr(
        "*", f"{residual_sql} AS error", f"{increment_sql} AS gain"
    )
    residual_changes = extrapolated.groupBy("scope", "member").agg(
        F.max(F.abs("error") - F.abs(last_term)).alias("change")
    )
    improvement_flags = residual_changes.groupBy("scope").agg(
        (F.sum("change") < 0).alias("is_better")
    )
    updates = {
        "weight": expr(f"weight + if(is_better, gain, {' + '.join(earlier_terms)})"),
        last_term: expr(f"if(is_better, error, {last_term})"),
    }
    return (
        join_totals(extrapolated, improvement_flags, ["scope"])
        .withColumns(updates)
        .select(state.columns)
    )
