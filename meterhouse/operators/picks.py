"""Row selection: top N per key and non-null filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, row_number


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `position`.

    Spark applies the limit in every map task before the shuffle (a partial `WindowGroupLimit`),
    so even a hot key shuffles at most `n` rows per task.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where an expensive computed column is not null, evaluating it only once.

    A plain filter is pushed down below the projection that defines the column, which evaluates it twice.
    Passing the column through a generator blocks predicate pushdown for this filter and all later ones.
    """
    return df.withColumn(column, explode(array(column))).filter(col(column).isNotNull())
