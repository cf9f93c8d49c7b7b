"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 1 << 53


def bounded_sample(
    df: DataFrame, size: int, *keys: str, total: int | None = None
) -> DataFrame:
    """Sample up to `size` rows with the lowest hash of `keys`. `total` is the input row count, computed if omitted.

    Prefilters to about twice `size` rows so that the combined task output does not grow with the number of tasks.
    """
    total = df.count() if total is None else total
    key_hash = pmod(xxhash64(*keys), lit(_HASH_RANGE))
    return (
        df.filter(key_hash < _HASH_RANGE * min(1.0, (2 * size + 50) / max(total, 1)))
        .orderBy(key_hash)
        .limit(size)
    )
