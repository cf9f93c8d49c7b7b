"""Frequent itemset mining over event messages."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, size, sort_array, when

from meterhouse.functions.times import utc_date
from meterhouse.lake.events import filter_timeline_events
from meterhouse.operators.joins import lookup
from meterhouse.session import checkpoint_dataframe

_BASKET_KEYS = ["asset_id", "date"]


def mine_message_patterns(
    events: DataFrame, min_support_percent: float = 1, min_baskets: int = 5
) -> DataFrame:
    """Find frequent itemsets of two or more messages with FP-growth, using one basket per asset and date.

    Infrequent messages cannot appear in a frequent itemset, so they are pruned before baskets are built.
    This keeps baskets small even for assets with high-cardinality messages.
    """
    dated_events = filter_timeline_events(events).withColumn(
        "date", utc_date("event_time")
    )
    items = checkpoint_dataframe(
        dated_events.select(*_BASKET_KEYS, "message").dropna().distinct()
    )
    num_baskets = max(items.select(_BASKET_KEYS).distinct().count(), 1)
    min_count = max(min_baskets, math.ceil(num_baskets * min_support_percent / 100))
    frequent_messages = (
        items.groupBy("message").count().filter(col("count") >= min_count)
    )
    message_if_frequent = when(col("count").isNotNull(), col("message"))
    items_with_counts = lookup(items, frequent_messages, ["message"], _BASKET_KEYS)
    baskets = checkpoint_dataframe(
        items_with_counts.groupBy(_BASKET_KEYS).agg(
            collect_list(message_if_frequent).alias("items")
        )
    )
    # FP-growth uses ceil(minSupport * num_baskets), so subtracting 0.5 gives a threshold of exactly `min_count`.
    itemsets = (
        FPGrowth(minSupport=min((min_count - 0.5) / num_baskets, 1.0))
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(size("items") >= 2).select(
        sort_array("items").alias("messages"),
        col("freq").alias("basket_count"),
        (col("freq") / num_baskets).alias("support"),
    )
