"""Corpus preprocessing pipeline: language filtering, toxicity filtering, near-deduplication and sequence packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory used to train the models. Every stage
except the last filters `docs` without changing its schema or values. All stages return an empty DataFrame for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from meterhouse.llm.corpus import (
    NEAR_DUPLICATE_SIMHASH,
    TOXICITY_THRESHOLD,
    Corpus,
    pack_training_sequences,
)
from meterhouse.llm.language import UNDETERMINED
from meterhouse.session import stored

MIN_LANGUAGE_CONFIDENCE = 0.5
MIN_KNOWN_SCRIPT_RATIO = 0.5


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the input row in a struct, so model outputs cannot overwrite its columns."""
    return docs.select("text", struct("*").alias("document"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, are mostly in an unknown script, or have low language confidence."""
    predictions = Corpus(spark, sf_dir).language_model().predict(_nest_input_row(docs))
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_CONFIDENCE
    )
    return predictions.filter(
        is_known_language & (col("script_share") >= MIN_KNOWN_SCRIPT_RATIO)
    ).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold. Null and empty texts are kept."""
    scored = Corpus(spark, sf_dir).toxicity_model().score(_nest_input_row(docs))
    return scored.filter(col("score") < TOXICITY_THRESHOLD).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the row with the smallest id per group."""
    return NEAR_DUPLICATE_SIMHASH.deduplicate(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per segment with its token ids."""
    return pack_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = Corpus(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
