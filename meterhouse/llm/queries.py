"""Predefined jobs over a corpus directory. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    unhex,
)

from meterhouse.llm.bpe_automaton import Codec
from meterhouse.llm.corpus import (
    BYTE_VOCABULARY,
    LANGUAGE_HOLDOUT,
    NEAR_DUPLICATE_SIMHASH,
    TOXICITY_THRESHOLD,
    TOXICITY_HOLDOUT,
    WORD_VOCABULARY,
    Corpus,
    pack_training_sequences,
)
from meterhouse.llm.grid_join import GridJoin
from meterhouse.llm.neighbours import NeighbourIndex
from meterhouse.llm.sharding import assign_shards
from meterhouse.llm.token_counts import count_tokens
from meterhouse.llm.token_store import TokenStore
from meterhouse.llm.vocabulary import MergeVocabulary, Vocabulary
from meterhouse.session import resolve_output_dir

RECORD_OVERHEAD_BYTES = 16


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on a 75% split."""
    corpus = Corpus(spark, data_dir)
    scored_df = corpus.toxicity_model().score(corpus.read("documents"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        TOXICITY_HOLDOUT.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids, terminated by id 2, to a compressed store and summarize its contents."""
    store_dir = resolve_output_dir(spark, output_dir)
    vocabulary = Vocabulary.load(BYTE_VOCABULARY, tokenizer_dir)
    TokenStore.write(
        Corpus(spark, data_dir).read("documents"), store_dir, vocabulary, end_id=2
    )
    documents_df = TokenStore.open(spark, store_dir).read(spark)
    return documents_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "frame_bytes"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into cost-balanced sequences of 2,048 tokens and return the position of each piece."""
    return pack_training_sequences(
        Corpus(spark, data_dir).read("documents"), tokenizer_dir
    ).drop("ids")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping duplicate texts in the same shard."""
    text = coalesce(col("text").cast("string"), lit(""))
    records_df = (
        Corpus(spark, data_dir)
        .read("documents")
        .select(
            "doc_id",
            (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
            crc32(text).alias("text_crc32"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    return assign_shards(records_df, "digest", "size", shards=shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's word-level BPE token ids and of the decoded text."""
    codec = Codec(MergeVocabulary.load(WORD_VOCABULARY, tokenizer_dir))
    return codec.round_trip(Corpus(spark, data_dir).read("documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    components_df = NEAR_DUPLICATE_SIMHASH.components(
        Corpus(spark, data_dir).read("documents")
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_components(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag the one to keep from each cluster."""
    components_df = GridJoin(threshold).components(
        Corpus(spark, data_dir).read("embeddings"), label_column="label"
    )
    return components_df.withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split."""
    corpus = Corpus(spark, data_dir)
    scored_df = corpus.language_model().predict(corpus.read("documents"))
    return scored_df.select(
        "doc_id",
        LANGUAGE_HOLDOUT.holds().alias("held_out"),
        "lang_pred",
        "score",
        "script_share",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a context window of `limit` tokens."""
    vocabulary = MergeVocabulary.load(BYTE_VOCABULARY, tokenizer_dir)
    counts_df = count_tokens(Corpus(spark, data_dir).read("documents"), vocabulary)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find `k` approximate nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings_df = Corpus(spark, data_dir).read("embeddings")
    index = NeighbourIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    calibration = index.calibrate(queries_df, k)
    return index.search(queries_df, k, calibration.probes).withColumn(
        "sampled_recall", lit(calibration.recall)
    )
