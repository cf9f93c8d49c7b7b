"""Corpus loading, model training and shared settings for the built-in jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from meterhouse.llm.language import LanguageModel
from meterhouse.llm.packing import pack_documents
from meterhouse.llm.simhash import SimHash
from meterhouse.llm.toxicity import ToxicityModel
from meterhouse.llm.vocabulary import Vocabulary

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=3, seed=42)


@dataclass(frozen=True)
class Holdout:
    """One fold of the documents, excluded from training and reserved for evaluation."""

    folds: int
    fold: int

    def holds(self) -> Column:
        """Return a predicate for membership in the holdout fold. It is false for a null `doc_id`."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(self.fold)


LANGUAGE_HOLDOUT = Holdout(folds=5, fold=0)
TOXICITY_HOLDOUT = Holdout(folds=4, fold=2)


@dataclass(frozen=True)
class Corpus:
    """A directory with one Parquet file or subdirectory per table, named `<name>.parquet`.

    The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic) and `embeddings` (vec_id, embedding,
    label). Extra columns are allowed, and a job requires only the tables and columns it reads.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def language_model(self) -> LanguageModel:
        return LanguageModel.fit(
            self.read("documents").filter(~LANGUAGE_HOLDOUT.holds())
        )

    def toxicity_model(self) -> ToxicityModel:
        return ToxicityModel.fit(
            self.read("documents"),
            self.read("labels").filter(~TOXICITY_HOLDOUT.holds()),
        )


def pack_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` into 2,048-token sequences with end-of-document token id 1, and add a checksum per segment."""
    segments = pack_documents(
        docs, Vocabulary.load(BYTE_VOCABULARY, tokenizer_dir), end_id=1, capacity=2048
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )
