"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterhouse.llm import ragged
from meterhouse.llm.tasks import (
    Columns,
    map_batches,
    iter_slices,
    sanitize_text,
    with_computed_columns,
)

UNDETERMINED = "und"
MAX_MODEL_BYTES = 128 << 20

_SLICE_BYTES = 1 << 18
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Normalize ASCII digits, punctuation and control characters to spaces, since they carry no language signal.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters else _SPACE
    for byte in range(256)
)


@dataclass(frozen=True)
class NGramHasher:
    """Hashes lowercase n-grams of 1 to `longest` characters into 2**`bits` buckets."""

    longest: int = 4
    bits: int = 17

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hash the n-grams that start at a letter, yielding sparse, bounded batches of (buckets, per-text bounds)."""
        padding = " " * self.longest
        raw_texts = texts.cast(pa.binary()).to_pylist()
        code_points, bounds = ragged.to_code_points(
            [
                text.translate(_BYTE_NORMALIZATION_TABLE).decode().lower() + padding
                for text in raw_texts
            ]
        )
        for offset in range(0, len(code_points), _SLICE_BYTES):
            starts = offset + np.flatnonzero(
                code_points[offset : offset + _SLICE_BYTES] != _SPACE
            )
            batch_bounds = np.searchsorted(starts, bounds)
            hashes = np.ones(len(starts), np.uint32)
            for position in range(self.longest):
                hashes = (
                    hashes ^ (hashes >> 15) ^ code_points[position:].take(starts)
                ) * _HASH_MULTIPLIER
                yield (hashes >> (32 - self.bits)).astype(np.intp), batch_bounds

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Count the n-grams in one partition, yielding (lang, bucket, count) columns."""
        counts_by_language = defaultdict(lambda: np.zeros(1 << self.bits, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_slices(texts, _SLICE_BYTES):
                    for buckets, _ in self.of(texts[chunk]):
                        np.add.at(counts_by_language[language.as_py()], buckets, 1)
        for language, counts in counts_by_language.items():
            seen_buckets = np.flatnonzero(counts)
            yield pa.repeat(language, len(seen_buckets)), seen_buckets, counts[
                seen_buckets
            ]


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes language classifier.

    `log_probabilities` has shape (languages, buckets) and takes at most `MAX_MODEL_BYTES`.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    ngrams: NGramHasher

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ngrams: NGramHasher = NGramHasher(),
        smoothing: float = 0.1,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> "LanguageModel":
        """Fit the model on the full text of every labelled document. Rows are not deduplicated."""
        language = col(language_column).cast("string").alias("lang")
        labelled_df = docs.select(
            language, sanitize_text(text_column).alias("text")
        ).filter("lang IS NOT NULL")
        max_languages = MAX_MODEL_BYTES // (4 << ngrams.bits)
        doc_counts = dict(
            labelled_df.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
        )
        if len(doc_counts) > max_languages:
            raise ValueError(
                f"With {ngrams.bits} hash bits, a model holds at most {max_languages} languages."
            )
        partial_counts_df = map_batches(
            labelled_df, "lang string, bucket long, count long", ngrams.count
        )
        bucket_counts = (
            partial_counts_df.groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(doc_counts), 1 << ngrams.bits))
        language_indices = pc.index_in(
            bucket_counts["lang"], pa.array(doc_counts, pa.string())
        ).to_numpy()
        counts[language_indices, bucket_counts["bucket"].to_numpy()] = bucket_counts[
            "count"
        ].to_numpy()
        # Ignore buckets unseen in training: they carry no signal and would favour the language with the least text.
        seen = counts.any(axis=0)
        smoothed = counts + smoothing
        log_probs = np.zeros(counts.shape, np.float32)
        log_probs[:, seen] = np.log(
            smoothed[:, seen] / smoothed[:, seen].sum(axis=1, keepdims=True)
        )
        return cls(
            list(doc_counts),
            np.log([count / sum(doc_counts.values()) for count in doc_counts.values()]),
            log_probs,
            ngrams,
        )

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the columns `lang_pred`, `score` (its posterior probability) and `script_share`.

        The posterior is normalized over the training languages, so it can be high for text in an unknown language.
        `script_share` is the fraction of letters that are common in `lang_pred`, and is low for a different script.

        Null text or text without letters returns ("und", 0, 0), as does all text if the model has no languages.
        Ties are broken by language sort order. All rows are preserved, only the text column is read, and empty
        input produces empty output.
        """
        schema = "lang_pred string, score double, script_share double"
        return with_computed_columns(
            docs, sanitize_text(text_column), schema, self._classify, _SLICE_BYTES
        )

    def _classify(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), *np.zeros((2, len(texts)))
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for buckets, bounds in self.ngrams.of(texts):
            log_joint += [
                ragged.reduce_rows(np.add, row.take(buckets), bounds)
                for row in self.log_probabilities
            ]
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = log_joint.argmax(axis=0)
        return (
            pc.if_else(
                has_letter, pa.array(self.languages).take(predictions), UNDETERMINED
            ),
            pc.if_else(has_letter, posteriors, 0.0),
            pc.if_else(has_letter, self._script_shares(texts, predictions), 0.0),
        )

    def _script_shares(
        self, texts: pa.Array, language_indices: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of each text's letters that are common in its predicted language.

        A letter is common if its bucket was seen in training and has above-uniform probability in that language.
        """
        common_counts, letter_counts = np.zeros((2, len(texts)), np.int64)
        for buckets, bounds in replace(self.ngrams, longest=1).of(texts):
            log_probs = self.log_probabilities[
                np.repeat(language_indices, np.diff(bounds)), buckets
            ]
            common_counts += np.diff(
                ragged.lengths_to_bounds(
                    (log_probs < 0) & (log_probs > -self.ngrams.bits * np.log(2))
                )[bounds]
            )
            letter_counts += np.diff(bounds)
        return common_counts / letter_counts.clip(1)
