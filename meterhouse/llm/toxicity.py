"""Toxicity scoring with a string-kernel support vector machine (SVM), trained on labelled sentences or longer texts.

Labels indicate that a text contains insults but not where, and a kernel over whole texts would dilute the signal.
Each text is therefore treated as a bag of words, as in multiple-instance learning: the SVM separates the words that
best explain each toxic label (witnesses) from the words of clean texts. Logistic regression then scores a text from
the strength and density of toxic words in its most toxic window, so surrounding clean text cannot mask them.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from meterhouse.llm import ragged
from meterhouse.llm.memo import MemoizedMapper
from meterhouse.llm.sampling import bounded_sample
from meterhouse.llm.string_kernel import SubsequenceKernel, WordMachine
from meterhouse.llm.tasks import Columns, sanitize_text, with_computed_columns
from meterhouse.operators.joins import union_by_name
from meterhouse.session import stored

_LONGEST_WORD_BYTES = 48
# Sliding window sizes in words: roughly a few sentences and a long paragraph.
_PASSAGE_WORDS = (50, 200)
# Strengths are quantized to integers up to this value, so sums do not depend on a text's position in its batch.
_FULL_STRENGTH = 1 << 16
# Smooth densities with this many extra clean words, so one borderline word cannot dominate a very short text.
_PADDING_WORDS = 10
_FRAGMENT_KERNEL = SubsequenceKernel(lengths=(6,), max_gaps=0)
# Assumed ratio of an insult's frequency in toxic texts to its frequency in clean texts.
_INSULT_ODDS = 30
# A word is a witness if its evidence exceeds this fraction of the toxic text's maximum, or this absolute threshold.
_WITNESS_SHARE, _CERTAIN_EVIDENCE = 0.4, 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each class is sampled to at most `max_texts` whole texts and `max_bytes` in total.

    Texts larger than an eighth of `max_bytes` are excluded so that no single text dominates the sample.
    Each of the `passes` adds the `negatives` clean words that the current SVM rates most toxic (hard negatives).
    Training is augmented with `disguises`: insults with one character inserted, so the SVM learns to ignore a gap.
    Each variant has the same weight as its original word; otherwise frequent clean words would outweigh it.
    """

    max_texts: int = 20_000
    max_bytes: int = 8 << 20
    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    positives: int = 4000
    disguises: int = 1000
    negatives: int = 1500
    passes: int = 3
    cost: float = 5.0


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split after whitespace into words and per-text bounds. Keep spaced-out letters together; split overlong words."""
    data, bounds = ragged.from_string_array(texts)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (data[:-1] <= 0x20) & (data[1:] > 0x20)
    split_mask[bounds] = True
    offsets = np.flatnonzero(split_mask)
    starts, lengths = offsets[:-1], np.diff(offsets)
    second_byte = data.take(starts + 1, mode="clip")
    text_ids = ragged.row_indices(np.searchsorted(offsets, bounds))
    is_single, can_end_run = (
        (lengths == 1) | ((lengths <= 3) & (second_byte < limit))
        for limit in (ord("!"), ord("A"))
    )
    spaced_runs = np.flatnonzero(
        is_single[:-2]
        & is_single[1:-1]
        & can_end_run[2:]
        & (text_ids[:-2] == text_ids[2:])
    )
    split_mask[starts[spaced_runs + 1]] = split_mask[starts[spaced_runs + 2]] = False
    split_counts = (lengths - 1) // _LONGEST_WORD_BYTES
    starts = starts[split_counts > 0]
    split_counts = split_counts[split_counts > 0]
    forced_splits = (
        np.repeat(starts, split_counts)
        + ragged.concat_ranges(1, split_counts) * _LONGEST_WORD_BYTES
    )
    while (is_continuation_byte := data[forced_splits] & 0xC0 == 0x80).any():
        forced_splits -= is_continuation_byte
    split_mask[forced_splits] = True
    offsets = np.flatnonzero(split_mask)
    return ragged.to_string_array(data, offsets), np.searchsorted(offsets, bounds)


def normalize_words(raw_words: pa.Array) -> pa.DictionaryArray:
    """Lowercase words, strip non-alphanumeric characters and dictionary-encode the result."""
    return pc.replace_substring_regex(
        pc.utf8_lower(raw_words), r"[^\pL\pN]+", ""
    ).dictionary_encode()


def _margins_to_strengths(margins: np.ndarray) -> np.ndarray:
    """Quantize margins, clipping to 0 just below the decision boundary so that weak matches do not accumulate."""
    return np.rint(np.clip(margins + 0.25, 0, 1) * _FULL_STRENGTH).astype(np.int64)


def max_window_sums(
    strengths: np.ndarray, bounds: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each text's maximum sum of up to `window_size` consecutive strengths, which must be non-negative."""
    positions = np.flatnonzero(strengths)
    text_bounds = np.searchsorted(positions, bounds)
    prefix_sums = ragged.lengths_to_bounds(strengths[positions])
    ends = np.minimum(
        positions + window_size, bounds[1:][ragged.row_indices(text_bounds)]
    )
    return ragged.reduce_rows(
        np.maximum,
        prefix_sums[np.searchsorted(positions, ends)] - prefix_sums[:-1],
        text_bounds,
    )


def _build_text_features(strengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build per-text features: peak word strength, log total and densities of the top windows, and an intercept."""
    peaks, *totals = (
        max_window_sums(strengths, bounds, size) / _FULL_STRENGTH
        for size in (1, *_PASSAGE_WORDS)
    )
    lengths = np.minimum.outer(np.diff(bounds), _PASSAGE_WORDS)
    per_hundred_words = 100 * np.column_stack(totals) / (lengths + _PADDING_WORDS)
    return np.column_stack(
        [peaks, np.log1p(totals[-1]), np.log1p(per_hundred_words), np.ones(len(peaks))]
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_nonnegative_logistic(
    features: np.ndarray, toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with non-negative slopes, so an additional insult never lowers a score."""
    active = np.ones(features.shape[1], bool)
    while True:
        coefficients = np.zeros(len(active))
        active_features = features[:, active]
        ridge = np.diag([*[0.5] * (active.sum() - 1), 0.01])
        for _ in range(30):
            probabilities = _logistic(features @ coefficients)
            gradient = (
                active_features.T @ (weights * (probabilities - toxic))
                + ridge @ coefficients[active]
            )
            hessian = (
                active_features.T * (weights * probabilities * (1 - probabilities))
            ) @ active_features + ridge
            coefficients[active] -= np.linalg.solve(hessian, gradient)
        if coefficients[:-1].min() >= 0:
            return coefficients
        active[coefficients[:-1].argmin()] = False


class _BagsOfWords:
    """Labelled texts represented as bags of word ids."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        raw_words, self.bounds = split_words(texts)
        raw_words = raw_words.dictionary_encode()
        normalized = normalize_words(raw_words.dictionary)
        self.words = normalized.dictionary.to_pylist()
        self.occurrences = normalized.indices.take(raw_words.indices).to_numpy()
        pairs = np.sort(ragged.row_indices(self.bounds) << 32 | self.occurrences)
        text_ids, word_ids = np.divmod(
            pairs[ragged.find_run_bounds(pairs)[:-1]], 1 << 32
        )
        # Near-duplicates share rare words. Weight each text by word rarity so that together they count about once.
        rarity = np.bincount(
            text_ids, 1 / np.bincount(word_ids)[word_ids]
        ) / np.bincount(text_ids).clip(1)
        weights = (
            (rarity / np.median(rarity[rarity > 0])).clip(max=1)[text_ids]
            if len(text_ids)
            else np.zeros(0)
        )
        self.in_toxic = np.bincount(
            word_ids, weights * toxic[text_ids], len(self.words)
        )
        self.in_clean = np.bincount(
            word_ids, weights * ~toxic[text_ids], len(self.words)
        )
        self._toxic_members = word_ids[toxic[text_ids]]
        self._toxic_bounds = ragged.find_run_bounds(text_ids[toxic[text_ids]])

    def _evidence(
        self, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio of the counts for an insult versus a neutral word."""
        toxic_prior = (self.in_toxic.sum() + 1) / (
            self.in_toxic.sum() + self.in_clean.sum() + 2
        )
        return toxic_counts * np.log(_INSULT_ODDS) - (
            toxic_counts + clean_counts
        ) * np.log1p((_INSULT_ODDS - 1) * toxic_prior)

    def witnesses(self) -> np.ndarray:
        """Return ids of the words that best explain toxic labels, best first. Rare words back off to n-gram counts."""
        word_evidence = self._evidence(self.in_toxic, self.in_clean)
        ngrams = _FRAGMENT_KERNEL.profiles(self.words)
        evidence = word_evidence.copy()
        run_bounds = ragged.find_run_bounds(ngrams.subsequences)
        ngram_counts = (
            ragged.reduce_rows(np.add, counts[ngrams.rows], run_bounds)
            for counts in (self.in_toxic, self.in_clean)
        )
        np.maximum.at(
            evidence,
            ngrams.rows,
            np.repeat(self._evidence(*ngram_counts), np.diff(run_bounds)),
        )
        scores = np.where(word_evidence > 0, evidence, 0)[self._toxic_members]
        max_scores = np.repeat(
            ragged.reduce_rows(np.maximum, scores, self._toxic_bounds),
            np.diff(self._toxic_bounds),
        )
        witness_ids = np.unique(
            self._toxic_members[
                scores > np.minimum(_WITNESS_SHARE * max_scores, _CERTAIN_EVIDENCE)
            ]
        )
        return witness_ids[np.argsort(-word_evidence[witness_ids], stable=True)]

    def _disguises(self, positives: np.ndarray, max_variants: int) -> dict[str, int]:
        """Map obfuscated variants of the top witnesses (a `*` at each interior position) to their original word ids."""
        insertions = islice(
            (
                (word_id, pos)
                for word_id in positives
                for pos in range(1, len(self.words[word_id]))
            ),
            max_variants,
        )
        return {
            f"{self.words[word_id][:pos]}*{self.words[word_id][pos:]}": word_id
            for word_id, pos in insertions
        }

    def train(self, config: TrainingConfig) -> tuple[WordMachine, np.ndarray]:
        """Return the fitted SVM and its per-word margins. Landmarks are the top witnesses and hardest negatives."""
        kernel = config.kernel
        witnesses = self.witnesses()
        positives, negatives = witnesses[: config.positives], np.zeros(0, np.int64)
        clean_ids = np.setdiff1d(
            np.flatnonzero(self.in_clean), witnesses, assume_unique=True
        )
        variants = self._disguises(positives, config.disguises)
        positive_profile = kernel.profiles(
            [self.words[word_id] for word_id in positives]
        ).combined(np.ones(len(positives)))
        svm = WordMachine(kernel, positive_profile, -1.0)
        margins = svm.margins(self.words)
        for _ in range(config.passes if len(positives) and len(clean_ids) else 0):
            hardness = (margins + 1) * np.log1p(self.in_clean)
            candidates = np.setdiff1d(clean_ids, negatives, assume_unique=True)
            negatives = np.append(
                negatives,
                candidates[
                    np.argsort(-hardness[candidates], stable=True)[: config.negatives]
                ],
            )
            hard_negatives = negatives[np.argsort(-hardness[negatives], stable=True)]
            landmarks = np.append(positives[: config.landmarks // 2], hard_negatives)[
                : config.landmarks
            ]
            counts = np.append(
                self.in_toxic[[*variants.values(), *positives]],
                self.in_clean[negatives],
            )
            svm = WordMachine.fit(
                kernel,
                [self.words[word_id] for word_id in landmarks],
                [
                    *variants,
                    *(self.words[word_id] for word_id in (*positives, *negatives)),
                ],
                np.repeat(
                    [1.0, -1.0], [len(variants) + len(positives), len(negatives)]
                ),
                config.cost * np.sqrt(counts),
            )
            margins = svm.margins(self.words)
        return svm, margins


@dataclass
class ToxicityModel:
    """Toxicity classifier whose size is bounded by the number of landmarks, regardless of the training data."""

    machine: WordMachine
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
    ) -> "ToxicityModel":
        """Fit on a bounded sample of the `docs` labelled 1 or 0 in `labels`, which may be the same DataFrame.

        Null ids and labels are dropped, rows are deduplicated, and an id with conflicting labels is treated as toxic.
        """
        doc_labels = labels.select(
            col(id_column).alias("id"),
            (col(label_column).cast("int") > 0).alias("toxic"),
        )
        doc_labels = (
            doc_labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
        )
        class_counts = {False: 0, True: 0} | dict(
            doc_labels.groupBy("toxic").count().collect()
        )
        filters = {label: col("toxic") == label for label in class_counts}
        sampled_labels = union_by_name(
            bounded_sample(
                doc_labels.filter(filters[label]),
                config.max_texts,
                "id",
                total=class_counts[label],
            )
            for label in filters
        )
        texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        texts = texts.join(broadcast(sampled_labels), "id").withColumn(
            "text", sanitize_text("text")
        )
        texts = texts.withColumns(
            {"draw": xxhash64("text", "id"), "size": octet_length("text")}
        )
        texts = stored(texts.filter(col("size") <= config.max_bytes // 8))
        sample = (
            union_by_name(
                _limit_training_sample(texts.filter(condition), config)
                for condition in filters.values()
            )
            .toArrow()
            .sort_by("draw")
        )
        toxic = np.array(sample["toxic"].to_pylist(), bool)
        # Stratified sampling overrepresents the minority class, so reweight to the original class distribution.
        weights = np.where(
            toxic,
            class_counts[True] / max(toxic.sum(), 1),
            class_counts[False] / max((~toxic).sum(), 1),
        )
        return cls.from_texts(
            sample["text"].combine_chunks().cast(pa.string()), toxic, weights, config
        )

    @classmethod
    def from_texts(
        cls,
        texts: pa.Array,
        toxic: np.ndarray,
        weights: np.ndarray,
        config: TrainingConfig,
    ) -> "ToxicityModel":
        bags = _BagsOfWords(texts, toxic)
        svm, margins = bags.train(config)
        # Add one empty text labelled clean, so a model with no training signal flags nothing as toxic.
        features = _build_text_features(
            _margins_to_strengths(margins)[bags.occurrences],
            np.append(bags.bounds, bags.bounds[-1]),
        )
        weights = weights * len(weights) / max(weights.sum(), 1)
        return cls(
            svm,
            _fit_nonnegative_logistic(
                features, np.append(toxic, False), np.append(weights, 1)
            ),
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the `score` column with the probability that the whole text is toxic.

        Null and empty texts get the minimum score, as do all texts if the training data had no toxic examples.
        Identical texts get identical scores. All rows are kept, only the text is read, and empty input stays empty.
        """
        return with_computed_columns(
            docs, sanitize_text(text_column), "score double", self._scores
        )

    def _word_strengths(self, raw_words: pa.Array) -> pa.Array:
        normalized = normalize_words(raw_words)
        return pa.array(
            _margins_to_strengths(
                self.machine.margins(normalized.dictionary.to_pylist())
            )
        ).take(normalized.indices)

    @cached_property
    def _known_strengths(self) -> MemoizedMapper:
        return MemoizedMapper(self._word_strengths, pa.int64())

    def _scores(self, texts: pa.Array) -> Columns:
        raw_words, bounds = split_words(texts)
        return [
            _logistic(
                (
                    _build_text_features(
                        self._known_strengths(raw_words).to_numpy(), bounds
                    )
                    * self.curve
                ).sum(axis=1)
            )
        ]


def _limit_training_sample(texts: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return the distinct rows with the lowest `draw` hashes that fit within `max_texts` and `max_bytes`."""
    sizes = (
        texts.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(config.max_texts)
        .toArrow()
    )
    hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= config.max_bytes
    ]
    return texts.filter(
        col("draw") <= int(hashes.max(initial=np.iinfo(np.int64).min))
    ).distinct()
