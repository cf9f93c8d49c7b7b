"""Test the language and toxicity models against brute-force references and for accuracy on held-out texts."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, explode, lit

from meterhouse.llm.language import LanguageModel, NGramHasher
from meterhouse.llm.string_kernel import SubsequenceKernel
from meterhouse.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    normalize_words,
    split_words,
    max_window_sums,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_mixed_documents,
    generate_text,
    with_conflicting_columns,
    insert_insults,
)
from tests.support import collect_tuples


def make_language_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


def make_texts_df(spark, texts):
    return documents(spark, list(enumerate(texts)))


def test_predicts_held_out_languages_and_und_for_texts_without_letters(spark):
    rng = random.Random(13)
    rows = [
        (generate_text(rng, 8, language), language) for language in list(SYLLABLES) * 60
    ]
    model = LanguageModel.fit(
        make_language_df(
            spark, [*rows[:90], rows[0], (None, "aa"), ("unlabelled", None)]
        )
    )
    test_rows = [
        *rows[90:],
        (generate_text(rng, 60_000, "bb"), "bb"),
        *((text, "und") for text in (None, "", " 12 ½ 😀 _")),
    ]
    predicted = collect_tuples(
        model.predict(make_texts_df(spark, [text for text, _ in test_rows])),
        "lang_pred",
        "score",
    )
    assert [language for language, _ in predicted] == [
        language for _, language in test_rows
    ]
    assert all(
        score == 0 if language == "und" else 0.9 < score <= 1
        for language, score in predicted
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_tuples(
            model.predict(documents(spark, make_mixed_documents())), "score"
        )
    )


def test_posterior_matches_hand_computed_values_including_ties(spark):
    train_df = make_language_df(spark, [("aab", "x"), ("abb", "y")])
    model = LanguageModel.fit(train_df, NGramHasher(longest=1), smoothing=1)
    predicted = collect_tuples(
        model.predict(make_texts_df(spark, ["B, b!", "ab", "z"])), "lang_pred", "score"
    )
    assert predicted == [("y", pytest.approx(9 / 13)), ("x", 0.5), ("x", 0.5)]


def test_script_share_is_fraction_of_letters_in_predicted_language(spark):
    model = LanguageModel.fit(
        make_language_df(spark, [("abc " * 5000, "latin"), ("жив " * 5000, "cyrillic")])
    )
    expected = {
        "Cab, 12 bac!": 1,
        "виж": 1,
        "abc abc жи": 0.75,
        "abc ααα βββ γγγ": 0.25,
        "αβγ": 0,
        "12": 0,
        None: 0,
    }
    expected["abc " * 70_000 + "αβγ " * 70_000] = 0.5
    assert (
        dict(
            collect_tuples(
                model.predict(make_texts_df(spark, expected)), "text", "script_share"
            )
        )
        == expected
    )


def test_language_model_handles_empty_input_and_rejects_too_many_languages(spark):
    model = LanguageModel.fit(make_language_df(spark, []))
    assert collect_tuples(
        model.predict(make_texts_df(spark, ["word"])), "lang_pred", "score"
    ) == [("und", 0)]
    assert model.predict(make_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at most 256 languages"):
        LanguageModel.fit(spark.range(300).selectExpr("'a' AS text", "id AS lang"))


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for length in kernel.lengths:
            for positions in itertools.combinations(range(len(padded)), length):
                if (
                    gaps := positions[-1] - positions[0] + 1 - length
                ) <= kernel.max_gaps:
                    weights[tuple(padded[pos] for pos in positions)] += (
                        kernel.decay**gaps
                    )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    kernel = SubsequenceKernel(lengths=(2, 3, 4), max_gaps=3, decay=0.6)
    words = ["nitwit", "nitwiit", "twin", "aaaaaaa", "", "a", "живу", "banana"]
    vectors = list(map(extract_features, words))
    expected = [
        [sum(left[key] * right.get(key, 0) for key in left) for right in vectors]
        for left in vectors
    ]
    assert np.allclose(kernel.against(words, kernel.profiles(words)), expected)


def test_normalization_removes_inserted_punctuation_and_spaces_within_each_text():
    raw_words, offsets = split_words(
        pa.array(["A n.i.t-WIT, or d u l l a r d! a b", "c d", "", "ж" * 30])
    )
    words = normalize_words(raw_words).to_pylist()
    words_by_text = [words[start:end] for start, end in itertools.pairwise(offsets)]
    assert words_by_text == [
        ["a", "nitwit", "or", "dullard", "a", "b"],
        ["c", "d"],
        [],
        ["ж" * 24, "ж" * 6],
    ]


@pytest.fixture(scope="module")
def sentences():
    """Labelled (doc_id, text, toxic) rows in which every fifth sentence contains one or two insults."""
    rng = random.Random(14)
    clean_texts = [
        generate_text(rng, rng.randint(5, 25), language)
        for language in list(SYLLABLES) * 250
    ]
    insult_counts = [0 if i % 5 else 1 + i % 2 for i in range(len(clean_texts))]
    return [
        (i, insert_insults(rng, clean_texts[i], count), min(count, 1))
        for i, count in enumerate(insult_counts)
    ]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    )


@pytest.fixture(scope="module")
def toxicity(spark, sentences):
    edge_cases = [
        sentences[0],
        (None, "no id", 1),
        (900, None, 0),
        (901, "no label", None),
    ]
    train_df = make_labelled_df(spark, sentences[:600] + edge_cases)
    return ToxicityModel.fit(
        train_df, train_df, TrainingConfig(landmarks=128, negatives=300)
    )


def scores(spark, model, texts):
    return [
        score
        for (score,) in collect_tuples(
            model.score(make_texts_df(spark, texts)), "score"
        )
    ]


def test_classifies_held_out_sentences(spark, toxicity, sentences):
    held_out_scores = scores(spark, toxicity, [text for _, text, _ in sentences[600:]])
    assert [int(score >= 0.3) for score in held_out_scores] == [
        toxic for *_, toxic in sentences[600:]
    ]


def test_detects_obfuscated_insults(spark, toxicity):
    obfuscated = [
        "blockkhead",
        "blocxkhead",
        "nittwit",
        "n.i.t.w.i.t",
        "d u l l a r d",
        "DULL4ARD",
        "numbsskulll",
    ]
    assert (
        min(
            scores(
                spark,
                toxicity,
                [f"kalo minu {word} tari sepo kami" for word in obfuscated],
            )
        )
        >= 0.3
    )


def test_detects_frequent_short_insults_with_inserted_character():
    # The synthetic insults use the same letters as the surrounding clean words.
    rng = random.Random(18)
    insults = ["lout", "mope", "snit", "klot"]
    labels = np.arange(1500) % 5 == 0
    texts = [
        f"{generate_text(rng, 30)} {rng.choice(insults) if is_toxic else ''}"
        for is_toxic in labels
    ]
    model = ToxicityModel.from_texts(
        pa.array(texts),
        labels,
        np.ones(len(texts)),
        TrainingConfig(landmarks=64, negatives=300),
    )
    obfuscated = [
        word[:pos] + char + word[pos:]
        for word in insults
        for pos in (1, 2, 3)
        for char in "xz7"
    ]
    assert model.machine.margins(obfuscated).min() > 0.5


def test_edge_cases_score_clean_and_toxic_suffix_of_long_text_is_detected(
    spark, toxicity
):
    long_text = generate_text(random.Random(15), 50_000)
    *edge_scores, clean_score, toxic_score = scores(
        spark,
        toxicity,
        [*EDGE_CASE_TEXTS, long_text, long_text + " you nitwit and blockhead" * 5],
    )
    assert (
        edge_scores[0] == edge_scores[1] == min(edge_scores) > 0
        and max(*edge_scores, clean_score) < 0.3 <= toxic_score
    )
    assert scores(spark, toxicity, []) == []


@pytest.mark.parametrize("words", [1, 3, 50])
def test_max_window_sums_match_brute_force_within_each_text(words):
    rng = random.Random(17)
    texts = [
        [],
        [9],
        [9, 0],
        [],
        *(rng.choices([0, 0, 0, 2, 7], k=rng.randint(0, 80)) for _ in range(40)),
        [],
    ]
    expected = [
        max((sum(text[start : start + words]) for start in range(len(text))), default=0)
        for text in texts
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    assert (
        max_window_sums(np.array(sum(texts, [])), offsets, words).tolist() == expected
    )


def test_surrounding_clean_text_does_not_dilute_toxicity_score(spark, toxicity):
    texts = [
        f"{'kalo minu ' * count}nitwit kami dullard {'tari sepo ' * count}"
        for count in (100, 1000, 30_000)
    ]
    short_score, *long_scores = scores(spark, toxicity, texts)
    assert short_score >= 0.3 and long_scores == [short_score, short_score]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "all is well", 0), (2, None, 0)]],
    ids=["no rows", "only clean ones"],
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows):
    model = ToxicityModel.fit(
        make_labelled_df(spark, rows), make_labelled_df(spark, rows)
    )
    assert max(scores(spark, model, [None, "you nitwit"])) < 0.3


def test_training_sample_is_deduplicated_and_respects_size_limits(
    spark, sentences, monkeypatch
):
    monkeypatch.setattr(
        ToxicityModel,
        "from_texts",
        lambda texts, labels, *_: (np.array(texts.to_pylist()), labels),
    )
    train_df = make_labelled_df(spark, sentences).withColumn(
        "copy", explode(array(lit(1), lit(2)))
    )
    texts, is_toxic = ToxicityModel.fit(
        train_df, train_df, TrainingConfig(max_texts=40, max_bytes=3000)
    )
    for class_texts in (texts[is_toxic], texts[~is_toxic]):
        assert (
            10 < len(class_texts) == len(set(class_texts)) <= 40
            and len("".join(class_texts).encode()) <= 3000
        )
