"""End-to-end tests for the built-in corpus jobs and the corpus pipeline."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterhouse.llm import __main__ as command_line
from meterhouse.llm import queries
from meterhouse.llm.corpus import BYTE_VOCABULARY, WORD_VOCABULARY, Corpus
from tests.llm.support import (
    SYLLABLES,
    unpack_token_ids,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    with_conflicting_columns,
    insert_insults,
)
from tests.support import assert_rows_equal, collect_tuples

CLEAN = range(150)
TOXIC = range(200, 240)
COPIES = range(300, 310)
NO_LANGUAGE = range(400, 403)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(16)
    languages = list(SYLLABLES)
    texts = {
        doc_id: generate_text(rng, 700 if doc_id == 0 else 60, languages[doc_id % 3])
        for doc_id in (*CLEAN, *TOXIC)
    }
    texts |= {doc_id: insert_insults(rng, texts[doc_id]) for doc_id in TOXIC}
    texts |= {
        doc_id: texts[doc_id - 300].replace(" ", "\n ", doc_id % 2) for doc_id in COPIES
    }
    return (
        texts | {300: texts[0] + " kalo"} | dict(zip(NO_LANGUAGE, [None, "", "12 34"]))
    )


@pytest.fixture(scope="module")
def corpus_dir(texts, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = list(texts)
    languages = [
        None if doc_id % 17 == 0 else list(SYLLABLES)[doc_id % 3] for doc_id in doc_ids
    ]
    vectors = pa.array([[1, 0], [1, 0.1], [0, 1], None, [2, 0]], pa.list_(pa.float32()))
    tables = {
        "documents": {
            "doc_id": doc_ids,
            "text": list(texts.values()),
            "lang": languages,
        },
        "labels": {
            "doc_id": doc_ids,
            "toxic": [int(doc_id in TOXIC) for doc_id in doc_ids],
        },
        "embeddings": {
            "vec_id": [0, 1, 2, 20, 21],
            "embedding": vectors,
            "label": [1, 1, 1, 1, 2],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_job_counts_and_checksums_match_reference_tokenizer(
    spark, corpus_dir, texts
):
    token_ids = {
        doc_id: reference_token_ids(BYTE_VOCABULARY, text)
        for doc_id, text in texts.items()
    }
    counts = [
        (doc_id, len((texts[doc_id] or "").encode()), len(ids), doc_id in (0, 300))
        for doc_id, ids in token_ids.items()
    ]
    assert_rows_equal(collect_tuples(queries.token_counts(spark, corpus_dir)), counts)
    files = collect_tuples(
        queries.token_files(spark, corpus_dir), "doc_id", "n_tokens", "ids_crc32"
    )
    assert_rows_equal(
        files,
        [
            (doc_id, len(ids) + 1, checksum([*ids, 2]))
            for doc_id, ids in token_ids.items()
        ],
    )
    for chunk in queries.packed_sequences(spark, corpus_dir).collect():
        assert chunk.ids_crc32 == checksum(
            [*token_ids[chunk.doc_id], 1][chunk.start : chunk.start + chunk.length]
        )


def test_cli_passes_options_and_writes_output(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["token_counts", corpus_dir, str(tmp_path / "counts"), "--limit", "0"]
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "counts")).where("NOT over_limit"), "doc_id"
    ) == [(400,), (401,)]


def test_bpe_round_trip_reports_digests_of_token_ids_and_decoded_text(
    spark, corpus_dir, texts
):
    token_ids = {
        doc_id: reference_token_ids(WORD_VOCABULARY, text)
        for doc_id, text in texts.items()
    }
    decode = library_tokenizer(WORD_VOCABULARY).decode
    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decode(ids)))
        for doc_id, ids in token_ids.items()
    ]
    assert_rows_equal(
        collect_tuples(queries.bpe_round_trip(spark, corpus_dir)), expected
    )


def test_sample_corpus_splits_into_forty_balanced_shards(spark, test_data):
    assignments = queries.document_shards(spark, str(test_data / "sf0.01")).toPandas()
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(40))
        and shard_sizes.max() < 1.02 * shard_sizes.min()
    )
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1


def test_fingerprints_are_formatted_as_sixteen_hex_digits(spark, corpus_dir):
    rows = {
        doc_id: rest
        for doc_id, *rest in collect_tuples(
            queries.simhash_components(spark, corpus_dir)
        )
    }
    assert rows[401] == ["0" * 16, 400] and all(
        rows[doc_id][1] == doc_id - 300 for doc_id in COPIES
    )
    assert all(
        fingerprint == f"{int(fingerprint, 16):016x}"
        for fingerprint, _ in rows.values()
    )


def test_embedding_jobs(spark, corpus_dir):
    expected = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (20, 0, 20, True),
        (21, 0, 21, True),
    ]
    assert_rows_equal(
        collect_tuples(queries.embedding_components(spark, corpus_dir)), expected
    )
    neighbours = collect_tuples(
        queries.nearest_embeddings(spark, corpus_dir),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert_rows_equal(neighbours, [(0, 1, 21, 2.0), (0, 2, 1, 1.0), (0, 3, 2, 0.0)])


def test_held_out_language_accuracy_on_sample_corpus(spark, test_data):
    corpus = Corpus(spark, str(test_data / "sf0.01"))
    results = (
        queries.document_languages(spark, corpus.folder)
        .join(corpus.read("documents"), "doc_id")
        .toPandas()
    )
    assert list(results.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in results.doc_id
    ]
    assert (results.lang == results.lang_pred)[results.held_out].mean() >= 0.98


def test_held_out_toxicity_recall_per_class_on_sample_corpus(spark, test_data):
    corpus = Corpus(spark, str(test_data / "sf0.01"))
    results = (
        queries.toxicity_scores(spark, corpus.folder)
        .join(corpus.read("labels"), "doc_id")
        .toPandas()
    )
    assert list(results.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in results.doc_id
    ]
    held_out = results[results.held_out]
    assert (held_out.toxic == held_out.predicted).groupby(
        held_out.toxic
    ).mean().min() >= 0.9


def test_pipeline_packs_only_clean_deduplicated_documents(spark, corpus_dir, texts):
    packed = {}
    for chunk in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        packed.setdefault(chunk.doc_id, []).extend(unpack_token_ids(chunk.ids))
    assert packed == {
        doc_id: [*reference_token_ids(BYTE_VOCABULARY, texts[doc_id]), 1]
        for doc_id in CLEAN
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", NO_LANGUAGE),
        ("toxicity", TOXIC),
        ("simhash_near_dedup", [*COPIES, 401]),
    ],
)
def test_filter_stage_drops_only_expected_rows_and_preserves_columns(
    spark, corpus_dir, name, dropped
):
    docs_df = with_conflicting_columns(
        Corpus(spark, corpus_dir).read("documents")
    ).selectExpr("*", "1 AS lang_pred", "2 AS document")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        collect_tuples(filtered_df),
        [row for row in collect_tuples(docs_df) if row[0] not in dropped],
    )


def test_language_stage_drops_unseen_scripts_and_keeps_sample_corpus(spark, test_data):
    corpus = Corpus(spark, str(test_data / "sf0.01"))
    rng = random.Random(18)
    unseen_script_texts = [
        generate_text(rng, 200, "cc"),
        "αυτό είναι ένα μικρό κείμενο " * 20,
        "これは短い日本語の文章です。" * 20,
    ]
    corpus_df = corpus.read("documents").select("doc_id", "text")
    unseen_script_df = spark.createDataFrame(
        [(-1, text) for text in unseen_script_texts], corpus_df.schema
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, corpus_df.union(unseen_script_df), corpus.folder
    )
    assert_rows_equal(
        collect_tuples(filtered_df, "doc_id"), collect_tuples(corpus_df, "doc_id")
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
