"""Test lossless round trips through the compressed token store."""

import itertools
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from meterhouse.llm.corpus import BYTE_VOCABULARY
from meterhouse.llm.token_store import CompressionConfig, TokenStore
from meterhouse.llm.vocabulary import Vocabulary
from tests.llm.support import (
    documents,
    unpack_token_ids,
    reference_token_ids,
    make_mixed_documents,
    generate_text,
)
from tests.support import assert_rows_equal, settings, collect_tuples


def write(docs_df, store_dir, end_id=2, **compression_options):
    TokenStore.write(
        docs_df,
        str(store_dir),
        Vocabulary.load(BYTE_VOCABULARY),
        end_id,
        CompressionConfig(**compression_options),
    )
    return TokenStore.open(docs_df.sparkSession, str(store_dir))


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return write(
            documents(spark, make_mixed_documents()),
            tmp_path_factory.mktemp("store") / "a b",
            documents_per_file=7,
        )


def test_token_ids_round_trip_in_document_order(spark, store):
    stored = sorted(store.read(spark).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*reference_token_ids(BYTE_VOCABULARY, text), 2])
        for doc_id, text in make_mixed_documents()
    ]
    assert_rows_equal(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in stored], expected
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *itertools.accumulate(len(row.ids) // 4 for row in stored[:-1]),
    ]
    assert len(store.data_files) > 10


def test_index_lookup_returns_single_document(store):
    for doc_id, text in make_mixed_documents()[:20]:
        assert store.ids_of(doc_id).tolist() == [
            *reference_token_ids(BYTE_VOCABULARY, text),
            2,
        ]
    for missing_id in (0, 10**9):
        with pytest.raises(KeyError):
            store.ids_of(missing_id)


def test_rejects_mismatched_dictionary(store):
    with pytest.raises(ValueError, match="another dictionary"):
        replace(store, dictionary=b"other").ids_of(make_mixed_documents()[0][0])


def test_dictionary_improves_compression_of_short_documents(spark, tmp_path):
    rng = random.Random(3)
    phrases = [generate_text(rng, 6) for _ in range(30)]
    docs_df = documents(
        spark, [(doc_id, " ".join(rng.sample(phrases, 3))) for doc_id in range(400)]
    )
    stores = write(docs_df, tmp_path / "trained"), write(
        docs_df, tmp_path / "plain", dictionary_bytes=0
    )
    bytes_with_dict, bytes_without_dict = (
        token_store.read(spark).agg(F.sum("frame_bytes")).first()[0]
        for token_store in stores
    )
    assert bytes_with_dict < 0.6 * bytes_without_dict


def test_overwrites_empty_store_and_supports_large_token_ids(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).read(spark).collect() == []
    new_store = write(documents(spark, [(5, None)]), tmp_path, end_id=70_000)
    assert [
        (doc_id, unpack_token_ids(ids))
        for doc_id, ids in collect_tuples(new_store.read(spark), "doc_id", "ids")
    ] == [(5, [70_000])]


def test_open_fails_without_manifest(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
