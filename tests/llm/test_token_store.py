"""Test that token ids read from the store exactly match the tokenizer's output for the full text."""

import base64
import json
import zlib

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import (
    make_documents_df,
    edge_case_texts,
    prose,
    records,
    token_ids,
    vocabulary,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import read_table
from txscore.errors import InputError
from txscore.llm import jobs
from txscore.llm.token_ids import Encoder
from txscore.llm.token_store import read_token_store, write_token_store

UNICODE_TEXT_STRATEGY = st.text(st.characters(categories=["Mn", "Zs", "Lu"]))


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def store(spark, encoder, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("stores") / "with a space"
    docs_df = make_documents_df(
        spark, [prose(n, 30) for n in range(600)], ids=range(599, -1, -1)
    )
    write_token_store(docs_df, str(store_dir), encoder, end_id=1)
    return store_dir


def test_round_trip_in_id_order(spark, corpus_dir, texts, session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected, start = [], 0
    for doc_id in sorted(texts):
        ids = [*token_ids(texts[doc_id]), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    assert_same_rows(jobs.token_id_output(spark, corpus_dir).drop("n_bytes"), expected)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text()
        | UNICODE_TEXT_STRATEGY
        | st.sampled_from([" ", "\n", "İ", "'s", "<|endoftext|>"])
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, parts):
    text = "".join(parts)
    assert encoder.by_word and encoder.takes_plain_words
    assert encoder.encode([text.encode()], 0) == [as_bytes([*token_ids(text), 0])]


def test_cache_eviction_and_text_chunking_preserve_token_ids(encoder, monkeypatch):
    monkeypatch.setattr("txscore.llm.token_ids.REMEMBERED_WORDS", 10)
    monkeypatch.setattr("txscore.llm.token_ids.BATCH_BYTES", 100)
    for text in map(prose, range(20)):
        assert encoder.encode([text.encode()], 0) == [as_bytes([*token_ids(text), 0])]


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    vocab_name = "byte_bpe_50k.json"
    encoder = Encoder.load(spark, vocabulary(vocab_name))
    texts = edge_case_texts()[1:-1]
    assert not (encoder.by_word or encoder.takes_plain_words)
    expected = [as_bytes([*token_ids(text, vocab_name), 5]) for text in texts]
    assert encoder.encode([text.encode() for text in texts], 5) == expected


def test_random_access_and_dictionary_compression(spark, store):
    manifest = json.loads((store / "manifest.json").read_text())
    dictionary = zstandard.ZstdCompressionDict(base64.b64decode(manifest["dictionary"]))
    entry = next(row for row in read_table(store, "index") if row["doc_id"] == 299)
    with open(store / f"shard-{entry['shard']:06d}.bin", "rb") as shard:
        shard.seek(entry["offset"])
        raw = zstandard.ZstdDecompressor(dictionary).decompress(
            shard.read(entry["n_bytes"])
        )
    ids = [*token_ids(prose(300, 30)), 1]
    assert np.frombuffer(raw, manifest["id_type"]).tolist() == ids
    assert dictionary.dict_id() and entry["n_bytes"] < len(zstandard.compress(raw))
    filtered_rows = records(
        read_token_store(spark, str(store), col("doc_id").isin(299, 400))
    )
    assert [row["doc_id"] for row in filtered_rows] == [299, 400] and filtered_rows[0][
        "ids"
    ] == as_bytes(ids)


def test_null_and_duplicate_doc_ids_with_end_id_over_16_bits(spark, encoder, tmp_path):
    docs_df = make_documents_df(spark, ["b", "a", "a", None], ids=[7, 7, 7, None])
    write_token_store(docs_df, str(tmp_path), encoder, end_id=70_000)
    ids = [as_bytes([*token_ids(text), 70_000]) for text in ("", "a", "a", "b")]
    stored_df = read_token_store(spark, str(tmp_path)).drop("n_bytes")
    assert_same_rows(stored_df, list(zip([None, 7, 7, 7], [0, 1, 3, 5], ids)))


def test_rejects_non_empty_output_and_incomplete_or_corrupt_stores(
    spark, encoder, store, tmp_path
):
    with pytest.raises(InputError, match="not empty"):
        write_token_store(make_documents_df(spark, []), str(store), encoder, end_id=1)
    with pytest.raises(InputError, match="no finished token store"):
        read_token_store(spark, str(tmp_path))
    # The dictionary is corrupted on purpose.
    corrupt_manifest = json.loads((store / "manifest.json").read_text()) | {
        "dictionary": "AAAA"
    }
    (tmp_path / "manifest.json").write_text(json.dumps(corrupt_manifest))
    with pytest.raises(InputError, match="dictionary"):
        read_token_store(spark, str(tmp_path))
