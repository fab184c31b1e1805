"""Tests for sequence packing: each token is packed once, with efficiency near sequential best fit."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm import naive
from tests.llm.corpus import make_documents_df, prose, records, token_ids
from txscore.llm import jobs
from txscore.llm.packing import assemble_sequences, pack_best_fit, tokenize_and_split
from txscore.runtime import create_local_df


def count_valid_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def test_pieces_cover_all_tokens_and_pack_efficiently(spark, corpus_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*token_ids(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    packed = records(jobs.best_fit_packing(spark, corpus_dir))
    assert sorted(tuple(row.values())[:5] for row in packed) == sorted(expected)
    baseline_count = naive.best_fit_decreasing([row[3] for row in expected], 2048)
    assert count_valid_sequences(packed, 2048) <= baseline_count + 1


@pytest.mark.parametrize(
    "sizes",
    [range(1, 101), [34], [50, 51, 100], [1, 1, 60], range(26, 45)],
    ids=["any", "just over a third", "around half", "mostly tiny", "awkward"],
)
def test_packs_efficiently_with_many_partitions_and_tied_lengths(
    spark, session_setting, sizes
):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lengths = random.Random(0).choices(sizes, k=5000)
    packed = records(
        pack_best_fit(create_local_df(spark, zip(lengths), "length int"), 100)
    )
    assert sorted(row["length"] for row in packed) == sorted(lengths)
    assert count_valid_sequences(packed, 100) <= 1.01 * naive.best_fit_decreasing(
        lengths, 100
    )


def test_selects_tightest_fit_and_resolves_conflicts_by_rank(spark):
    pieces_df = create_local_df(spark, zip([70, 60, 55, 51, 38, 35]), "length int")
    sequence_ids = {
        row["length"]: row["sequence_id"]
        for row in records(pack_best_fit(pieces_df, 100))
    }
    assert (sequence_ids[38], sequence_ids[35]) == (sequence_ids[60], sequence_ids[55])


def test_leaves_invalid_lengths_unassigned_and_preserves_extra_columns(spark):
    rows = [(length, "k", "s", "old") for length in (None, 0, 11, 4)]
    pieces_df = create_local_df(
        spark, rows, "length int, key string, size string, offset string"
    )
    packed = {row["length"]: row for row in records(pack_best_fit(pieces_df, 10))}
    assert [packed[length]["offset"] for length in (None, 0, 11, 4)] == [
        None,
        None,
        None,
        0,
    ]
    assert {(row["key"], row["size"]) for row in packed.values()} == {("k", "s")}


def test_sequences_round_trip_documents_including_duplicates(spark, encoder):
    texts = {None: "no id", 1: prose(1, 12), 2: None, 3: prose(3, 9)}
    doc_ids = [None, 1, 1, 2, 3]
    docs = make_documents_df(spark, [texts[doc_id] for doc_id in doc_ids], ids=doc_ids)
    actual = []
    for row in records(
        assemble_sequences(pack_best_fit(tokenize_and_split(docs, encoder, 64, 0), 64))
    ):
        pieces = np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:])
        actual += [
            (doc_id, piece.tolist()) for doc_id, piece in zip(row["doc_ids"], pieces)
        ]
    expected = [(doc_id, [*token_ids(texts[doc_id]), 0]) for doc_id in doc_ids]
    assert sorted(actual, key=str) == sorted(expected, key=str)
