"""Tests for word vectors (against co-occurrence counts) and the classifier (on held-out data)."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    edge_case_texts,
    prose,
    records,
)
from tests.support.tables import read_table
from txscore.llm import jobs, word_vectors
from txscore.llm.network import fit_temperature, fit_calibrated
from txscore.llm.quality_classifier import fit_quality_classifier
from txscore.llm.word_vectors import (
    RandomIndexingConfig,
    compute_context_vectors,
    pool,
    hash_tokens_to_buckets,
)
from txscore.runtime import create_local_df

SMALL_INDEXING_CONFIG = RandomIndexingConfig(buckets=512, dimensions=8)
LABELS_SCHEMA = "doc_id long, label int"


def test_held_out_balanced_accuracy_meets_threshold(spark, medium_dir):
    actual = collect_by_doc_id(jobs.quality_classifier(spark, medium_dir))
    assert len(actual) == len(read_table(medium_dir, "documents"))
    for doc_id, row in actual.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    labels = {row["doc_id"]: row["quality"] for row in read_table(medium_dir, "labels")}
    held_out = [
        (label, actual[i]["predicted"])
        for i, label in labels.items()
        if actual[i]["held_out"]
    ]
    recalls = [
        np.mean([p == value for label, p in held_out if label == value])
        for value in (0, 1)
    ]
    assert np.mean(recalls) >= 0.9


def test_scores_all_rows_of_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    actual = collect_by_doc_id(jobs.quality_classifier(spark, odd_corpus))
    scores = [actual[doc_id]["score"] for doc_id in range(len(edge_case_texts()))]
    assert all(0 <= score <= 1 for score in scores)
    assert (scores[0], scores[6]) == pytest.approx((scores[1], scores[7]))
    assert jobs.quality_classifier(spark, empty_corpus).isEmpty()


def test_scores_are_independent_of_ids_partitioning_and_duplicate_labels(spark):
    texts = [prose(n).replace(" ", "## " if n % 2 else " ") for n in range(40)]

    def fit_and_score(first_id, n_partitions, n_label_copies):
        ids = range(first_id, first_id + len(texts))
        docs = make_documents_df(spark, texts, ids=ids).repartition(n_partitions)
        train_labels = [(doc_id, 1 - n % 2) for n, doc_id in enumerate(ids[:30])]
        labels_df = create_local_df(spark, train_labels * n_label_copies, LABELS_SCHEMA)
        model = fit_quality_classifier(docs, labels_df, indexing=SMALL_INDEXING_CONFIG)
        held_out_df = make_documents_df(spark, texts[30:], ids=[None] * 10)
        return [row["score"] for row in records(model.score(held_out_df))]

    baseline_scores = fit_and_score(0, 1, 1)
    assert fit_and_score(1000, 5, 2) == pytest.approx(baseline_scores)
    assert [round(score) for score in baseline_scores] == [1, 0] * 5


def test_training_sample_is_capped_at_max_examples(spark):
    docs = make_documents_df(spark, [prose(n, 5) for n in range(200)])
    labels_df = create_local_df(spark, [(n, 1) for n in range(200)], LABELS_SCHEMA)
    model = fit_quality_classifier(
        docs, labels_df, max_examples=8, indexing=SMALL_INDEXING_CONFIG
    )
    assert model.score(docs).first().score == pytest.approx((8 + 1) / (8 + 2))


def test_context_vectors_match_projected_cooccurrence_counts(spark):
    texts, (positions, signs) = edge_case_texts(), SMALL_INDEXING_CONFIG.index_vectors()
    index_vectors = np.zeros(
        (SMALL_INDEXING_CONFIG.buckets, SMALL_INDEXING_CONFIG.dimensions), int
    )
    for bucket, entry in np.ndindex(
        SMALL_INDEXING_CONFIG.buckets, SMALL_INDEXING_CONFIG.nonzeros
    ):
        index_vectors[bucket, positions[bucket, entry]] += signs[bucket, entry]
    cooccurrences = np.zeros(
        (SMALL_INDEXING_CONFIG.buckets, SMALL_INDEXING_CONFIG.buckets), int
    )
    for text in texts:
        tokens = hash_tokens_to_buckets(
            (text or "").encode(), SMALL_INDEXING_CONFIG.buckets
        ).tolist()
        for i, token in enumerate(tokens):
            for context_token in tokens[i + 1 : i + 1 + SMALL_INDEXING_CONFIG.reach]:
                cooccurrences[token, context_token] += 1
    expected = (cooccurrences + cooccurrences.T) @ index_vectors
    assert (
        compute_context_vectors(make_documents_df(spark, texts), SMALL_INDEXING_CONFIG)
        == expected
    ).all()


def test_batched_pooling_matches_unbatched(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(64, 4))
    text = prose(0, 500).encode()
    unbatched = pool(text, vectors)
    monkeypatch.setattr(word_vectors, "_STEP", 7)
    assert pool(text, vectors) == pytest.approx(unbatched)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (4000, 2))
    true_probabilities = np.where(features[:, 0] == features[:, 1], 0.9, 0.1)
    labels = (rng.random(4000) < true_probabilities).astype(int)
    network = fit_calibrated(features, labels, np.arange(4000))
    assert network.probabilities(features) == pytest.approx(
        true_probabilities, abs=0.04
    )
