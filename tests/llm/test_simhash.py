"""Test SimHash fingerprints, edges and clusters against a brute-force pairwise comparison."""

import random

import pytest

from tests.llm import naive
from tests.llm.corpus import make_documents_df, prose, records, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_tuples
from txscore.llm import jobs
from txscore.llm.components import find_component_roots
from txscore.llm.simhash import SimHashConfig, drop_near_duplicates, hamming_links
from txscore.runtime import create_local_df


def test_clusters_match_brute_force(spark, corpus_dir, texts):
    clusters = naive.cluster_near_duplicates(texts)
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, (fingerprint, cluster_id) in clusters.items()
    ]
    assert_same_rows(jobs.simhash_near_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(),
        SimHashConfig(crowd=3),
        SimHashConfig(max_distance=3),
        SimHashConfig(max_distance=5, segments=4),
    ],
    ids=["default", "crowded", "three bits", "four segments"],
)
def test_hamming_links_match_brute_force(spark, settings):
    rng = random.Random(0)
    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(1200):
        boundary_bit = 1 << rng.choice([0, 31, 32, 63])
        fingerprints.append(
            rng.choice(fingerprints) ^ 1 << rng.randrange(64) ^ boundary_bit
        )
        fingerprints.append(fingerprints[-1] ^ 1 << rng.randrange(64))
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    edges_df = hamming_links(
        create_local_df(spark, zip(signed), "fingerprint long"), settings
    )
    actual_pairs = {tuple(sorted(pair)) for pair in collect_tuples(edges_df)}
    assert actual_pairs == naive.find_hamming_pairs(signed, settings.max_distance)


def test_connected_components_with_chains_hubs_and_duplicate_edges(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [(n, n + 1) for n in range(-50, 150)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2500, n) for n in range(2000, 2300)] + [(3001, 3000)] * 3
    roots = naive.connected_components({node for edge in edges for node in edge}, edges)
    roots_df = find_component_roots(create_local_df(spark, edges, "a long, b long"))
    assert_same_rows(
        roots_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = prose(1, 20_000)
    texts = [
        f"{long_text} more",
        long_text,
        prose(2),
        prose(2),
        prose(2),
        None,
        "",
        prose(3),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 2, 3, 3, None, 5, 6, 7])
    )
    deduplicated_rows = sorted(
        records(drop_near_duplicates(docs_df)), key=lambda row: row["doc_id"]
    )
    assert deduplicated_rows == [records(docs_df)[n] for n in (0, 2, 5, 7)]
