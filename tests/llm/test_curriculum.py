"""Tests for source mixing: targets match the reference allocation and positions follow schedules."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import naive
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    records,
    with_conflicting_columns,
)
from tests.support.tables import read_table
from txscore.llm import jobs
from txscore.llm.curriculum import (
    MixConfig,
    assign_positions,
    assign_schedules_round_robin,
    to_training_order,
)
from txscore.runtime import create_local_df

SCHEDULES_SCHEMA = "source string, weights array<double>"


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, corpus_dir):
    docs = read_table(corpus_dir, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(naive.split_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = naive.compute_token_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    )

    actual = collect_by_doc_id(jobs.source_mixing(spark, corpus_dir))
    assert len(actual) == len(docs)
    for doc in docs:
        row, size = actual[doc["doc_id"]], len(naive.split_words(doc["text"]))
        assert (row["size"], row["source_size"]) == (size, sizes[doc["source"]])
        assert row["target"] == pytest.approx(targets[doc["source"]], rel=1e-12)
        assert row["taken"] in (0, size, 2 * size, 3 * size)
    for source, target in targets.items():
        source_rows = [row for row in actual.values() if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_positions_match_inverse_cdf_of_each_schedule(spark):
    cases = {
        "flat": ([1.0], lambda quantile: quantile),
        "rising": ([0.0, 2.0], math.sqrt),
        "falling": ([2.0, 1.0, 0.0], lambda quantile: 1 - math.sqrt(1 - quantile)),
        "late": ([0.0, None, 4.0], lambda quantile: (1 + math.sqrt(quantile)) / 2),
    }
    sources = [*cases, "unscheduled"] * 50
    schedules = create_local_df(
        spark, [(name, w) for name, (w, _) in cases.items()], SCHEDULES_SCHEMA
    )
    docs = make_documents_df(spark, [""] * len(sources), sources=sources)
    assigned = records(assign_positions(docs, lit(10), schedules, MixConfig(share=0.8)))

    def get_positions(source):
        position_lists = (
            row["positions"] for row in assigned if row["row"]["source"] == source
        )
        return sorted(
            position for positions in position_lists for position in positions
        )

    for source, (_, inverse_cdf) in cases.items():
        assert get_positions(source) == pytest.approx(
            [inverse_cdf((n + 0.5) / 50) for n in range(50)]
        )
    assert get_positions("unscheduled") == []


def test_training_order_is_sorted_and_independent_of_partitioning(
    spark, session_setting
):
    rng = random.Random(0)
    sources = rng.choices(["big", "small", None], [20, 1, 2], k=400)
    docs = make_documents_df(
        spark, ["x" * rng.randrange(30) for _ in sources], sources=sources
    )
    docs = with_conflicting_columns(docs.union(docs.limit(5)))
    schedules = assign_schedules_round_robin(docs, jobs.SCHEDULES)
    assigned_df = assign_positions(docs, col("n_chars"), schedules)
    samples = [
        (position, row["row"])
        for row in records(assigned_df)
        for position in row["positions"]
    ]
    expected = [
        row
        for _, row in sorted(
            samples, key=lambda sample: (sample[0], sample[1]["doc_id"])
        )
    ]

    session_setting("spark.sql.shuffle.partitions", "3")
    reassigned_df = assign_positions(docs.repartition(5), col("n_chars"), schedules)
    assert records(to_training_order(reassigned_df)) == expected
    assert max(Counter(row["doc_id"] for row in expected).values()) >= 3
