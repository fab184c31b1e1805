"""Tests for the corpus pipeline stages and the operators' physical plans."""

import pickletools
import re
from collections import Counter

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from tests.llm import naive
from tests.llm.corpus import (
    make_documents_df,
    prose,
    records,
    token_ids,
    with_conflicting_columns,
)
from tests.support.plans import get_physical_plan
from txscore.llm import jobs, vantage_tree, word_vectors
from txscore.llm.token_ids import Encoder
from txscore.runtime import materialize


def test_each_stage_transforms_previous_stage_output(spark):
    # The low-quality text and PII are synthetic.
    texts = [prose(n) for n in range(30)]
    texts += [
        texts[0],
        f"Home | News\n{texts[1]}",
        f"{prose(30)} Write to jo@example.org.",
    ]
    texts += [None, "", "Too short.", "BUY!! NOW!! " * 40]
    sources = [
        "c" if n == 32 else ["a", "a", "b", None][n % 4] for n in range(len(texts))
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts, sources=sources))
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), name)
        outputs[name] = records(docs)

    def get_ids(stage_name):
        return sorted(row["doc_id"] for row in outputs[stage_name])

    assert get_ids("quality_rules") == list(range(33))
    assert get_ids("simhash_near_dedup") == get_ids("pii") == [*range(30), 32]
    masked = {row["doc_id"]: row["text"] for row in outputs["pii"]}
    assert masked == {
        **dict(enumerate(texts[:30])),
        32: f"{prose(30)} Write to <EMAIL>.",
    }
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["pii"])

    assert get_ids("source_mixing").count(32) == 3 and set(
        get_ids("source_mixing")
    ) < set(get_ids("pii"))
    n_sampled_words = sum(
        len(naive.split_words(row["text"])) for row in outputs["source_mixing"]
    )
    assert n_sampled_words == pytest.approx(
        sum(len(naive.split_words(text)) for text in masked.values()), abs=120
    )

    expected_counts = Counter()
    packed_counts = Counter()
    for row in outputs["source_mixing"]:
        expected_counts[row["doc_id"]] += len(token_ids(row["text"])) + 1
    for row in outputs["best_fit_packing"]:
        packed_counts[row["doc_id"]] += row["length"]
    assert packed_counts == expected_counts


def test_sequence_ids_follow_document_write_order(spark):
    # Later files are larger, so Spark reads them first. IDs are permuted so they don't follow write order.
    texts = [" ".join(prose(40 * n + i) for i in range(n + 1)) for n in range(40)]
    partitioned_df = make_documents_df(spark, texts).repartitionByRange(4, "doc_id")
    mixed_df = partitioned_df.sortWithinPartitions("doc_id").selectExpr(
        "doc_id * 7 % 40 AS doc_id", "text"
    )
    pieces = records(corpus_pipeline.pack(spark, materialize(mixed_df, "mixed"), ""))

    write_order = {n * 7 % 40: n for n in range(40)}
    first_pieces = [piece for piece in pieces if piece["offset"] == 0]
    first_pieces.sort(key=lambda piece: (write_order[piece["doc_id"]], piece["piece"]))
    assert [piece["sequence_id"] for piece in first_pieces] == list(
        range(len(first_pieces))
    )
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        len(sequence_lengths) > 10
        and max(sequence_lengths.values()) <= jobs.SEQUENCE_TOKENS
    )
    assert sequence_lengths.total() == sum(len(token_ids(text)) + 1 for text in texts)


@pytest.mark.parametrize(
    "tables, kept", [("odd_corpus", {6, 11}), ("empty_corpus", set())]
)
def test_runs_end_to_end_on_edge_case_and_empty_tables(spark, request, tables, kept):
    pieces = records(corpus_pipeline.run(spark, request.getfixturevalue(tables)))
    assert {piece["doc_id"] for piece in pieces} == kept


@pytest.mark.parametrize(
    "job, absent",
    [
        (jobs.quality_rules, "Python|Arrow|Exchange"),
        (jobs.pii_spans, "Python|Arrow|Exchange"),
        (jobs.license_scan, "Python|Arrow|Cartesian|NestedLoop"),
        (jobs.source_mixing, "Python|Arrow|Cartesian|NestedLoop|SinglePartition"),
        (jobs.token_counts, "Exchange"),
    ],
)
def test_plans_avoid_expensive_operators_and_prune_unused_columns(
    spark, small_dir, job, absent
):
    plan = get_physical_plan(job(spark, small_dir))
    assert not re.search(absent, plan) and "lang" not in re.findall(r"\w+", plan)


@pytest.mark.parametrize(
    "task_code", [Encoder, word_vectors.pool, vantage_tree.KnnSearch]
)
def test_pickled_executor_code_does_not_import_txscore(task_code):
    opcodes = pickletools.genops(pickletools.optimize(cloudpickle.dumps(task_code, 2)))
    imported = [name for opcode, name, _ in opcodes if opcode.name == "GLOBAL"]
    assert imported and not any(name.startswith("txscore") for name in imported)
