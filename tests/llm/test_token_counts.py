"""Test token attribution against character offsets from a reference tokenizer with the same vocabulary."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import make_documents_df, records, tokenizer, vocabulary
from tests.support.compare import assert_same_rows, collect_tuples
from txscore.errors import InputError
from txscore.llm import jobs
from txscore.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    concat_fields_with_sections,
    line_sections,
)
from txscore.runtime import create_local_df

SECTIONED_DOCS_SCHEMA = "doc_id long, text string, sections array<struct<name: string, start: int, end: int>>"


@pytest.fixture
def ranks():
    return vocabulary("byte_bpe_50k.tiktoken")


@pytest.fixture(autouse=True)
def special_tokens_are_text(monkeypatch):
    monkeypatch.setattr(tokenizer("byte_bpe_50k.json"), "encode_special_tokens", True)


def expected_token_counts(text, section_by_char, sections, rule):
    """Return the expected rows for one document, given the section index of each character."""
    offsets = (
        tokenizer("byte_bpe_50k.json").encode(text, add_special_tokens=False).offsets
    )
    token_counts = Counter()
    crossing_counts = Counter()
    char_counts = Counter(section_by_char)
    for start, end in offsets:
        overlaps = [
            (section, len(list(run)))
            for section, run in groupby(section_by_char[start:end])
        ]
        longest = max(overlaps, key=lambda overlap: overlap[1])
        section, _ = {"first": overlaps[0], "last": overlaps[-1], "majority": longest}[
            rule
        ]
        token_counts[section] += 1
        crossing_counts[section] += len(overlaps) > 1
    return [
        (n, char_counts[n], token_counts[n], crossing_counts[n], len(offsets))
        for n in sections
    ]


def test_attributes_document_tokens_to_lines(spark, corpus_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        section_by_char = [n for n, line in enumerate(lines) for _ in line + "\n"][:-1]
        counts = expected_token_counts(
            text or "", section_by_char, range(len(lines)), "majority"
        )
        expected += [(doc_id, *row) for row in counts]
    assert_same_rows(jobs.token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_sections_with_overlaps_gaps_and_mid_token_boundaries(spark, ranks, rule):
    rng, rows, expected = random.Random(0), [], []
    fragments = [
        " international",
        " the",
        "\n\n",
        "é",
        "\N{GRINNING FACE}",
        "語",
        "  ",
        "42",
    ]
    for doc_id in range(300):
        text = "".join(rng.choices(fragments, k=rng.randrange(8)))
        spans = [
            (rng.randrange(-3, 30), rng.randrange(40)) for _ in range(rng.randrange(5))
        ]
        rows.append((doc_id, text, [("part", *span) for span in spans]))
        sorted_spans = sorted((start, n, end) for n, (start, end) in enumerate(spans))
        section_by_char = [
            next((n for a, n, b in sorted_spans if a <= i < b), -1)
            for i in range(len(text))
        ]
        sections = [
            *range(len(spans)),
            *([-1] if -1 in section_by_char or not spans else []),
        ]
        expected += [
            (doc_id, *row)
            for row in expected_token_counts(text, section_by_char, sections, rule)
        ]
    counts_df = count_tokens(
        create_local_df(spark, rows, SECTIONED_DOCS_SCHEMA),
        col("sections"),
        ranks,
        rule,
    )
    assert_same_rows(counts_df.drop("name"), expected)
    assert sum(row[4] for row in expected) > 50


def test_fields_are_tokenized_after_concatenation(spark, ranks):
    schema = "doc_id long, a string, b int, c string"
    df = create_local_df(spark, [(1, "Hello", None, "world")], schema)
    concatenated_df = concat_fields_with_sections(df, ["a", "c", "b"], separator=" ")
    counts_df = count_tokens(concatenated_df, col("sections"), ranks).select(
        "name", "n_tokens", "n_crossing"
    )
    assert collect_tuples(counts_df) == [
        ("a", 1, 0),
        ("c", 1, 1),
        ("b", 0, 0),
        (None, 1, 0),
    ]


def test_null_sections_and_duplicate_rows(spark, ranks):
    rows = [(None, "Hello", None)] * 2 + [(2, "Hello", [None, (None, None, 3)])]
    counts_df = count_tokens(
        create_local_df(spark, rows, SECTIONED_DOCS_SCHEMA), col("sections"), ranks
    )
    expected = [(None, -1, 1), (None, -1, 1), (2, 0, 0), (2, 1, 0), (2, -1, 1)]
    assert_same_rows(counts_df.select("doc_id", "section", "n_tokens"), expected)


def test_long_whitespace_runs(spark, ranks):
    texts = [
        " \n\n\n" * n + suffix for n in (64, 65, 200) for suffix in ("", "x", "\nx")
    ]
    counts_df = count_tokens(
        make_documents_df(spark, [*texts, " " * 1_200_000 + "x"]), lit(None), ranks
    )
    expected = [len(tokenizer("byte_bpe_50k.json").encode(text)) for text in texts]
    assert [row["n_tokens"] for row in records(counts_df)] == [*expected, 1_200_000]


def test_unknown_rule_raises_input_error(spark, ranks):
    with pytest.raises(InputError, match="first, last, majority"):
        count_tokens(
            make_documents_df(spark, []), line_sections("text"), ranks, "nearest"
        )
