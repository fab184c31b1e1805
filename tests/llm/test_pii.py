"""Tests for PII span detection and masking. All addresses and numbers are synthetic."""

import hashlib
import random

from tests.llm import naive
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    records,
    with_conflicting_columns,
)
from txscore.llm import jobs
from txscore.llm.pii import find_pii, mask_pii

CARD_NUMBER = "4111 1111 1111 1111"
MULTIBYTE_CHARS = "\N{ZERO WIDTH NO-BREAK SPACE}é\N{GRINNING FACE}"


def collect_pii_spans(spark, texts):
    return [row["spans"] for row in records(find_pii(make_documents_df(spark, texts)))]


def test_report_matches_reference_patterns(spark, corpus_dir, texts):
    actual = collect_by_doc_id(jobs.pii_spans(spark, corpus_dir))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        spans = naive.find_base_spans(texts[doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for kind in naive.PII_RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_spans_in_concatenated_fragments_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        CARD_NUMBER,
        "4111111111111111",
        "a@b.c",
        "1.2.3.4",
        "256.",
        "0000000000007.",
        "+1 (555) ",
    ]
    fragments += [
        "555-0100",
        "+",
        "@",
        ".",
        "-",
        "_",
        " ",
        " ",
        "9",
        "x",
        "\N{GRINNING FACE}",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    for text, spans in zip(texts, collect_pii_spans(spark, texts)):
        actual = [(span["kind"], span["start"], span["end"]) for span in spans]
        base_spans = [span for span in actual if span[0] in naive.PII_RULES]
        assert base_spans == naive.find_base_spans(text), text


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    expected = {
        "Pay GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "Pay GB83 WEST 1234 5698 7654 32 NOW": [],
        f"{CARD_NUMBER} 12/30": [("pan", CARD_NUMBER)],
        "4111 1111 1111 1112 12/30": [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789")],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "routing number 123456780": [("routing", "123456780")],
        "routing number 123456781": [],
        "(555) 555-0100 is my mobile": [("tel", "(555) 555-0100")],
        "call about invoice 555-555-0100": [],
    }
    for text, spans in zip(expected, collect_pii_spans(spark, list(expected))):
        assert [(s["kind"], text[s["start"] : s["end"]]) for s in spans] == expected[
            text
        ]


def test_context_adjusts_score_without_dropping_base_spans(spark):
    texts = [
        "server 10.0.0.1",
        "see 10.0.0.1",
        "version 10.0.0.1",
        f"server{' ' * 50}10.0.0.1",
    ]
    assert [span["score"] for (span,) in collect_pii_spans(spark, texts)] == [
        0.9,
        0.6,
        0.3,
        0.6,
    ]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    expected = {
        f"{MULTIBYTE_CHARS} a@b.cc{MULTIBYTE_CHARS}, {CARD_NUMBER}.": f"{MULTIBYTE_CHARS} <EMAIL>{MULTIBYTE_CHARS}, <CARD>.",
        "1.2.3.4@10.0.0.1.example": "<EMAIL>",
        "+1 555 555 0100": "<PHONE>",
        "Nothing in 2024.": "Nothing in 2024.",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(
        make_documents_df(spark, [*expected] * 2, ids=[None] * 12)
    )
    expected_rows = [{**row, "text": expected[row["text"]]} for row in records(docs)]
    assert records(mask_pii(docs)) == expected_rows


def test_masking_handles_long_character_runs_and_many_spans(spark):
    long_text = f"{'7' * 300_000} {'a' * 300_000} +{'1 ' * 100_000}x@{'b.' * 100_000}c"
    docs = make_documents_df(spark, [long_text, "é a@b.cc " * 30_000])
    first, second = (row["text"] for row in records(mask_pii(docs)))
    assert first == long_text[: long_text.index("x@")] + "<EMAIL>"
    assert second == "é <EMAIL> " * 30_000
