"""Tests for quality rules: line-level examples, and document counts against a reference version."""

import random

from tests.llm import naive
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support.tables import read_table
from txscore.llm import jobs
from txscore.llm.quality_rules import (
    apply_rules,
    filter_and_clean_documents,
    find_line_violation,
)
from txscore.runtime import create_local_df

LINE_VIOLATION_CASES = {
    "Home | Products | About us | Contact": "navigation",
    "Shop > Garden tools > Spades.": "navigation",
    "  Back to top »": "navigation",
    "© Example Ltd. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "cheap shoes best shoes buy shoes": "punctuation",
    "BUY!! NOW!! and save### more$$$": "punctuation",
    "The sign | stands for a choice in this kind of pattern, as we saw.": None,
    "The judge read the privacy policy aloud" + ", and then once more" * 10 + ".": None,
    "Next.": None,
    "これは文です。": None,
    " \t": None,
    "": None,
}


def test_counts_match_reference_implementation(spark, corpus_dir, texts):
    actual = collect_by_doc_id(jobs.quality_rules(spark, corpus_dir))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        assert naive.base_counts(texts[doc_id]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_overlapping_repeated_ngrams_count_each_word_once(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b\n", "a\t"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    for doc_id, row in collect_by_doc_id(
        apply_rules(make_documents_df(spark, texts))
    ).items():
        assert naive.base_counts(texts[doc_id]).items() <= row.items()


def test_reports_first_violated_rule_per_line(spark):
    lines_df = create_local_df(spark, zip(LINE_VIOLATION_CASES), "line string")
    assert (
        dict(lines_df.select("line", find_line_violation(lines_df.line)).collect())
        == LINE_VIOLATION_CASES
    )


def test_drops_document_only_when_removed_chars_exceed_threshold(spark):
    sentence = " ".join(f"w{n:02d}" for n in range(35)) + "."
    texts = [f"{sentence}\n{'x' * n_removed}" for n_removed in (60, 61)]
    actual = records(apply_rules(make_documents_df(spark, texts)))
    assert [(row["line_chars"], row["lost_chars"], row["kept"]) for row in actual] == [
        (200, 60, True),
        (201, 61, False),
    ]


def test_cleaning_preserves_valid_lines_extra_columns_and_duplicate_rows(spark):
    clean_text = f"{prose(1)}\n\n{prose(2)}\n"
    texts = [clean_text, clean_text, f"Home | News\n{clean_text}", "BUY!! " * 30, None]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, None, 3, 4])
    )
    assert records(filter_and_clean_documents(docs)) == [
        {**row, "text": clean_text} for row in records(docs)[:3]
    ]


def test_filter_results_agree_with_quality_labels(spark, medium_dir):
    actual = collect_by_doc_id(jobs.quality_rules(spark, medium_dir))
    labelled_rows = [
        (row["quality"], actual[row["doc_id"]])
        for row in read_table(medium_dir, "labels")
    ]
    assert all(
        row["kept"]
        for quality, row in labelled_rows
        if quality and not row["base_failed"]
    )
    low_quality_kept_flags = [
        row["kept"] for quality, row in labelled_rows if not quality
    ]
    assert sum(low_quality_kept_flags) <= 0.05 * len(low_quality_kept_flags)
