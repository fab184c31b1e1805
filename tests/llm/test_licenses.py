"""Tests for license detection, checked against a brute-force scan of all windows and templates."""

import random
import re

import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_tuples
from txscore.errors import InputError
from txscore.llm import jobs
from txscore.llm.license_templates import TEMPLATES, LicenseTemplate
from txscore.llm.licenses import (
    Banding,
    ScanConfig,
    group_by_length_tier,
    scan_licenses,
)


def make_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


TEMPLATE_SHINGLES = [make_shingles(template.text) for template in TEMPLATES]
TIERS = [
    (
        indices,
        Banding.covering([TEMPLATE_SHINGLES[idx] for idx in indices], ScanConfig()),
    )
    for indices in group_by_length_tier(TEMPLATE_SHINGLES)
]


def brute_force_license_scan(text):
    """Return the best containment score per matched license, keeping each family's top matches."""
    shingles = make_shingles(text)
    template_scores = {}
    shingle_set = set(shingles)
    for indices, banding in TIERS:
        for idx in indices:
            if shingle_set & (template_shingles := set(TEMPLATE_SHINGLES[idx])):
                starts = range(0, len(shingles), banding.stride)
                windows = (shingles[start : start + banding.window] for start in starts)
                max_overlap = max(
                    len(template_shingles.intersection(window)) for window in windows
                )
                template_scores[TEMPLATES[idx]] = max_overlap / len(template_shingles)
    license_scores = {}
    for template, containment in template_scores.items():
        family_scores = [
            s
            for other, s in template_scores.items()
            if other.family == (template.family or "")
        ]
        if containment >= max([0.8, *family_scores]):
            license_scores[template.license] = max(
                containment, license_scores.get(template.license, 0)
            )
    return license_scores


def test_report_matches_brute_force_scan(spark, corpus_dir, texts):
    actual = collect_by_doc_id(jobs.license_scan(spark, corpus_dir))
    assert {doc_id: row["licenses"] for doc_id, row in actual.items()} == {
        doc_id: ",".join(sorted(brute_force_license_scan(text)))
        for doc_id, text in texts.items()
    }


def test_detects_modified_notices_at_any_offset(spark):
    rng, texts = random.Random(0), []
    for n, template in enumerate(TEMPLATES * 6):
        # Deliberately perturb the notices to exercise fuzzy matching.
        words = template.text.split()
        for _ in range(n // len(TEMPLATES) // 2):
            words.insert(rng.randrange(len(words)), "altered")
        notice = rng.choice([" ", "\n * "]).join(words).upper()
        texts.append(
            f"{prose(n, rng.randint(1, 90))} {notice} {prose(-n, rng.randint(1, 40))}"
        )
    expected = [
        (n, *match)
        for n, text in enumerate(texts)
        for match in brute_force_license_scan(text).items()
    ]
    assert_same_rows(
        scan_licenses(make_documents_df(spark, texts)).drop("first_word"), expected
    )
    assert any(containment < 1 for *_, containment in expected)
    assert [name for _, name, _ in expected[: len(TEMPLATES)]] == [
        t.license for t in TEMPLATES
    ]


def test_banding_meets_configured_miss_probability():
    for indices, banding in TIERS:
        assert banding.miss_probability <= ScanConfig().miss_probability
        assert banding.window - banding.stride + 1 >= max(
            len(TEMPLATE_SHINGLES[idx]) for idx in indices
        )


def test_detects_notice_at_end_of_long_text_and_deduplicates_matches(spark):
    long_text = f"{prose(0, 100_000)} Under the MIT license"
    repeated_notice = "All rights reserved. " * 2
    docs = make_documents_df(
        spark,
        [long_text, repeated_notice, repeated_notice, "CC BY 4.0", None],
        ids=[1, 2, 2, None, 3],
    )
    assert_same_rows(
        scan_licenses(with_conflicting_columns(docs)),
        [
            (1, "MIT", 1.0, 100_000),
            (2, "All-Rights-Reserved", 1.0, 0),
            (None, "CC-BY-4.0", 1.0, 0),
        ],
    )


def test_custom_templates_are_matched_and_validated(spark):
    docs = make_documents_df(spark, ["Strictly for house use only."])
    matches_df = scan_licenses(docs, [LicenseTemplate("House", "for house use only")])
    assert collect_tuples(matches_df) == [(0, "House", 1.0, 1)]
    with pytest.raises(InputError, match="at least 3 words"):
        scan_licenses(docs, [LicenseTemplate("Short", "house use")])
