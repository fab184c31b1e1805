"""Rule-based quality filtering: remove non-prose lines, then drop documents that lost too much text.

All rules form a single per-row expression, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    get,
    inline_outer,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from txscore.llm.expressions import (
    WORD_PATTERN,
    with_pushdown_barrier,
    indices,
    let,
    extract_matches,
    null_to_empty,
    row_as_struct,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_SENTENCE_PUNCTUATION_PATTERN = '[.!?:;"”…。！？؟।]'
_REPEATED_PUNCTUATION_PATTERN = r"[!?#*$%&|<>^~=_]{2,}"
_MENU_SEPARATOR_PATTERN = r"\s[|>»›·•](?!\S)"

# Link and button labels that count as navigation when they make up a whole line.
_MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "next page",
    "previous page",
    "back",
    "back to top",
    "skip to content",
    "read more",
    "share",
    "print",
    "log in",
    "log out",
    "sign in",
    "sign up",
    "contact us",
    "about us",
)

# Phrases that mark a short line as website boilerplate.
_BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our",
    "follow us on",
    "click here",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules.

    Attributes:
        menu_entry_words: maximum average words per entry for a delimited line to be navigation.
        boilerplate_chars: maximum length of a boilerplate line. Longer lines skip the phrase check.
        mark_runs_pct: maximum punctuation runs, such as ``!!`` or ``###``, per 100 words of a line.
        lost_pct: maximum characters in removed lines, as a percentage of those in all lines.
        min_words: minimum number of words in a document.
        repeat_window: size of the word n-grams used to detect repetition.
        repeat_pct: maximum percentage of words covered by repeated n-grams.
    """

    menu_entry_words: int = 3
    boilerplate_chars: int = 200
    mark_runs_pct: int = 20
    lost_pct: int = 30
    min_words: int = 20
    repeat_window: int = 8
    repeat_pct: int = 30


def find_line_violation(
    line: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return the first of `LINE_RULES` that a line violates, or null. Lines without words pass.

    Navigation is a known menu entry or a list of short delimited entries. Boilerplate is a short
    line containing a known phrase. The punctuation rule fails if a line has no sentence punctuation
    or too many punctuation runs.
    """
    n_words = regexp_count(line, lit(WORD_PATTERN)).cast("long")
    is_menu = let(
        regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)).cast("long"),
        lambda n: (n > 0) & (n_words - n <= thresholds.menu_entry_words * (n + 1)),
    )
    has_excess_punctuation = let(
        regexp_count(line, lit(_REPEATED_PUNCTUATION_PATTERN)).cast("long"),
        lambda n: (n > 0) & (100 * n > thresholds.mark_runs_pct * n_words),
    )
    is_menu_entry = line.rlike(rf"(?i)^\W*+(?:{'|'.join(_MENU_ENTRIES)})[\s>»›]*+$")
    is_boilerplate = (length(line) <= thresholds.boilerplate_chars) & let(
        F.lower(line),
        lambda lower: reduce(operator.or_, map(lower.contains, _BOILERPLATE_PHRASES)),
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu_entry | is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_PUNCTUATION_PATTERN) | has_excess_punctuation,
            "punctuation",
        )
    )


def repeated_word_count(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram of ``ngram_size`` words that occurs more than once.

    N-grams are sorted by a 64-bit hash, and adjacent entries are compared word by word.
    """

    def is_same_ngram(left: Column, right: Column) -> Column:
        return (left["hash"] == right["hash"]) & (
            F.slice(words, left["at"] + 1, ngram_size)
            == F.slice(words, right["at"] + 1, ngram_size)
        )

    def find_repeat_starts(ngrams: Column) -> Column:
        repeats = F.filter(
            ngrams,
            lambda x, i: is_same_ngram(x, get(ngrams, i - 1))
            | is_same_ngram(x, get(ngrams, i + 1)),
        )
        return sort_array(repeats["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda total, n: total + n)

    def count_repeated_words(hashes: Column) -> Column:
        ngrams = transform(hashes, lambda h, i: struct(h.alias("hash"), i.alias("at")))
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            let(let(sort_array(ngrams), find_repeat_starts), count_covered_words)
        )

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            indices(size(word_hashes) - ngram_size + 1),
            lambda i: xxhash64(
                *(word_hashes[i + offset] for offset in range(ngram_size))
            ),
        )

    return let(
        let(transform(words, lambda word: xxhash64(word)), hash_ngrams),
        count_repeated_words,
    )


def assess_quality(
    text: Column | str, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return a struct of the quality columns documented in `apply_rules`."""

    def compute_metrics(full_text: Column, words: Column, lines: Column) -> Column:
        passed_lines = F.filter(lines, lambda line: line["fault"].isNull())["text"]
        failed_lines = F.filter(lines, lambda line: line["fault"].isNotNull())["text"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(
                array_join(extract_matches(full_text, _SYMBOL_PATTERN), "")
            ),
            "n_dup_lines": let(
                F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN)),
                lambda nonblank: size(nonblank) - size(array_distinct(nonblank)),
            ),
            "n_repeat_words": repeated_word_count(words, thresholds.repeat_window),
            **{
                f"n_{rule}_lines": _count_occurrences(lines["fault"], rule)
                for rule in LINE_RULES
            },
            "line_chars": length(full_text) - size(lines) + 1,
            "lost_chars": length(array_join(failed_lines, "")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items()),
            array_join(passed_lines, "\n").alias("clean_text"),
        )

    def profile_text(full_text: Column) -> Column:
        lines = transform(
            split(full_text, "\n"),
            lambda line: struct(
                line.alias("text"), find_line_violation(line, thresholds).alias("fault")
            ),
        )
        return let(
            extract_matches(full_text, WORD_PATTERN),
            lambda w: let(lines, lambda ls: compute_metrics(full_text, w, ls)),
        )

    def apply_thresholds(metrics: Column) -> Column:
        base_failed = (metrics["n_words"] < thresholds.min_words) | (
            100 * metrics["n_repeat_words"] > thresholds.repeat_pct * metrics["n_words"]
        )
        within_loss_limit = (
            100 * metrics["lost_chars"] <= thresholds.lost_pct * metrics["line_chars"]
        )
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & within_loss_limit
        )

    return let(let(null_to_empty(text), profile_text), apply_thresholds)


def apply_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Evaluate the quality rules and return one result per input row.

    Duplicate rows are preserved, and empty input gives empty output. Null text is treated as empty
    and fails the minimum word count. Texts are never truncated.

    Returns:
        ``doc_id``; ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with words
        that duplicate an earlier line) and ``n_repeat_words``, all for the original text; the
        number of lines removed by each rule; ``line_chars`` and ``lost_chars`` (characters in all
        lines and in removed lines); ``clean_text``; ``base_failed`` (too short or repetitive); and
        ``kept`` (not ``base_failed``, and within the ``lost_pct`` limit).
    """
    return docs.select(
        "doc_id", inline_outer(array(assess_quality("text", thresholds)))
    )


def filter_and_clean_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return all columns of the rows that pass `apply_rules`, with failing lines removed."""
    assessed_df = docs.select(
        row_as_struct(docs),
        with_pushdown_barrier(assess_quality("text", thresholds)).alias("verdict"),
    )
    cleaned_row = col("row").withField("text", col("verdict.clean_text"))
    return (
        assessed_df.filter("verdict.kept")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target))
