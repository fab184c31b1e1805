"""PII detection and masking using regex matching, checksum validation and context scoring.

All logic runs as one per-row expression, so there is no shuffle and no Python on the executors.
Null texts are treated as empty, and the cost is O(n log n) in the text length.
"""

from __future__ import annotations

import codecs
import operator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from txscore.llm.expressions import (
    with_pushdown_barrier,
    let,
    extract_matches,
    null_to_empty,
    prefix_scan,
)
from txscore.llm.pii_kinds import ALL_KINDS, BASE_KINDS, NEGATIVE_KEYWORDS, PiiKind


@dataclass(frozen=True)
class PiiDetector:
    """Detects and masks PII spans, scoring each by its surrounding context.

    Attributes:
        kinds: PII kinds to detect. Their order breaks ties between spans with the same start.
        threshold: minimum score for reporting a span. Does not apply to base kinds.
        context_chars: characters of context per side, stopping at the kind's adjacent regex match.
        context_weight: score added for a context keyword and subtracted for `NEGATIVE_KEYWORDS`.
    """

    kinds: tuple[PiiKind, ...] = ALL_KINDS
    threshold: float = 0.5
    context_chars: int = 40
    context_weight: float = 0.3

    def spans(self, text: Column | str) -> Column:
        """Return an array of ``(start, order, kind, end, score)``, sorted by start, then kind.

        Offsets count code points, and ``end`` is exclusive. Spans of different kinds may overlap.
        """

        def find_spans(full_text: Column) -> Column:
            span_arrays = [
                when(
                    full_text.rlike(prefilter),
                    concat(*(self._spans_of(kind, full_text) for kind in kinds)),
                ).otherwise(array())
                for prefilter, kinds in groupby(
                    self.kinds, operator.attrgetter("needs")
                )
            ]
            return sort_array(concat(*span_arrays))

        return let(null_to_empty(text), find_spans)

    def mask(self, text: Column) -> Column:
        """Replace each span with a tag like ``<EMAIL>``. Null or PII-free text is unchanged.

        Overlapping spans are merged and take the first span's tag.
        """
        return let(
            self.spans(text),
            lambda spans: when(size(spans) > 0, _mask_spans(text, spans)).otherwise(
                text
            ),
        )

    def _spans_of(self, kind: PiiKind, text: Column) -> Column:
        """Find spans of one kind. Offsets are running sums of alternating gap and match lengths."""
        min_score = 0.0 if kind in BASE_KINDS else self.threshold

        def locate_spans(candidates: Column, gaps: Column) -> Column:
            def build_span(end: Column, i: Column) -> Column:
                span = struct(
                    (end - length(candidates[i])).alias("start"),
                    lit(self.kinds.index(kind)).alias("order"),
                    lit(kind.name).alias("kind"),
                    end.alias("end"),
                    self._score(kind, gaps[i], gaps[i + 1]).alias("score"),
                )
                return when(kind.confirm(candidates[i]), span)

            offset_deltas = transform(
                candidates, lambda value, i: length(gaps[i]) + length(value)
            )
            validated_spans = transform(
                prefix_scan(offset_deltas, operator.add), build_span
            )
            return F.filter(validated_spans, lambda span: span["score"] >= min_score)

        return let(
            extract_matches(text, kind.pattern),
            lambda candidates: when(size(candidates) == 0, array()).otherwise(
                let(
                    split(text, kind.pattern),
                    lambda gaps: locate_spans(candidates, gaps),
                )
            ),
        )

    def _score(self, kind: PiiKind, before: Column, after: Column) -> Column:
        context_chars = lit(self.context_chars)
        context = concat_ws(
            " ", right(before, context_chars), left(after, context_chars)
        )

        def contains_any(keywords: tuple[str, ...]) -> Column:
            return context.rlike(rf"(?i)\b(?:{'|'.join(keywords) or '(?!)'})\b").cast(
                "int"
            )

        score = kind.score + self.context_weight * (
            contains_any(kind.cues) - contains_any(NEGATIVE_KEYWORDS)
        )
        return F.round(greatest(lit(0.0), least(lit(1.0), score)), 6)


def find_pii(docs: DataFrame, detector: PiiDetector = PiiDetector()) -> DataFrame:
    """Return one row of ``doc_id`` and `PiiDetector.spans` per input row, including duplicates."""
    return docs.select(
        "doc_id", with_pushdown_barrier(detector.spans("text")).alias("spans")
    )


def mask_pii(docs: DataFrame, detector: PiiDetector = PiiDetector()) -> DataFrame:
    """Apply `PiiDetector.mask` to ``text``, preserving all rows and other columns."""
    return docs.withColumn("text", detector.mask(col("text")))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing in UTF-32 because UTF-8 offsets require a linear scan."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substr(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            tag = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    running_max_ends = prefix_scan(spans["end"], greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(running_max_ends, lambda ends: replace_spans(utf32, ends)),
    )
