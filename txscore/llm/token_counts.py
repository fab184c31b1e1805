"""Token counts per field or section, computed by tokenizing each full document once.

Tokenizing sections separately changes the tokens at their boundaries, so those counts do not add up
to what a model is trained on. Here each token of the full text is attributed to exactly one section.
"""

from __future__ import annotations

import base64
import operator
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    split,
    struct,
    transform,
)

from txscore.errors import InputError
from txscore.llm.expressions import let, null_to_empty, prefix_scan
from txscore.llm.tasks import split_batches

# How to attribute a token that crosses a boundary: to the section containing its first character,
# its last character, or most of its characters (ties go to the earliest).
ATTRIBUTION_RULES = ("first", "last", "majority")

# Pre-tokenization pattern for byte-level BPE. The bounded repeat consumes whitespace in blocks, so
# a run of a million spaces does not overflow the regex engine's stack. The matches are unchanged.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNT_COLUMNS = ("n_chars", "n_tokens", "n_crossing", "doc_tokens")


def line_sections(text: Column | str) -> Column:
    """Build one section named ``line`` for each line of the text, including its newline."""
    lengths = transform(split(null_to_empty(text), "\n"), lambda line: length(line) + 1)
    return let(
        prefix_scan(lengths, operator.add),
        lambda ends: transform(
            ends,
            lambda end, i: _section_struct(
                "line", coalesce(get(ends, i - 1), lit(0)), end
            ),
        ),
    )


def concat_fields_with_sections(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, the ``fields`` concatenated as ``text``, and their spans as ``sections``.

    Null fields are treated as empty, and separators belong to no section.
    """
    values = [null_to_empty(df[name].cast("string")) for name in fields]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        sections.append(_section_struct(name, start, start + length(value)))
        start = start + length(value) + len(separator)
    return df.select(
        "doc_id",
        concat_ws(separator, *values).alias("text"),
        array(*sections).alias("sections"),
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_path: str,
    rule: str = "majority",
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count each document's tokens by section, without a shuffle.

    Sections are clipped to the text, and overlapping characters belong to the section that starts
    first. A section with a null bound is empty. Text outside all sections is reported as section
    -1, which is also the only row for a document without sections. Null text is treated as empty,
    duplicate rows are counted separately, and empty input gives empty output.

    Args:
        sections: an array of ``(name, start, end)`` in code points, with ``end`` exclusive.
        ranks_path: path to a byte-level vocabulary in the ``tiktoken`` format.
        rule: one of `ATTRIBUTION_RULES`.

    Returns:
        ``doc_id``, ``section`` (its array index), ``name``, ``n_chars``, ``n_tokens``,
        ``n_crossing`` (the section's tokens that extend beyond it) and ``doc_tokens`` (the
        document's total token count).
    """
    if rule not in ATTRIBUTION_RULES:
        raise InputError(
            f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule}"
        )
    entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lengths[list(ranks.values())] = list(map(len, ranks))
    encoding = tiktoken.Encoding(
        ranks_path, pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast((encoding, token_lengths))

    def attribute_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices = []
            section_ids = []
            names = []
            counts = []
            rows = zip(batch["text"].to_pylist(), batch["sections"].to_pylist())
            for row_index, (raw_text, raw_sections) in enumerate(rows):
                text = raw_text.decode(errors="replace")
                doc_sections = [section or {} for section in raw_sections or ()]
                doc_counts = _count_by_section(
                    *_token_spans(text, *vocabulary.value),
                    doc_sections,
                    len(text),
                    rule,
                )
                n_output_rows = len(doc_sections) + bool(
                    doc_counts[-1, 0] or not doc_sections
                )
                row_indices += [row_index] * n_output_rows
                section_ids += [*range(len(doc_sections)), -1][:n_output_rows]
                names += [*(section.get("name") for section in doc_sections), None][
                    :n_output_rows
                ]
                counts.append(doc_counts[:n_output_rows])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "section": pa.array(section_ids, pa.int32()),
                    "name": pa.array(names, pa.string()),
                    **dict(zip(_COUNT_COLUMNS, np.concatenate(counts).T)),
                }
            )

    input_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").cast("binary").alias("text"),
        sections.cast(_SECTIONS_TYPE).alias("sections"),
    )
    counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return input_df.mapInArrow(
        attribute_tokens, f"doc_id long, section int, name string, {counts_schema}"
    )


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _token_spans(
    text: str, encoding: tiktoken.Encoding, token_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last code points that each token's bytes overlap."""
    byte_lengths = token_lengths[encoding.encode_to_numpy(text, disallowed_special=())]
    byte_ends = np.cumsum(byte_lengths)
    if text.isascii():
        return byte_ends - byte_lengths, byte_ends - 1
    is_lead_byte = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    byte_to_char = np.cumsum(is_lead_byte, dtype=np.int32) - 1
    return byte_to_char[byte_ends - byte_lengths], byte_to_char[byte_ends - 1]


def _split_into_segments(
    sections: list[dict], text_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split the text into disjoint segments and return their boundaries and section indices.

    Text outside all sections is assigned index ``len(sections)``.
    """
    spans = sorted(
        (section["start"], index, section["end"])
        for index, section in enumerate(sections)
        if section.get("start") is not None and section.get("end") is not None
    )
    boundaries, section_ids = [0], []
    for start, index, end in [
        *(span for span in spans if span[0] < span[2]),
        (text_length, 0, 0),
    ]:
        for section_id, segment_end in ((len(sections), start), (index, end)):
            if min(segment_end, text_length) > boundaries[-1]:
                boundaries.append(min(segment_end, text_length))
                section_ids.append(section_id)
    return np.array(boundaries), np.array(section_ids, np.int64)


def _count_by_section(
    first_chars: np.ndarray,
    last_chars: np.ndarray,
    sections: list[dict],
    text_length: int,
    rule: str,
) -> np.ndarray:
    """Compute `_COUNT_COLUMNS` for each section with a sorted join of token spans to segments.

    The final row holds the counts for text outside all sections.
    """
    boundaries, section_ids = _split_into_segments(sections, text_length)
    first_segments, last_segments = (
        np.searchsorted(boundaries, pos, side="right") - 1
        for pos in (first_chars, last_chars)
    )
    crossing_tokens = np.flatnonzero(first_segments != last_segments)
    assigned_segments = last_segments if rule == "last" else first_segments
    if rule == "majority":
        for i in crossing_tokens:
            overlap_bounds = boundaries[first_segments[i] : last_segments[i] + 2].clip(
                first_chars[i], last_chars[i] + 1
            )
            assigned_segments[i] += np.diff(overlap_bounds).argmax()
    n_bins = len(sections) + 1
    counts = np.full((n_bins, len(_COUNT_COLUMNS)), len(first_chars), np.int64)
    counts[:, 0] = np.bincount(section_ids, np.diff(boundaries), n_bins)
    counts[:, 1] = np.bincount(section_ids[assigned_segments], minlength=n_bins)
    counts[:, 2] = np.bincount(
        section_ids[assigned_segments[crossing_tokens]], minlength=n_bins
    )
    return counts
