"""Helpers for passing text to Python tasks in bounded batches and for drawing bounded samples."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from txscore.llm.expressions import null_to_empty

# Bytes of text that a task splits into words at a time.
CHUNK_BYTES = 1 << 19

_WHITESPACE_PATTERN = re.compile(rb"\s")


def select_utf8_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes (empty if null), and ``extra_cols``."""
    text = null_to_empty("text").cast("binary").alias("text")
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text, *extra_cols)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``batch_bytes`` of ``text``, excluding its first row."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // batch_bytes
        )
        _, offsets, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        for offset, count in zip(offsets, counts):
            yield batch.slice(offset, count)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield ``(ids, texts)`` from the output of `select_utf8_texts`, batched by `split_batches`."""
    for batch in split_batches(batches, batch_bytes):
        yield batch["doc_id"], batch["text"].to_pylist()


def iter_text_chunks(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield the full text in chunks of about ``chunk_bytes``, split only at ASCII whitespace."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + chunk_bytes):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def bounded_sample(df: DataFrame, max_rows: int, key: Column | str) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest ``key`` hashes, or all rows if there are fewer.

    Rows are prefiltered to about twice that number, so the task that makes the final selection
    reads a bounded amount of data regardless of the number of partitions.
    """
    uniform_hash = shiftrightunsigned(xxhash64(key), 11) / float(1 << 53)
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash).limit(max_rows)
