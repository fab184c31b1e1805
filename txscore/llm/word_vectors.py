"""Word vectors built with random indexing, and pooling into document vectors.

Based on Sahlgren, "An Introduction to Random Indexing" (2005): each word has a fixed sparse random
index vector, and its context vector is the sum of its neighbours' index vectors across the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txscore.llm.tasks import iter_text_chunks, iter_text_batches, select_utf8_texts

# Matches runs of alphanumerics or of punctuation (a strong quality signal). Case is preserved.
_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\s\w\x80-\xff]+")

# Chunk size in tokens, which limits how many vectors are held in memory at once.
_STEP = 1 << 16


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Random indexing parameters. The embedding table has a fixed size regardless of the corpus.

    Attributes:
        buckets: number of hash buckets, i.e. rows in the embedding table.
        dimensions: number of dimensions per vector.
        nonzeros: number of +1 or -1 entries per index vector.
        reach: context window size on each side of a word.
    """

    buckets: int = 1 << 16
    dimensions: int = 32
    nonzeros: int = 4
    reach: int = 2
    seed: int = 0

    def index_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each bucket's nonzero positions and signs, plus a final zero row for padding."""
        rng = np.random.default_rng(self.seed)
        shape = (self.buckets + 1, self.nonzeros)
        positions = rng.integers(self.dimensions, size=shape)
        signs = rng.choice([-1, 1], shape)
        signs[-1] = 0
        return positions, signs


def hash_tokens_to_buckets(text: bytes, buckets: int) -> np.ndarray:
    """Tokenize the full text and return the hash bucket of each token."""
    hashes = [
        np.fromiter(map(zlib.crc32, _TOKEN_PATTERN.findall(chunk)), np.uint32)
        for chunk in iter_text_chunks(text)
    ]
    return (np.concatenate(hashes) % buckets).astype(np.intp)


def compute_context_vectors(
    docs: DataFrame, indexing: RandomIndexingConfig = RandomIndexingConfig()
) -> np.ndarray:
    """Compute each bucket's context vector over the corpus.

    Spark aggregates per-partition sums. These are integers, so partitioning cannot affect results.
    """
    buckets = indexing.buckets
    dimensions = indexing.dimensions
    window_size = indexing.reach
    columns = ["bucket", *(f"d{i}" for i in range(dimensions))]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, signs = indexing.index_vectors()
        sums = np.zeros((buckets + 1) * dimensions, np.int64)
        padding = np.full(window_size, buckets)
        for _, texts in iter_text_batches(batches):
            tokens = np.concatenate(
                [
                    x
                    for t in texts
                    for x in (hash_tokens_to_buckets(t, buckets), padding)
                ]
            )
            for words, neighbours in _iter_context_pairs(tokens, window_size):
                flat_indices = (
                    positions.take(neighbours, axis=0) + (words * dimensions)[:, None]
                )
                np.add.at(
                    sums, flat_indices.ravel(), signs.take(neighbours, axis=0).ravel()
                )
        table = sums.reshape(-1, dimensions)[:buckets]
        bucket_ids = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch([bucket_ids, *table[bucket_ids].T], columns)

    partial_sums_df = select_utf8_texts(docs).mapInArrow(
        sum_partition, ", ".join(f"{name} long" for name in columns)
    )
    bucket_ids, *totals = (
        partial_sums_df.groupBy("bucket").sum(*columns[1:]).toArrow().columns
    )
    vectors = np.zeros((buckets, dimensions), np.int64)
    vectors[bucket_ids.to_numpy()] = np.column_stack(
        [total.to_numpy() for total in totals]
    )
    return vectors


def compute_word_vectors(
    docs: DataFrame, indexing: RandomIndexingConfig = RandomIndexingConfig()
) -> np.ndarray:
    """Return L2-normalized context vectors, mean-centred to remove the bias from frequent words."""
    vectors = _l2_normalize(compute_context_vectors(docs, indexing).astype(np.float64))
    is_nonzero = vectors.any(axis=1)
    if is_nonzero.any():
        vectors[is_nonzero] -= vectors[is_nonzero].mean(axis=0)
    return _l2_normalize(vectors).astype(np.float32)


def pool(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Pool a text's word vectors into one document vector, all zeros if it has no tokens.

    The result concatenates the per-dimension mean, standard deviation and lag-1 autocorrelation,
    followed by the L2 norm of the mean and ``log1p`` of the token count.
    """
    tokens = hash_tokens_to_buckets(text, len(vectors))
    sums = np.zeros((3, vectors.shape[1]))
    for start in range(0, len(tokens), _STEP):
        chunk_with_overlap = vectors.take(tokens[start : start + _STEP + 1], axis=0)
        chunk = chunk_with_overlap[:_STEP]
        diffs = chunk_with_overlap[1:] - chunk_with_overlap[:-1]
        sums[0] += np.einsum("ij->j", chunk)
        sums[1] += np.einsum("ij,ij->j", chunk, chunk)
        sums[2] += np.einsum("ij,ij->j", diffs, diffs)
    mean, mean_sq, mean_sq_diff = sums / max(len(tokens), 1)
    variance = np.maximum(mean_sq - mean**2, 0)
    autocorrelation = (variance - mean_sq_diff / 2) / (variance + 1e-4)
    doc_stats = np.sqrt(mean @ mean), np.log1p(len(tokens))
    return np.concatenate([mean, np.sqrt(variance), autocorrelation, doc_stats])


def _iter_context_pairs(
    tokens: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield aligned ``(words, neighbours)`` arrays that cover each context pair exactly once."""
    for distance in range(1, window_size + 1):
        for start in range(0, len(tokens) - distance, _STEP):
            right = tokens[start + distance : start + distance + _STEP]
            left = tokens[start : start + len(right)]
            yield left, right
            yield right, left


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
