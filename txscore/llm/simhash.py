"""Near-duplicate clustering with SimHash fingerprints and multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012):
fingerprints that are close overall are even closer in at least one segment, so it is enough to
probe a small Hamming ball around each segment and verify the candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from txscore.errors import InputError
from txscore.llm.components import find_component_roots
from txscore.llm.expressions import row_as_struct
from txscore.llm.tasks import iter_text_chunks, iter_text_batches, select_utf8_texts
from txscore.runtime import materialize

FINGERPRINT_BITS = 64
_HASH_SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for computing and matching fingerprints.

    Attributes:
        shingle_words: number of words per shingle.
        max_distance: maximum Hamming distance between two matching fingerprints.
        segments: number of indexed segments per fingerprint. Two suit up to about 10^10 documents.
        crowd: maximum number of distinct fingerprints in a scanned bucket. For larger buckets the
            rest of the Hamming ball is enumerated, finding the same pairs at a fixed cost per probe.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2
    crowd: int = 1024

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 1 <= self.segments <= FINGERPRINT_BITS
        ):
            raise InputError(f"unusable fingerprint settings: {self}")

    def tables(self) -> list[tuple[range, int]]:
        """Return the bit range and search radius of each segment that must be searched.

        Summing ``radius + 1`` over the segments gives ``max_distance + 1``, so a pair that is
        outside the radius in every segment exceeds ``max_distance``.
        """
        radius, remainder = divmod(self.max_distance, self.segments)
        bounds = [
            FINGERPRINT_BITS * i // self.segments for i in range(self.segments + 1)
        ]
        radii = [radius if i <= remainder else radius - 1 for i in range(self.segments)]
        return [
            (range(bounds[i], bounds[i + 1]), r) for i, r in enumerate(radii) if r >= 0
        ]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint``, as a signed long, for every row.

    A bit is set if it is set in the XXH64 of more than half of the shingles, after ASCII
    lowercasing. A text shorter than a shingle counts as one shingle. A text that is null or has no
    words gets fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, texts in iter_text_batches(batches):
            fingerprints = pa.array(
                [_compute_fingerprint(text, shingle_words) for text in texts],
                pa.int64(),
            )
            yield pa.record_batch({"doc_id": ids, "fingerprint": fingerprints})

    return select_utf8_texts(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def hamming_links(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return every pair ``(fingerprint, other)`` within ``max_distance``, possibly with duplicates.

    The input fingerprints must be distinct. When two segment values differ, only the larger probes
    for the smaller.
    """
    fingerprint = col("fingerprint")
    tables = [
        (_bitmask(bits), _hamming_ball_masks(bits, radius))
        for bits, radius in config.tables()
    ]
    index = fingerprints.select(
        fingerprint.alias("other"),
        explode(_long_array_literal(mask for mask, _ in tables)).alias("segment"),
    ).withColumn("key", expr("other & segment"))
    hamming_balls = array(
        *(
            struct(lit(mask).cast("long"), _long_array_literal(flips))
            for mask, flips in tables
        )
    )
    probes = (
        fingerprints.select(
            fingerprint, inline(hamming_balls).alias("segment", "flips")
        )
        .select(fingerprint, "segment", explode("flips").alias("flip"))
        .withColumn("key", expr("(fingerprint & segment) ^ flip"))
        .filter("key <= (fingerprint & segment)")
    )
    bucket_keys = ["segment", "key"]
    bucket_sizes = index.groupBy(*bucket_keys).count()
    hot_buckets = materialize(
        bucket_sizes.filter(col("count") > config.crowd).select(*bucket_keys), "crowded"
    )
    if hot_buckets.isEmpty():
        return _fetch_and_verify(probes, index, config)
    scanned_pairs = _fetch_and_verify(
        probes, index.join(hot_buckets, bucket_keys, "left_anti"), config
    )
    return scanned_pairs.union(
        _lookup_full_fingerprints(
            probes.join(hot_buckets, bucket_keys, "semi"), fingerprints, config
        )
    )


def cluster_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, its connected component's lowest id.

    Produces one row per input row, so duplicates are preserved and empty input gives empty output.
    Texts that are null or have no words share fingerprint 0 and therefore a cluster. A cluster's
    ``component_id`` is null only if all its ids are null. Fingerprints are deduplicated before the
    search, so exact duplicates do not add to its cost.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, config.shingle_words), "fingerprints"
    )
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots = find_component_roots(hamming_links(distinct_fingerprints, config)).toDF(
        "fingerprint", "root"
    )
    doc_roots = fingerprints.join(roots, "fingerprint", "left")
    doc_roots = materialize(
        doc_roots.withColumn("root", coalesce("root", "fingerprint")), "rooted"
    )
    component_ids = materialize(
        doc_roots.groupBy("root").agg(F.min("doc_id").alias("component_id")), "names"
    )
    return doc_roots.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    Ties on id are broken by ascending text. Rows with a null id are dropped.
    """
    clusters = cluster_near_duplicates(docs, config)
    canonical_ids = clusters.filter("doc_id = component_id").select("doc_id")
    dedup_window = Window.partitionBy("doc_id").orderBy("row.text")
    return (
        docs.select("doc_id", row_as_struct(docs))
        .withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .join(canonical_ids, "doc_id", "semi")
        .select("row.*")
    )


def _fetch_and_verify(
    probes: DataFrame, index: DataFrame, config: SimHashConfig
) -> DataFrame:
    return (
        probes.join(index, ["segment", "key"])
        .filter("flip != 0 OR other < fingerprint")
        .filter(expr("bit_count(fingerprint ^ other)") <= config.max_distance)
        .select("fingerprint", "other")
    )


def _lookup_full_fingerprints(
    probes: DataFrame, fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Find matches by flipping bits outside each probe's segment, up to its remaining distance."""
    ball_masks = _long_array_literal(
        _hamming_ball_masks(range(FINGERPRINT_BITS), config.max_distance)
    )
    remaining_distance = config.max_distance - bit_count("flip")
    candidate_masks = F.filter(
        ball_masks,
        lambda mask: (mask.bitwiseAND(col("segment")) == 0)
        & (bit_count(mask) <= remaining_distance),
    )
    return (
        probes.select("fingerprint", "flip", explode(candidate_masks).alias("rest"))
        .withColumn("other", expr("fingerprint ^ flip ^ rest"))
        .filter("flip != 0 OR other < fingerprint")
        .join(fingerprints.select(col("fingerprint").alias("other")), "other", "semi")
        .select("fingerprint", "other")
    )


def _bitmask(bits: Iterable[int]) -> int:
    """Return a signed long with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_masks(bits: range, radius: int) -> list[int]:
    return [
        _bitmask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]


def _long_array_literal(values: Iterable[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text, one chunk at a time."""
    carryover: list[bytes] = []
    is_short = True
    for chunk in iter_text_chunks(text):
        words = carryover + chunk.lower().split()
        if len(words) >= shingle_words:
            is_short = False
            yield map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        carryover = words[max(len(words) - shingle_words + 1, 0) :]
    if is_short and carryover:
        yield [b" ".join(carryover)]
