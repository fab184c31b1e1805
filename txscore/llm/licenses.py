"""License detection: MinHash LSH over sliding windows, verified by shingle containment.

A short notice is a tiny part of a document, so whole-document similarity would never detect it.
Instead, templates are grouped into length tiers and compared with slightly longer windows, using
enough LSH bands to make a false negative unlikely. The scan uses only DataFrame operations, and
only verified matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from txscore.errors import InputError
from txscore.llm.expressions import (
    with_pushdown_barrier,
    indices,
    let,
    extract_matches,
    null_to_empty,
)
from txscore.llm.license_templates import TEMPLATES, LicenseTemplate
from txscore.runtime import create_local_df

# The template index is broadcast, so its size is capped. All SPDX texts total a fifth of this.
MAX_TEMPLATE_CHARS = 20_000_000


@dataclass(frozen=True)
class ScanConfig:
    """Match thresholds and MinHash settings for a license scan.

    Attributes:
        shingle_words: words per shingle, after lowercasing and removing punctuation.
        containment: minimum fraction of a template's distinct shingles that a window must contain.
        miss_probability: maximum LSH false negative probability at the containment threshold.
        signature_hashes: hash budget per signature; bands get as many rows as fit, at least one.
    """

    shingle_words: int = 3
    containment: float = 0.8
    miss_probability: float = 1e-6
    signature_hashes: int = 128

    def __post_init__(self):
        thresholds_valid = 0 < self.containment <= 1 and 0 < self.miss_probability < 1
        if self.shingle_words < 1 or not thresholds_valid:
            raise InputError(f"unusable scan settings: {self}")

    def needed(self, num_distinct: int) -> int:
        """Return how many of a template's distinct shingles are required for a match."""
        return max(1, math.ceil(self.containment * num_distinct - 1e-9))


@dataclass(frozen=True)
class Banding:
    """Sliding window and LSH parameters for one length tier. Lengths are measured in shingles.

    Windows overlap so that any template-length span is fully contained in at least one window.

    Attributes:
        needed: minimum number of shingles that a match shares with its template.
        similarity: minimum Jaccard similarity between a matching window and its template.
    """

    window: int
    stride: int
    needed: int
    similarity: float
    rows: int
    bands: int

    @classmethod
    def covering(
        cls, template_shingles: Sequence[Sequence[int]], config: ScanConfig
    ) -> Banding:
        """Return the most selective banding that meets the miss probability for these templates."""
        max_length = max(map(len, template_shingles))
        min_distinct = min(len(set(t)) for t in template_shingles)
        window = max_length + max_length // 2
        similarity = min(
            config.needed(n) / (window + n - config.needed(n))
            for n in {len(set(t)) for t in template_shingles}
        )

        def required_bands(rows: int) -> int:
            if similarity == 1:
                return 1
            return math.ceil(
                math.log(config.miss_probability) / math.log1p(-(similarity**rows))
            )

        rows = max(
            r
            for r in range(1, 9)
            if r == 1 or r * required_bands(r) <= config.signature_hashes
        )
        stride = window - max_length + 1
        return cls(
            window,
            stride,
            config.needed(min_distinct),
            similarity,
            rows,
            required_bands(rows),
        )

    @property
    def miss_probability(self) -> float:
        """Probability that a match at the minimum similarity has no band collision."""
        return (1 - self.similarity**self.rows) ** self.bands


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Return one row per document and license detected anywhere in its text.

    Null, empty and unlicensed texts produce no rows, as does an empty input. Rows with the same id
    are treated as one document. Templates tied for the best match in a family are all reported.

    Returns:
        ``doc_id``, ``license``, the highest ``containment``, and the zero-based ``first_word`` of
        the earliest match with that containment.
    """
    template_index, bandings, tier_shingles = _build_template_index(
        docs, templates, config
    )
    template_bands = template_index.withColumn(
        "band", explode(_band_keys(col("wording"), bandings))
    )
    windows = _candidate_windows(docs, bandings, tier_shingles, config)
    candidates = windows.withColumn(
        "band", explode(_band_keys(col("window"), bandings))
    ).join(broadcast(template_bands), ["tier", "band"])
    shared_shingles = array_intersect("window", "wording")
    verified = candidates.filter(size(shared_shingles) >= col("needed")).select(
        "doc_id",
        "license",
        "family",
        struct(
            (size(shared_shingles) / size("wording")).alias("containment"),
            (1 - col("start") - array_position("window", shared_shingles[0])).alias(
                "earliness"
            ),
        ).alias("match"),
    )
    # Each document has at most one entry per template, so the template count bounds collect_list.
    best_matches = (
        verified.groupBy("doc_id", "family", "license")
        .agg(F.max("match").alias("match"))
        .groupBy("doc_id", "family")
        .agg(
            F.max("match.containment").alias("best"),
            collect_list(struct("license", "match")).alias("rivals"),
        )
        .select("doc_id", "best", inline("rivals"))
        .filter("match.containment = best")
    )
    return (
        best_matches.groupBy("doc_id", "license")
        .agg(F.max("match").alias("match"))
        .selectExpr(
            "doc_id", "license", "match.containment", "-match.earliness AS first_word"
        )
    )


def group_by_length_tier(template_shingles: Sequence[Sequence[int]]) -> list[list[int]]:
    """Group template indices into tiers whose longest member is at most 1.5 times the shortest."""
    tiers: list[list[int]] = []
    for idx in sorted(
        range(len(template_shingles)), key=lambda idx: len(template_shingles[idx])
    ):
        if not tiers or 2 * len(template_shingles[idx]) > 3 * len(
            template_shingles[tiers[-1][0]]
        ):
            tiers.append([])
        tiers[-1].append(idx)
    return tiers


def _hash_shingles(text: Column | str, shingle_words: int) -> Column:
    """Return the 64-bit hash of each shingle of ``shingle_words`` words, in text order."""
    return let(
        extract_matches(lower(null_to_empty(text)), r"[\p{L}\p{N}]+"),
        lambda words: transform(
            indices(size(words) - shingle_words + 1),
            lambda i: xxhash64(*(words[i + offset] for offset in range(shingle_words))),
        ),
    )


def _build_template_index(
    docs: DataFrame, templates: Sequence[LicenseTemplate], config: ScanConfig
) -> tuple[DataFrame, list[Banding], list[set[int]]]:
    """Return the template DataFrame, plus the banding and shingle set for each tier."""
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise InputError(
            f"templates must have from 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    spark = docs.sparkSession
    texts = create_local_df(
        spark, [[template.text] for template in templates], "text string"
    )
    template_shingles = [
        row[0]
        for row in texts.select(_hash_shingles("text", config.shingle_words)).collect()
    ]
    if not all(template_shingles):
        raise InputError(f"every template needs at least {config.shingle_words} words")
    tiers = group_by_length_tier(template_shingles)
    rows = []
    for tier, template_indices in enumerate(tiers):
        for idx in template_indices:
            template, distinct_shingles = templates[idx], sorted(
                set(template_shingles[idx])
            )
            family = template.family or template.text
            rows.append(
                (
                    template.license,
                    family,
                    tier,
                    distinct_shingles,
                    config.needed(len(distinct_shingles)),
                )
            )
    schema = "license string, family string, tier int, wording array<long>, needed int"
    tier_members = [
        [template_shingles[idx] for idx in template_indices]
        for template_indices in tiers
    ]
    bandings = [Banding.covering(tier, config) for tier in tier_members]
    return (
        create_local_df(spark, rows, schema),
        bandings,
        [set().union(*tier) for tier in tier_members],
    )


def _candidate_windows(
    docs: DataFrame,
    bandings: list[Banding],
    tier_shingles: list[set[int]],
    config: ScanConfig,
) -> DataFrame:
    """Return ``doc_id``, ``tier``, ``start`` and the shingles of each candidate ``window``.

    A window with too few of its tier's shingles would fail verification, so filtering it out
    before computing MinHash signatures does not change the result.
    """

    def filter_positions(positions_sql: str, shingles: set[int]) -> Column:
        in_list = ", ".join(f"{shingle}L" for shingle in sorted(shingles))
        return expr(f"filter({positions_sql}, at -> shingles[at] IN ({in_list}))")

    def build_tier_windows(tier: int) -> Column:
        starts = let(
            filter_positions("hits", tier_shingles[tier]),
            lambda hits: _window_starts(hits, bandings[tier]),
        )
        tier_fields = lit(tier).alias("tier"), lit(bandings[tier].window).alias(
            "length"
        )
        return transform(
            starts, lambda start: struct(*tier_fields, start.alias("start"))
        )

    shingle_hashes = _hash_shingles("text", config.shingle_words)
    hits = filter_positions(
        "transform(shingles, (shingle, at) -> at)", set().union(*tier_shingles)
    )
    window = F.slice("shingles", col("start") + 1, col("length"))
    return (
        docs.select("doc_id", with_pushdown_barrier(shingle_hashes).alias("shingles"))
        .select("*", with_pushdown_barrier(hits).alias("hits"))
        .filter(size("hits") > 0)
        .select(
            "doc_id",
            "shingles",
            inline(concat(*map(build_tier_windows, range(len(bandings))))),
        )
        .select(
            "doc_id", "tier", "start", with_pushdown_barrier(window).alias("window")
        )
    )


def _window_starts(hits: Column, banding: Banding) -> Column:
    """Return the starts of windows with at least ``banding.needed`` of the ascending ``hits``."""
    stride = banding.stride

    def starts_for_hit(first_hit: Column, i: Column) -> Column:
        min_start = get(hits, i + banding.needed - 1) - banding.window + 1
        aligned_start = (ceil(greatest(min_start, lit(0)) / stride) * stride).cast(
            "int"
        )
        return when(
            min_start.isNotNull() & (aligned_start <= first_hit),
            sequence(aligned_start, first_hit, lit(stride)),
        ).otherwise(array())

    return array_distinct(flatten(transform(hits, starts_for_hit)))


def _band_keys(shingles: Column, bandings: list[Banding]) -> Column:
    """Return one hash per MinHash band, using the banding for the row's ``tier``."""

    def hash_bands(banding: Banding) -> Column:
        def minhash(band: Column, row: int) -> Column:
            return array_min(transform(shingles, lambda s: xxhash64(band, lit(row), s)))

        return transform(
            sequence(lit(0), lit(banding.bands - 1)),
            lambda band: xxhash64(*(minhash(band, row) for row in range(banding.rows))),
        )

    cases = [
        (col("tier") == tier, hash_bands(banding))
        for tier, banding in enumerate(bandings)
    ]
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))
