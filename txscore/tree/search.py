"""Spark jobs for split finding, each batched over any number of nodes and trees.

The first pass counts rows per node, feature, bin and class. The second sorts the distinct values
of the few candidate bins that might contain the best threshold. Both shuffle only aggregated
counts, and no task ever receives more than the distinct values of one bin.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, spark_partition_id, xxhash64

from txscore.functions.literals import lookup_by_index, quoted
from txscore.operators.columns import filter_labelled
from txscore.operators.summaries import select_feature_values, stack_features
from txscore.runtime import cached, partition_count_args, small_arrow_batches
from txscore.tree import blocks
from txscore.tree.binning import SAMPLE_ROWS_PER_BIN, BinGrid
from txscore.tree.blocks import Region
from txscore.tree.gini import STRENGTH_TOLERANCE, STRENGTH_SQL, ClassCounts
from txscore.tree.histogram import Histogram, Split
from txscore.tree.model import Rule

# Minimum rows per task when repartitioning a table across more tasks.
_MIN_TASK_ROWS = 50_000

# Target rows per task on large tables. Kept high because each task emits a partial histogram.
_HISTOGRAM_TASK_ROWS = 30_000_000

# Target rows per task when partitioning candidate bins for the exact threshold search.
_SEARCH_TASK_ROWS = 4_000_000

# Partial counts totalling at most this many cells are summed on the driver to avoid a shuffle.
_MAX_COLLECTED_CELLS = 4_000_000

# The bin count grows with the data, within this cell budget for all trees' root histograms.
# The budget is exceeded if needed to keep each bin small enough for one task to sort.
_MAX_ROOT_CELLS = 200_000
_MAX_BIN_ROWS = 2**24
_MAX_BINS = 2**15


class SplitRequest(NamedTuple):
    """A request for a node's best split, with ``floor`` as the minimum split strength."""

    region: Region
    histogram: Histogram
    floor: float


class _CandidateBin(NamedTuple):
    inquiry_no: int
    feature_no: int
    bin_no: int


class _CandidateCut(NamedTuple):
    """A value in a candidate bin, with the node's next value and cumulative finite row counts."""

    open_bin: _CandidateBin
    value: float
    following: float
    up_to: ClassCounts


@contextmanager
def split_search(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    n_parts: int,
    edges_by_part: bool,
) -> Iterator[SplitSearch]:
    """Bin the labelled ``rows`` and cache them on the executors until the context exits.

    The input should be materialized, as it is scanned for counting, edge sampling and binning.

    Args:
        n_parts: number of parts. The input must have a ``part`` column in ``[0, n_parts)``.
        edges_by_part: whether to track which part each bin edge was sampled from.
    """
    rows = filter_labelled(rows, label)
    values_df = select_feature_values(rows, features, ["part", label])
    partition_sizes = [
        size for _, size in values_df.groupBy(spark_partition_id()).count().collect()
    ]
    n_rows = sum(partition_sizes)
    n_bins = _bin_count(n_rows, len(features), n_parts)
    # Sample by content hash so the bin edges do not depend on partitioning. Sample before
    # cleaning, because a filter's planning time doubles with each computed column it references.
    hash_bucket = pmod(xxhash64(*map(quoted, features)), lit(max(n_rows, 1)))
    sampled_df = rows.filter(hash_bucket < n_bins * SAMPLE_ROWS_PER_BIN)
    stacked_df = stack_features(
        select_feature_values(sampled_df, features, ["part"]), features
    )
    grid = BinGrid.fit(
        stacked_df.dropna(), len(features), n_bins, n_parts if edges_by_part else 1
    )

    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    pack = partial(blocks.pack, edges=grid.edges)
    binned_df = _repartition_if_skewed(values_df, partition_sizes, n_cores).mapInArrow(
        pack, blocks.BLOCK_COLUMNS
    )
    with small_arrow_batches(rows.sparkSession), cached(binned_df):
        # Materialize the cache now, or the first aggregation would need two Python workers per task.
        binned_df.count()
        n_tasks = max(2 * n_cores, n_rows // _HISTOGRAM_TASK_ROWS)
        yield SplitSearch(binned_df, n_tasks, tuple(features), grid, n_parts)


class SplitSearch:
    """Computes histograms and best splits from binned training rows. See `split_search`.

    Attributes:
        by_part: row counts by part, class, feature and bin.
    """

    def __init__(
        self,
        binned_df: DataFrame,
        n_tasks: int,
        features: tuple[str, ...],
        grid: BinGrid,
        n_parts: int,
    ):
        self.features, self.grid = features, grid
        self._blocks = binned_df.coalesce(n_tasks)
        self._n_tasks = n_tasks
        self._shape = (2, len(features), grid.n_bins + 1)
        self.by_part = self.count_bins([Region((part,)) for part in range(n_parts)])

    def region(self, parts: Iterable[int], path: Iterable[tuple[Rule, bool]]) -> Region:
        """Return the region of ``parts`` selected by a decision path of ``(rule, is_left)`` pairs."""
        steps = (
            (
                self.features.index(rule.feature),
                rule.threshold,
                rule.missing_left,
                is_left,
            )
            for rule, is_left in path
        )
        return Region(tuple(parts), tuple(steps))

    def count_bins(self, regions: Sequence[Region]) -> np.ndarray:
        """Count rows by region, class, feature and bin."""
        tally = partial(
            blocks.tally_bins, regions=regions, n_cells=math.prod(self._shape)
        )
        return self._add_up(tally, (len(regions), *self._shape))

    def count_classes(self, regions: Sequence[Region]) -> list[ClassCounts]:
        """Count rows by class for each region."""
        counts = self._add_up(
            partial(blocks.tally_classes, regions=regions), (len(regions), 2)
        )
        return [ClassCounts(*pair) for pair in counts.tolist()]

    def best_splits(self, requests: Sequence[SplitRequest]) -> list[Split | None]:
        """Return each request's best split over all thresholds, or None if weaker than ``floor``."""
        open_bins = [
            _CandidateBin(request_idx, *feature_and_bin)
            for request_idx, (_, histogram, min_strength) in enumerate(requests)
            for feature_and_bin in histogram.bins_reaching(min_strength).tolist()
        ]
        splits: list[Split | None] = [None] * len(requests)
        cuts = self._leading_cuts(requests, open_bins) if open_bins else []
        for request_idx, node_cuts in groupby(
            cuts, key=lambda cut: cut.open_bin.inquiry_no
        ):
            splits[request_idx] = self._best_of(list(node_cuts), requests[request_idx])
        return splits

    def _add_up(self, tally: Callable, shape: tuple[int, ...]) -> np.ndarray:
        """Sum all tasks' partial counts into an array of ``shape``, regardless of the input size."""
        counts = np.zeros(math.prod(shape), np.int64)
        if self._n_tasks * counts.size > _MAX_COLLECTED_CELLS:
            partial_counts_df = self._blocks.mapInArrow(
                tally, "index bigint, count bigint"
            )
            totals_df = partial_counts_df.groupBy("index").agg(
                F.sum("count").alias("count")
            )
            compressed_df = totals_df.mapInArrow(blocks.deflate, "deflated binary")
        else:
            compressed_df = self._blocks.mapInArrow(
                partial(blocks.deflate, tally=tally), "deflated binary"
            )
        for (payload,) in compressed_df.collect():
            np.add.at(counts, *blocks.inflate(payload))
        return counts.reshape(shape)

    def _leading_cuts(
        self, requests: Sequence[SplitRequest], open_bins: list[_CandidateBin]
    ) -> list[_CandidateCut]:
        """Return each request's strongest cuts, ordered by bin and value.

        Each bin is first filtered to its own strongest cuts and its first value. A strong cut at
        the end of a bin makes the next bin a candidate too, so that bin's first value is available
        as the cut's ``following`` value.
        """
        contexts = [
            _bin_scoring_context(candidate, requests[candidate.inquiry_no])
            for candidate in open_bins
        ]
        context_columns = [
            f"facts[{i}] AS {name}" for i, name in enumerate(contexts[0])
        ]
        cumulative_window = (
            "OVER (PARTITION BY open_bin ORDER BY value ROWS UNBOUNDED PRECEDING)"
        )
        node_window = "PARTITION BY inquiry_no"
        next_bin_window = (
            f"{node_window} ORDER BY open_bin RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING"
        )
        top_cuts = (
            self._value_counts(requests, open_bins)
            .selectExpr(
                "open_bin",
                "value",
                f"sum(n0) {cumulative_window} AS so_far0",
                f"sum(n1) {cumulative_window} AS so_far1",
                f"count(*) {cumulative_window} = 1 AS is_first",
                "lead(value) OVER (PARTITION BY open_bin ORDER BY value) AS following",
            )
            .withColumn(
                "facts",
                lookup_by_index(
                    ([*ctx.values()] for ctx in contexts), "array<double>", "open_bin"
                ),
            )
            .selectExpr("*", *context_columns, "explode(array(0, 1)) AS missing_left")
            .selectExpr(
                "open_bin",
                "value",
                "following",
                "floor",
                "int(inquiry_no) AS inquiry_no",
                "is_first AND missing_left = 0 AS is_first",
                "before0 + so_far0 AS up_to0",
                "before1 + so_far1 AS up_to1",
                "up_to0 + missing_left * missing0 AS left0",
                "up_to1 + missing_left * missing1 AS left1",
                f"IF(up_to0 + up_to1 < n_finite, {STRENGTH_SQL}, NULL) AS strength",
            )
            .selectExpr(
                "*",
                "greatest(max(strength) OVER (PARTITION BY open_bin), floor) AS best",
            )
            .filter(f"is_first OR strength > greatest(best - {STRENGTH_TOLERANCE}D, 0)")
            .selectExpr(
                "open_bin",
                "value",
                f"coalesce(following, min(value) OVER ({next_bin_window})) AS following",
                "bigint(up_to0) AS up_to0",
                "bigint(up_to1) AS up_to1",
                f"strength >= max(best) OVER ({node_window}) - {STRENGTH_TOLERANCE}D AS leads",
            )
            .filter("leads")
            .drop("leads")
            .toArrow()
            .sort_by([("open_bin", "ascending"), ("value", "ascending")])
        )
        return [
            _CandidateCut(
                open_bins[candidate_idx], value, next_value, ClassCounts(n0, n1)
            )
            for candidate_idx, value, next_value, n0, n1 in zip(
                *top_cuts.to_pydict().values()
            )
        ]

    def _value_counts(
        self, requests: Sequence[SplitRequest], open_bins: list[_CandidateBin]
    ) -> DataFrame:
        """Return class counts ``n0`` and ``n1`` per ``open_bin`` and ``value``, partitioned by bin."""
        candidate_lookup: list[dict[int, dict[int, int]]] = [{} for _ in requests]
        n_rows = 0
        for candidate_idx, (request_idx, feature_idx, bin_idx) in enumerate(open_bins):
            candidate_lookup[request_idx].setdefault(feature_idx, {})[
                bin_idx
            ] = candidate_idx
            n_rows += (
                requests[request_idx]
                .histogram.cells[:, feature_idx, bin_idx]
                .sum()
                .item()
            )
        tally = partial(
            blocks.tally_values,
            regions=[request.region for request in requests],
            open_bins=candidate_lookup,
            shape=self._shape,
        )
        return (
            self._blocks.mapInArrow(
                tally, "open_bin int, value double, n0 bigint, n1 bigint"
            )
            .repartition(
                *partition_count_args(self._blocks, n_rows // _SEARCH_TASK_ROWS),
                "open_bin",
            )
            .groupBy("open_bin", "value")
            .agg(expr("sum(n0) AS n0"), expr("sum(n1) AS n1"))
        )

    def _best_of(
        self, cuts: list[_CandidateCut], request: SplitRequest
    ) -> Split | None:
        """Return the split with the highest exact gain among a node's cuts.

        Cuts must be ordered by feature and value. Ties are broken by the earlier feature, then
        the lower threshold, then sending missing values right.
        """
        candidate_splits = []
        for cut in cuts:
            feature_idx = cut.open_bin.feature_no
            threshold = _midpoint_threshold(cut.value, cut.following)
            for missing_left in (False, True):
                rule = Rule(self.features[feature_idx], threshold, missing_left)
                candidate_splits.append(
                    request.histogram.split(feature_idx, rule, cut.up_to)
                )
        return max(candidate_splits, key=lambda split: split.gain, default=None)


def _repartition_if_skewed(
    df: DataFrame, partition_sizes: Sequence[int], n_cores: int
) -> DataFrame:
    """Repartition evenly across the cores if any partition exceeds twice the target size."""
    n_tasks = min(
        max(n_cores, len(partition_sizes)), sum(partition_sizes) // _MIN_TASK_ROWS
    )
    is_balanced = n_tasks * max(partition_sizes, default=0) <= 2 * sum(partition_sizes)
    return df if is_balanced else df.repartition(n_tasks)


def _bin_scoring_context(
    candidate: _CandidateBin, request: SplitRequest
) -> dict[str, float]:
    """Return the values needed to score a bin's cuts, in addition to the bin's own rows."""
    histogram = request.histogram
    missing_counts = histogram.missing(candidate.feature_no)
    class_counts = {
        "before": histogram.before(candidate.feature_no, candidate.bin_no),
        "missing": missing_counts,
        "parent": histogram.counts,
        "total": [max(total, 1) for total in histogram.totals],
    }
    context = {
        f"{name}{label}": pair[label]
        for name, pair in class_counts.items()
        for label in (0, 1)
    }
    context["n_finite"] = sum(histogram.counts) - sum(missing_counts)
    return {**context, "floor": request.floor, "inquiry_no": candidate.inquiry_no}


def _midpoint_threshold(low: float, high: float) -> float:
    """Return the midpoint, or ``low`` if the midpoint would round up to ``high``."""
    midpoint = low / 2 + high / 2
    return midpoint if low <= midpoint < high else low


def _bin_count(n_rows: int, n_features: int, n_parts: int) -> int:
    """Choose the number of bins per feature.

    Sampling noise in the gain shrinks with the square root of the row count, so the fraction of
    rows in each bin must shrink at the same rate.
    """
    target_bins = min(max(math.isqrt(n_rows) // 4, 256), 4096)
    bin_budget = max(_MAX_ROOT_CELLS // (n_features * n_parts), 32)
    return min(max(min(target_bins, bin_budget), n_rows // _MAX_BIN_ROWS), _MAX_BINS)
