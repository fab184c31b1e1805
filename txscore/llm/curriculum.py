"""Mix sources into a single training order, with weights that change over the run.

Each source's weight schedule is integrated to get its share of the run and its cumulative token
budget. Its documents are ordered by a seeded hash, and each is placed where that budget reaches
its token offset. Only DataFrame operations are used, and no step needs a whole source in one task.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from txscore.errors import InputError
from txscore.llm.expressions import let, prefix_scan, row_as_struct
from txscore.operators.ranking import range_partition_and_sort, with_running_totals
from txscore.runtime import materialize


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for source mixing.

    Attributes:
        share: the token budget, as a multiple of the total tokens in the corpus.
        max_epochs: the maximum number of times a document is sampled.
        seed: the random seed for ordering documents within a source.
    """

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise InputError(f"unusable mixing settings: {self}")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: list[list[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with null last."""
    sources = docs.select("source").distinct()
    ranked = with_running_totals(sources, {"rank": lit(1)}, [asc_nulls_last("source")])
    schedule_index = ((col("rank") - 1) % len(schedules)).cast("int")
    return ranked.select(
        "source", array(*map(lit, schedules))[schedule_index].alias("weights")
    )


def assign_positions(
    docs: DataFrame, size: Column, schedules: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times each document is sampled and its positions in the training run.

    A source's token target is proportional to the integral of its schedule, capped at
    ``config.max_epochs`` times its size; the excess is redistributed to the other sources by
    weight. Documents are sampled whole, epoch by epoch, so a source deviates from its target by at
    most half a document.

    A null source is treated as a separate source. Documents with a null or non-positive size and
    sources with no positive weight are never sampled. Duplicate rows count as separate documents,
    empty input returns no rows, and the result does not depend on partitioning.

    Args:
        docs: a DataFrame with ``doc_id``, ``source`` and any other columns.
        size: the token count of a document, as an expression over ``docs``.
        schedules: one row per ``source``, with its ``weights`` at evenly spaced points from the
            start of the run to its end. Weights are linearly interpolated, and a single weight
            gives a constant schedule.

    Returns:
        For every input ``row`` (a struct), its ``size``, its source's ``source_size`` and
        ``target``, and ``positions``: a position in the run (0 to 1) for each time it is sampled.
    """
    # Bucket each source by the hash's leading bits so that running totals are computed per bucket.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_hash = xxhash64(col("doc_id").cast("long"), lit(config.seed))
    bucketed_docs = docs.select(
        row_as_struct(docs),
        _source_key(),
        greatest(size, lit(0)).cast("long").alias("size"),
        sort_hash.alias("draw"),
        shiftright(sort_hash, 64 - (8 * num_partitions).bit_length()).alias("stretch"),
    )
    buckets = materialize(
        bucketed_docs.groupBy("origin", "stretch").agg(F.sum("size").alias("tokens")),
        "stretches",
    )
    sources = buckets.groupBy("origin").agg(F.sum("tokens").alias("source_size"))
    targets = _with_token_targets(
        sources.join(_integrate_schedules(schedules), "origin", "left"), config
    )
    bucket_offset = F.sum("tokens").over(
        Window.partitionBy("origin").orderBy("stretch")
    ) - col("tokens")
    buckets = materialize(
        buckets.withColumn("ahead", bucket_offset).join(targets, "origin"), "plan"
    )

    window = Window.partitionBy("origin", "stretch").orderBy("draw", "size")
    running_total = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = bucketed_docs.join(buckets, ["origin", "stretch"]).withColumn(
        "middle", col("ahead") + running_total - col("size") / 2
    )
    epoch_offsets = transform(
        sequence(lit(0), lit(config.max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("middle"),
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets, lambda offset: _schedule_inverse_cdf(offset / col("target"))
    )
    return with_offsets.select(
        "row", "size", "source_size", "target", positions.alias("positions")
    )


def to_training_order(assignments: DataFrame) -> DataFrame:
    """Explode `assign_positions` output into one input row per position, range-sorted by it."""
    samples = assignments.select("row", explode("positions").alias("position"))
    return range_partition_and_sort(samples, ["position", "row.doc_id"]).select("row.*")


def _source_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Compute each schedule's ``knots``, cumulative ``areas`` at each knot and mean ``weight``."""
    clamped_weights = transform(
        col("weights").cast("array<double>"),
        lambda weight: greatest(nanvl(weight, lit(0.0)), lit(0.0)),
    )
    knots = col("knots")
    segment_areas = transform(
        knots, lambda w, i: coalesce((w + get(knots, i - 1)) / 2, lit(0.0))
    )
    return (
        schedules.groupBy(_source_key())
        .agg(F.max(clamped_weights).alias("knots"))
        .withColumn(
            "knots", when(F.size(knots) == 1, concat(knots, knots)).otherwise(knots)
        )
        .withColumn("areas", prefix_scan(segment_areas, operator.add))
        .withColumn("weight", array_max("areas") / (F.size(knots) - 1))
    )


def _with_token_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the token budget by weight, up to each source's cap (water-filling).

    Sources saturate in order of their cap per unit of weight. Assuming that the first k are
    saturated gives a rate of tokens per unit of weight for the rest, and the true rate is the
    maximum over all k.
    """
    weight = coalesce("weight", lit(0.0))
    token_cap = when(weight > 0, config.max_epochs * col("source_size")).otherwise(0)
    with_totals = with_running_totals(
        sources,
        {"open_weight": weight, "open_room": token_cap, "corpus": col("source_size")},
        [try_divide(token_cap, weight).desc(), "origin"],
    )
    remaining_budget = config.share * col("corpus_total") - (
        col("open_room_total") - col("open_room")
    )
    rate = (
        with_totals.agg(F.max(try_divide(remaining_budget, "open_weight"))).first()[0]
        or 0.0
    )
    target = least(rate * weight, token_cap.cast("double"))
    return with_totals.select(
        "origin", "source_size", "knots", "areas", target.alias("target")
    )


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the position (0 to 1) where the row's schedule reaches ``fraction`` of its area."""
    knots, areas = col("knots"), col("areas")

    def solve_in_segment(area: Column, segment: Column) -> Column:
        start_weight = knots[segment]
        remaining_area = area - areas[segment]
        weight_at_position = sqrt(
            greatest(
                start_weight**2
                + 2 * (knots[segment + 1] - start_weight) * remaining_area,
                lit(0.0),
            )
        )
        offset = coalesce(
            try_divide(2 * remaining_area, start_weight + weight_at_position), lit(0.0)
        )
        return (segment + offset) / (F.size(knots) - 1)

    def find_position(area: Column) -> Column:
        next_knot = least(
            F.size(F.filter(areas, lambda a: a <= area)), F.size(areas) - 1
        )
        return let(next_knot - 1, lambda segment: solve_in_segment(area, segment))

    return let(fraction * array_max(areas), find_position)
