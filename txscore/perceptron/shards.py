"""Partition training rows into shards, each of which is trained by a single task.

Several models can be trained in the same pass; the ``models`` columns identify each row's model.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from txscore.errors import InputError
from txscore.operators.columns import filter_labelled, require_columns
from txscore.operators.enrich import lookup_join
from txscore.perceptron.inputs import InputLayout
from txscore.perceptron.kernel import (
    BLOCK_COLUMNS,
    CHANGE_COLUMNS,
    ShardTrainer,
    pack,
    unpack,
)
from txscore.runtime import cached, create_local_df, materialize, small_arrow_batches
from txscore.schema import LABEL

# Maximum rows of one shard that a task holds in memory. Larger shards are streamed.
MAX_TASK_ROWS = 2_000_000

# The largest shards are assigned to partitions by size to reduce task skew.
_PLACED_SHARDS_PER_CORE = 16

# Hash shards are split into runs of this many rows, which are trained independently and averaged,
# so this value affects the weights. The bias moves one step per mistake, so a new model needs long
# runs to detect any fraud. Short runs are faster, and suffice if training continues on more data.
RUN_ROWS = 1024

# Target number of runs per hash shard. Small inputs still get a few shards, for parallelism.
_RUNS_PER_SHARD = 384
_FEW_SHARDS, _MIN_SHARD_ROWS = 8, 4096

# Up to this many rows per task and directory are written as one row group, which scans never split.
_MAX_UNSPLIT_ROWS = 2_000_000

# Up to this many weight changes (shards times slots) are summed on the driver to avoid a shuffle.
_MAX_COLLECTED_CHANGES = 10_000

Steps = Sequence[Fraction]


@dataclass(frozen=True)
class Shards:
    """Encoded rows, partitioned so that each shard is in one partition, sorted in training order.

    Attributes:
        long_shards: the shards with more than `MAX_TASK_ROWS` rows, which are re-read every epoch.
        max_shards: an upper bound on the number of shards, if known.
        blocks: the rows as cached compressed blocks, set by `kept_for` for single-epoch rounds.
    """

    rows: DataFrame
    layout: InputLayout
    models: tuple[str, ...]
    run_rows: int | None = None
    long_shards: tuple[int, ...] = ()
    max_shards: int | None = None
    blocks: DataFrame | None = None

    def cached(self) -> AbstractContextManager[DataFrame]:
        """Cache the partitioned rows on the executors for multi-round training."""
        return cached(self.rows)

    @contextmanager
    def kept_for(self, epochs_per_round: int) -> Iterator[Shards]:
        """Yield these shards, cached on the executors in the format best suited to the round length.

        Transferring cached rows to Python costs several times as much as an epoch, so for
        single-epoch rounds they are transferred only once and cached as compressed blocks.
        """
        if epochs_per_round > 1:
            with self.cached():
                yield self
        else:
            blocks_df = self.rows.mapInArrow(pack, BLOCK_COLUMNS)
            with small_arrow_batches(blocks_df.sparkSession), cached(blocks_df):
                yield replace(self, blocks=blocks_df)

    def train(
        self,
        epochs: int,
        initial_weights: Steps,
        weights_by_model: Mapping[tuple, Steps] | None = None,
    ) -> DataFrame:
        """Train each shard independently from its ``weights_by_model`` entry or ``initial_weights``.

        The result holds the summed weight changes per model, ``slot`` and ``shift`` in ``piece``,
        to be scaled by ``2**shift``, and the number of runs summed in ``n_runs``. If there are known
        to be few shards, aggregation is left to the caller.
        """
        input_columns = self.layout.number_columns, self.layout.slot_columns
        trainer = ShardTrainer(
            self.models,
            *input_columns,
            epochs,
            initial_weights,
            weights_by_model or {},
            self.run_rows,
        )
        if self.long_shards and epochs:
            trainer = replace(
                trainer, streamed=self._changes_before_last_epoch(trainer)
            )
        changes_df = _run_trainer(self.rows, trainer, self.blocks)
        can_collect = (
            self.max_shards
            and self.max_shards * self.layout.width <= _MAX_COLLECTED_CHANGES
        )
        return changes_df if can_collect else _sum_changes(changes_df, self.models)

    def mean_changes(
        self,
        epochs: int,
        initial_weights: Steps,
        weights_by_model: Mapping[tuple, Steps] | None = None,
    ) -> dict[tuple, list[Fraction]]:
        """Run `train` and collect each model's exact mean change per slot. Use only with few models."""
        return _mean_changes(
            self.train(epochs, initial_weights, weights_by_model), self.layout.width
        )

    def _changes_before_last_epoch(
        self, trainer: ShardTrainer
    ) -> dict[int, Sequence[int]]:
        """Train the long shards for all but the last epoch, streaming them in one job per epoch."""
        changes = dict.fromkeys(self.long_shards, [0] * self.layout.width)
        per_shard_trainer = replace(trainer, reported_by=["_shard"])
        long_shards_df = self.rows.filter(col("_shard").isin(*self.long_shards))
        with nullcontext() if self.rows.is_cached else cached(long_shards_df):
            for _ in range(trainer.epochs - 1):
                changes_df = _run_trainer(
                    long_shards_df, replace(per_shard_trainer, streamed=changes)
                )
                mean_changes = _mean_changes(changes_df, self.layout.width)
                changes = {
                    shard_id: list(map(int, deltas))
                    for (shard_id,), deltas in mean_changes.items()
                }
        return changes


def shard_by_column(
    df: DataFrame,
    layout: InputLayout,
    shard_by: str,
    order_by: str,
    models: Sequence[str] = (),
    label: str = LABEL,
) -> Shards:
    """Create one shard of labelled rows per model and ``shard_by`` value, sorted by ``order_by``.

    ``df`` may already have been encoded with ``layout.encode``.
    """
    require_columns(df, [shard_by, order_by, label, *models])
    shard_id = xxhash64(*dict.fromkeys([*models, shard_by]))
    encoded_df = _encode_shard_rows(df, layout, models, label, shard_id, col(order_by))

    sizes_df = encoded_df.groupBy("_shard", *models).count()
    top_n = _PLACED_SHARDS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    largest_shards = sizes_df.orderBy(desc("count"), "_shard").take(top_n)
    n_rows = (
        sum(row["count"] for row in largest_shards)
        if len(largest_shards) < top_n
        else encoded_df.count()
    )
    long_shards = [row for row in largest_shards if row["count"] > MAX_TASK_ROWS]
    if len(long_shards) == top_n:
        long_shards = sizes_df.filter(col("count") > MAX_TASK_ROWS).collect()

    shard_sizes = {shard_id: size for shard_id, *_, size in largest_shards}
    partitioned_df = _balance_partitions(
        encoded_df, shard_sizes, _partition_count(df, n_rows)
    )
    return Shards(
        partitioned_df,
        layout,
        tuple(models),
        long_shards=tuple(row[0] for row in long_shards),
    )


def shard_by_hash(
    df: DataFrame,
    layout: InputLayout,
    key: str,
    n_rows: int,
    *,
    models: Sequence[str] = (),
    model_rows: Column | None = None,
    run_rows: int = RUN_ROWS,
    label: str = LABEL,
) -> Shards:
    """Hash-partition each model's labelled rows by ``key`` into shards of roughly equal size.

    Shard assignment depends only on the data, so results are reproducible on any cluster; the
    cluster only determines the number of partitions.

    Args:
        n_rows: the approximate total row count.
        model_rows: the approximate row count of each row's model, if there are several models.
    """
    row_count = lit(n_rows) if model_rows is None else model_rows
    encoded_df = _assign_hash_shards(
        df, layout, key, row_count, models, run_rows, label
    )
    n_partitions = _partition_count(df, n_rows)
    partition_id = pmod(F.hash(lit(0), *models) + col("_place"), n_partitions)
    return Shards(
        _repartition_and_sort(encoded_df, partition_id, n_partitions),
        layout,
        tuple(models),
        run_rows,
    )


class GroupShardStore:
    """Each group's `shard_by_hash` shards, partitioned on disk so training reads only that group.

    Each shard is stored in one file, so all but the largest groups train without a shuffle.

    Args:
        group_rows: the row count of each row's group.
        n_rows: the approximate total row count.
    """

    def __init__(
        self,
        df: DataFrame,
        layout: InputLayout,
        key: str,
        group_column: str,
        group_rows: Column,
        run_rows: int = RUN_ROWS,
        n_rows: int = 0,
    ):
        self._layout = layout
        self._group = group_column
        self._run_rows = run_rows
        encoded_df = _assign_hash_shards(
            df, layout, key, group_rows, [group_column], run_rows, LABEL
        )
        n_partitions = _partition_count(df, n_rows)
        partition_id = pmod(F.hash(group_column) + col("_place"), n_partitions).cast(
            "int"
        )
        with_folder_df = encoded_df.withColumn("_folder", xxhash64(group_column))
        # Each column takes at most 8 bytes per row; doubling that allows for Parquet overhead.
        row_group_bytes = 16 * len(encoded_df.columns) * _MAX_UNSPLIT_ROWS
        self._stored = materialize(
            with_folder_df.repartitionById(n_partitions, partition_id),
            "groups",
            ["_folder"],
            {"parquet.block.size": row_group_bytes, "maxRecordsPerFile": 0},
        )

    def shards(self, group_name: str, n_rows: int) -> Shards:
        """Return one group's shards, with the number of tasks based on its ``n_rows``."""
        group_df = self._stored.filter(
            (col("_folder") == xxhash64(lit(group_name)))
            & (col(self._group) == group_name)
        ).drop("_folder")
        max_shards = n_rows // _MIN_SHARD_ROWS + 1
        if n_rows <= _MAX_UNSPLIT_ROWS:
            sorted_df = _sort_within_shards(group_df)
        else:
            n_tasks = min(max_shards, _partition_count(group_df, n_rows))
            sorted_df = _repartition_and_sort(
                group_df, pmod("_place", n_tasks), n_tasks
            )
        return Shards(
            sorted_df, self._layout, (), self._run_rows, max_shards=max_shards
        )


def _assign_hash_shards(
    df: DataFrame,
    layout: InputLayout,
    key: str,
    row_count: Column,
    models: Sequence[str],
    run_rows: int,
    label: str,
) -> DataFrame:
    if run_rows < 1:
        raise InputError(f"a run needs at least one row, not {run_rows}")
    require_columns(df, [key, label, *models])
    max_shards = floor(row_count / _MIN_SHARD_ROWS) + 1
    target_shards = (
        ceil(row_count / (_FEW_SHARDS * _RUNS_PER_SHARD * run_rows)) * _FEW_SHARDS
    )
    key_hash = xxhash64(key)
    shard_index = pmod(key_hash, greatest(least(target_shards, max_shards), lit(1)))
    return _encode_shard_rows(
        df, layout, models, label, xxhash64(*models, shard_index), key_hash, shard_index
    )


def _run_trainer(
    df: DataFrame, trainer: ShardTrainer, blocks_df: DataFrame | None = None
) -> DataFrame:
    key_fields = [df.schema[name] for name in trainer.keys]
    schema = StructType([*key_fields, *StructType.fromDDL(CHANGE_COLUMNS)])
    if blocks_df is None:
        return df.mapInArrow(trainer, schema)
    return blocks_df.mapInArrow(partial(unpack, then=trainer), schema)


def _partition_count(df: DataFrame, n_rows: int) -> int:
    """Return a multiple of the core count giving at most about `MAX_TASK_ROWS` rows per partition."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(n_rows / (n_cores * MAX_TASK_ROWS)), 1)


def _encode_shard_rows(
    df: DataFrame,
    layout: InputLayout,
    models: Sequence[str],
    label: str,
    shard_id: Column,
    sort_key: Column,
    shard_index: Column | None = None,
) -> DataFrame:
    is_encoded = set(layout.encoded_columns) <= set(df.columns)
    return filter_labelled(df if is_encoded else layout.encode(df), label).select(
        *models,
        *layout.encoded_columns,
        col(label).cast("int").alias("_label"),
        shard_id.alias("_shard"),
        sort_key.alias("_order"),
        *([] if shard_index is None else [shard_index.alias("_place")]),
    )


def _balance_partitions(
    encoded_df: DataFrame, shard_sizes: Mapping[int, int], n_partitions: int
) -> DataFrame:
    """Assign shards of known size, largest first, to the least-loaded partition; hash the rest."""
    load_heap = [(0, partition_id) for partition_id in range(n_partitions)]
    assignments = []
    for shard_id, size in shard_sizes.items():
        load, partition_id = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, partition_id))
        assignments.append((shard_id, partition_id))
    assignments_df = create_local_df(
        encoded_df.sparkSession, assignments, "_shard bigint, _place bigint"
    )
    partition_id = coalesce("_place", pmod("_shard", n_partitions))
    return _repartition_and_sort(
        lookup_join(encoded_df, assignments_df, "_shard"), partition_id, n_partitions
    )


def _repartition_and_sort(
    encoded_df: DataFrame, partition_id: Column, n_partitions: int
) -> DataFrame:
    if n_partitions == 1:
        partitioned_df = encoded_df.coalesce(1)
    else:
        partitioned_df = encoded_df.repartitionById(
            n_partitions, partition_id.cast("int")
        )
    return _sort_within_shards(partitioned_df)


def _sort_within_shards(partitioned_df: DataFrame) -> DataFrame:
    return partitioned_df.sortWithinPartitions("_shard", "_order").drop(
        "_order", "_place"
    )


def _sum_changes(changes_df: DataFrame, models: Sequence[str]) -> DataFrame:
    return changes_df.groupBy(*models, "slot", "shift").agg(
        expr("sum(CAST(piece AS decimal(28, 0))) AS piece"),
        expr("sum(n_runs) AS n_runs"),
    )


def _mean_changes(changes_df: DataFrame, width: int) -> dict[tuple, list[Fraction]]:
    totals: dict[tuple, list[int]] = defaultdict(lambda: [0] * width)
    run_counts: dict[tuple, int] = defaultdict(int)
    for *model, slot, shift, piece, n_runs in changes_df.collect():
        totals[*model,][slot] += int(piece) << shift
        if slot == shift == 0:
            run_counts[*model,] += n_runs
    return {
        model: [Fraction(total, run_counts[model]) for total in slot_totals]
        for model, slot_totals in totals.items()
    }
