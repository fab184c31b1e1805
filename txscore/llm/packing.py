"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each pass range-sorts the pending pieces together with the gaps (unused sequence capacity) by
descending size. In that order, each gap is pushed onto a stack and each piece pops the top one,
which is the smallest free gap that fits it. When pieces compete for a gap, the first in rank gets
it and the next takes the gap below. The stack is never materialized. Its height at each row is a
running sum, and a piece is adjacent to its gap among rows of equal height, so a window function
can match them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from txscore.errors import InputError
from txscore.llm.expressions import row_as_struct
from txscore.llm.tasks import split_batches, select_utf8_texts
from txscore.llm.token_ids import BATCH_BYTES, ID_TYPE, Encoder
from txscore.operators.ranking import range_partition_and_sort, with_position
from txscore.runtime import materialize

# Row types in the working table. Gaps sort before pieces of the same size.
_GAP, _WAITING, _PLACED = 0, 1, 2

_PIECES_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)


def tokenize_and_split(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    end_id: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    A null or empty text yields one single-token piece. Duplicate rows are separate documents.

    Returns:
        ``doc_id``, zero-based ``piece``, ``start`` (token offset in the document), ``length``,
        ``ids`` (little-endian unsigned 32-bit integers) and the document's ``keep`` columns.
    """
    if capacity < 1:
        raise InputError("a sequence must hold at least one token")
    bytes_per_token = ID_TYPE.itemsize
    base_schema = StructType.fromDDL(
        "doc_id long, piece int, start long, length long, ids binary"
    )
    schema = StructType([*base_schema, *(docs.schema[name] for name in keep)])

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            doc_indices, rows = [], []
            for doc_idx, ids in enumerate(
                encoder.encode(batch["text"].to_pylist(), end_id)
            ):
                for piece, start in enumerate(
                    range(0, len(ids) // bytes_per_token, capacity)
                ):
                    piece_bytes = ids[
                        start * bytes_per_token : (start + capacity) * bytes_per_token
                    ]
                    doc_indices.append(doc_idx)
                    rows.append(
                        (piece, start, len(piece_bytes) // bytes_per_token, piece_bytes)
                    )
            doc_ids, *passthrough_columns = (
                batch.drop_columns("text").take(doc_indices).columns
            )
            pieces = pa.record_batch(list(zip(*rows)), _PIECES_SCHEMA)
            yield pa.record_batch(
                [doc_ids, *pieces.columns, *passthrough_columns], schema.names
            )

    return select_utf8_texts(docs, *keep).mapInArrow(tokenize_partition, schema)


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, assigning a ``sequence_id`` and a contiguous, zero-based ``offset``.

    Existing columns with those names are replaced; all others are preserved but bypass the packing
    passes. Both are null if the length is null or outside 1 to ``capacity``. Equal lengths rank in
    input order, duplicate rows are packed separately, and an empty input produces no rows.
    """
    keyed = pieces.select(
        row_as_struct(pieces), monotonically_increasing_id().alias("key"), "length"
    )
    materialized = materialize(keyed, "pieces")
    valid_pieces = materialized.filter(col("length").between(1, capacity)).select(
        "key", col("length").cast("long").alias("size")
    )
    # Pieces over half the capacity cannot share a sequence, so each starts one with its key as id.
    is_large = 2 * col("size") > capacity
    placements = [
        valid_pieces.filter(is_large).selectExpr(
            "key", "key AS sequence_id", "0L AS offset"
        )
    ]
    items = valid_pieces.select(
        "key",
        when(is_large, capacity - col("size")).otherwise(col("size")).alias("size"),
        when(is_large, _GAP).otherwise(_WAITING).alias("kind"),
    ).filter("size > 0")

    num_new_sequences = 0
    sorted_items = _range_sort(items)
    while packing_pass := _PackingPass.plan(sorted_items, capacity):
        items = packing_pass.update_gaps(
            packing_pass.match(sorted_items, first_new_id=-1 - num_new_sequences)
        )
        num_new_sequences += packing_pass.new_sequences
        sorted_items = items if packing_pass.places_all else _range_sort(items)
        placements.append(
            sorted_items.filter(col("kind") == _PLACED).select(*placements[0].columns)
        )
        if packing_pass.places_all:
            break

    row = col("row").withField("sequence_id", col("sequence_id"))
    return (
        materialized.join(reduce(DataFrame.union, placements), "key", "left")
        .select(row.withField("offset", col("offset")).alias("row"))
        .select("row.*")
    )


def renumber_sequences(packed: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Renumber `pack_best_fit` sequences from 0, sorted by their first piece's ``order_by`` values.

    Long pieces start sequences and short ones fill them, so curriculum order holds for much of each
    sequence without extra padding. Unassigned rows keep a null ``sequence_id``.
    """
    rows = materialize(packed.select(row_as_struct(packed), "sequence_id"), "packed")
    sort_key = struct(*(col("row")[name].alias(name) for name in order_by))
    first_pieces = rows.filter("row.offset = 0").select(
        "sequence_id", sort_key.alias("rank")
    )
    id_mapping = with_position(first_pieces, ["rank", "sequence_id"]).select(
        "sequence_id", "position"
    )
    return (
        rows.join(id_mapping, "sequence_id", "left")
        .select(col("row").withField("sequence_id", col("position")).alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id``, concatenated ``ids``, and the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _range_sort(items: DataFrame) -> DataFrame:
    """Range-sort the items and materialize their positions so retries cannot change them."""
    sorted_items = range_partition_and_sort(items, [desc("size"), "kind", "key"])
    position_columns = {
        "slice": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    return materialize(sorted_items.withColumns(position_columns), "packing")


@dataclass(frozen=True)
class _PackingPass:
    """Global state shared by the tasks of one packing pass.

    A run is the rows of one size and kind in one range partition. The run count is at most twice
    ``capacity`` plus one per partition, regardless of how many pieces are pending, so per-run
    totals are safe to collect and broadcast.

    Attributes:
        runs: each run's ``first`` position, the stack ``height`` before it, its slots per gap
            (``seats``), and the minimum stack height after it (``floor``).
        longest: length of the longest pending piece. A gap has one slot per piece of that length
            it can fit, and at least one, so that short pieces do not each need their own pass.
    """

    runs: pa.Table
    capacity: int
    longest: int
    shortest: int
    new_sequences: int
    lowest: int

    @classmethod
    def plan(cls, sorted_items: DataFrame, capacity: int) -> _PackingPass | None:
        """Plan the next pass over ``sorted_items``, or return None if no pieces are pending."""
        runs = (
            sorted_items.filter(col("kind") != _PLACED)
            .groupBy("slice", "size", "kind")
            .agg(count("*").alias("rows"), F.min("place").alias("first"))
            .toArrow()
            .sort_by("first")
        )
        sizes = runs["size"].to_numpy()
        row_counts = runs["rows"].to_numpy()
        is_pending = runs["kind"].to_numpy() == _WAITING
        if not is_pending.any():
            return None
        longest = int(sizes[is_pending].max())
        shortest = int(sizes[is_pending].min())
        size_counts = np.zeros((2, capacity + 1), np.int64)
        np.add.at(size_counts, (is_pending.astype(int), sizes), row_counts)
        new_sequences = _min_additional_sequences(*size_counts)
        slots = np.maximum(sizes // longest, 1)
        height_delta = np.where(is_pending, -row_counts, row_counts * slots)
        height_after = new_sequences * (capacity // longest) + np.cumsum(height_delta)
        min_height = np.minimum.accumulate(height_after[::-1])[::-1]
        for name, values in {
            "height": height_after - height_delta,
            "seats": slots,
            "floor": min_height,
        }.items():
            runs = runs.append_column(name, pa.array(values))
        return cls(runs, capacity, longest, shortest, new_sequences, int(min_height[0]))

    @property
    def places_all(self) -> bool:
        """Whether the stack never underflows, making this the final pass."""
        return self.lowest >= 0

    def match(self, sorted_items: DataFrame, first_new_id: int) -> DataFrame:
        """Return gaps and pending pieces with their gap's ``sequence_id`` and ``room``, if any."""
        spark = sorted_items.sparkSession
        ranked = sorted_items.join(
            broadcast(spark.createDataFrame(self.runs)), ["slice", "size", "kind"]
        ).selectExpr(
            "key", "size", "kind", "place - first AS rank", "height", "seats", "floor"
        )
        empty_sequences = spark.range(self.new_sequences).select(
            first_new_id - col("id"),
            lit(self.capacity),
            lit(_GAP),
            "id",
            lit(0),
            lit(self.capacity // self.longest),
            lit(self.lowest),
        )
        is_gap = col("kind") == _GAP
        top = expr("height + (rank + 1) * seats")
        # Slots at or below `floor` are never popped; the top slot represents the gap itself.
        bottom = least(greatest(top - col("seats"), col("floor")) + 1, top)
        levels = when(is_gap, sequence(top, bottom)).otherwise(
            expr("array(height - rank)")
        )
        level_window = Window.partitionBy("level").orderBy(desc("size"), "kind")
        gap_columns = {
            name: when(is_gap, col(source_col)).otherwise(
                lag(source_col).over(level_window)
            )
            for name, source_col in {"sequence_id": "key", "room": "size"}.items()
        }
        return (
            ranked.union(empty_sequences)
            .select("key", "size", "kind", posexplode(levels).alias("seat", "level"))
            .withColumns(gap_columns)
            .filter("seat = 0")
        )

    def update_gaps(self, matched: DataFrame) -> DataFrame:
        """Place matched pieces in their gaps, and keep the gaps that can still fit a piece."""
        is_gap = col("kind") == _GAP
        # Give each unmatched piece its own window partition to avoid skew on null sequence ids.
        unmatched_key = when(col("sequence_id").isNull(), col("key"))
        sequence_window = Window.partitionBy("sequence_id", unmatched_key)
        cumulative_size = F.sum(when(is_gap, 0).otherwise(col("size"))).over(
            sequence_window.orderBy(desc("kind"), desc("size"), "key")
        )
        is_placed = ~is_gap & col("sequence_id").isNotNull()
        updated = matched.withColumn("left", col("room") - cumulative_size).select(
            "key",
            when(is_gap, col("left")).otherwise(col("size")).alias("size"),
            when(is_placed, _PLACED).otherwise(col("kind")).alias("kind"),
            "sequence_id",
            (self.capacity - col("left") - col("size")).alias("offset"),
        )
        return updated.filter(
            ~is_gap | col("size").between(self.shortest, self.capacity - 1)
        )


def _min_additional_sequences(gap_counts: np.ndarray, piece_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given gap and piece counts by size.

    For each size, pieces at least that large need enough tokens and enough slots of that size in
    the gaps that can fit them. Adding only this many sequences never wastes one, and always makes
    room for the longest pieces.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(capacity + 1)

    def suffix_sum(counts: np.ndarray) -> np.ndarray:
        return np.cumsum(counts[::-1])[::-1]

    token_bound = -(-suffix_sum((piece_counts - gap_counts) * sizes).max() // capacity)
    demand = suffix_sum(piece_counts)
    supply = suffix_sum(gap_counts)
    slot_bounds = (
        -(-(demand[size] - supply[size::size].sum()) // (capacity // size))
        for size in sizes[piece_counts > 0]
    )
    return int(max(0, token_bound, *slot_bounds))
