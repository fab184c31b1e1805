"""Left joins from a large table to lookup tables of any size.

Lookup tables known to be small are broadcast. All others use a shuffle join with salting to handle
skew: rows with hot keys are spread across partitions, and their lookup rows are replicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    desc,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from txscore.functions.literals import quoted
from txscore.operators.columns import non_finite_to_null, require_columns
from txscore.runtime import estimate_size_bytes, is_in_memory, materialize_summary

# Session config key for the maximum stored size, in bytes, of a broadcast lookup table.
BROADCAST_BYTES_KEY = "spark.txscore.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 48 * 2**20

# Compressed files understate table size, so tables above this size also get a row count check.
_SMALL_TABLE_BYTES = 4 * 2**20
_MAX_BROADCAST_ROWS = 2_500_000

# Streaming queries rebroadcast the table through the driver on every micro-batch. A sorted table
# can compress a million rows into this many bytes, so the row count is always checked.
_STREAM_BROADCAST_BYTES = 2**20
_STREAM_BROADCAST_ROWS = 100_000

# A small sample is enough to detect hot keys. Any it misses still join correctly, without salting.
_HOT_KEY_SAMPLE_FRACTION = 0.02
_MAX_HOT_KEYS = 1_000
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class MasterList:
    """A master data table and its join key. Keys may be duplicated or null."""

    name: str
    key: str
    rows: DataFrame


def can_broadcast(lookup: DataFrame, is_streaming: bool = False) -> bool:
    """Return whether ``lookup`` is small enough to broadcast, with lower limits for streaming.

    Tables read from storage are never broadcast if the session disables automatic broadcast joins.
    """
    conf = lookup.sparkSession.conf
    size_bytes = estimate_size_bytes(lookup)
    if size_bytes > int(conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))):
        return False
    if is_streaming and size_bytes > _STREAM_BROADCAST_BYTES:
        return False
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return is_in_memory(lookup)
    if is_streaming:
        return lookup.count() <= _STREAM_BROADCAST_ROWS
    return size_bytes <= _SMALL_TABLE_BYTES or lookup.count() <= _MAX_BROADCAST_ROWS


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    *keys: str,
    match_null_keys: bool = True,
    matched: str | None = None,
    history: DataFrame | None = None,
    small: bool = False,
) -> DataFrame:
    """Left join ``rows`` to ``lookup`` on ``keys``. Duplicate lookup keys yield a row per match.

    Non-key columns present on both sides get the suffixes ``_x`` (``rows``) and ``_y`` (``lookup``).

    Args:
        match_null_keys: whether to use null-safe equality. In plain SQL, null keys never match.
        matched: the name of an extra boolean column indicating whether a match was found.
        history: a batch DataFrame to sample for hot keys instead of ``rows``, for when
            ``rows`` is streaming or expensive to compute.
        small: force a broadcast regardless of Spark's size estimate. Use this when ``lookup`` is
            known to be small, such as an unmaterialized summary with one row per feature.
    """
    require_columns(rows, keys)
    require_columns(lookup, keys, "the lookup table")
    hot_hashes = None
    if not (small or can_broadcast(lookup, rows.isStreaming)):
        (hot_hashes,) = find_hot_key_hashes(
            rows if history is None else history, [keys]
        )
    return _join(rows, lookup, keys, hot_hashes, match_null_keys, matched)


def enrich(
    transactions: DataFrame,
    masters: Sequence[MasterList],
    history: DataFrame | None = None,
) -> DataFrame:
    """Left join ``transactions`` to each master table, replacing non-finite numbers with null.

    All transactions are kept, and duplicate master keys fan out the matching transactions. For a
    large key-only table, only the duplicate keys are joined. For streaming input, ``history`` is a
    batch of earlier transactions used to detect hot keys.
    """
    require_columns(transactions, [master.key for master in masters])
    lookups, shuffle_keys, is_streaming = {}, [], transactions.isStreaming
    for master in masters:
        lookup = non_finite_to_null(master.rows)
        use_broadcast = can_broadcast(master.rows, is_streaming)
        if not use_broadcast and lookup.columns == [master.key]:
            key_counts_df = lookup.groupBy(master.key).agg(
                F.count("*").alias("_copies")
            )
            use_broadcast = can_broadcast(
                lookup := materialize_summary(key_counts_df.filter("_copies > 1")),
                is_streaming,
            )
        lookups[master.key] = lookup
        shuffle_keys += [] if use_broadcast else [master.key]

    enriched_df = non_finite_to_null(transactions)
    if shuffle_keys:
        # The partition id lets duplicate transactions get different salts and is stable on retry.
        enriched_df = enriched_df.withColumn("_read_by", spark_partition_id())
    history = transactions if history is None else history
    hot_hashes_by_key = dict(
        zip(shuffle_keys, find_hot_key_hashes(history, [[key] for key in shuffle_keys]))
    )
    for key, lookup in lookups.items():
        enriched_df = _join(enriched_df, lookup, [key], hot_hashes_by_key.get(key))
        if "_copies" in lookup.columns:
            fan_out_expr = expr("explode(sequence(1, coalesce(_copies, 1)))")
            enriched_df = enriched_df.withColumn("_copies", fan_out_expr).drop(
                "_copies"
            )
    return enriched_df.drop("_read_by")


def find_hot_key_hashes(
    rows: DataFrame, keys_per_join: Sequence[Sequence[str]]
) -> list[list[int]]:
    """For each join, return the hashes of keys frequent enough to skew a shuffle partition.

    All joins are sampled in one scan.
    """
    if rows.isStreaming or not keys_per_join:
        return [[] for _ in keys_per_join]
    hashes_df = rows.select(
        array(*(xxhash64(*keys) for keys in keys_per_join)).alias("keys")
    )
    counts = (
        hashes_df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .selectExpr("posexplode(array_prepend(keys, 0L)) AS (join_no, key)")
        .groupBy("join_no", "key")
        .count()
        .orderBy(desc("count"), "join_no", "key")
        .take(1 + len(keys_per_join) * _MAX_HOT_KEYS)
    )
    # The prepended sentinel is in every row, so it sorts first and its count is the sample size.
    sample_size = counts[0]["count"] if counts else 0
    threshold = max(sample_size / (_SALTS_PER_PARTITION * _shuffle_partitions(rows)), 2)
    return [
        [
            key_hash
            for join_no, key_hash, count in counts
            if join_no == i and count > threshold
        ]
        for i in range(1, len(keys_per_join) + 1)
    ]


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot: Sequence[int] | None,
    match_null_keys: bool = True,
    matched: str | None = None,
) -> DataFrame:
    """Left join by broadcast if ``hot`` is None, otherwise by shuffle with the hot keys salted."""
    attribute_cols = [name for name in lookup.columns if name not in keys]
    overlapping_cols = set(attribute_cols) & set(rows.columns)

    def build_select_expr(table_alias: str, name: str, suffix: str) -> str:
        as_clause = f" AS {quoted(name + suffix)}" if name in overlapping_cols else ""
        return f"{table_alias}.{quoted(name)}{as_clause}"

    select_exprs = [build_select_expr("_rows", name, "_x") for name in rows.columns]
    select_exprs += [
        build_select_expr("_lookup", name, "_y") for name in attribute_cols
    ]
    if matched:
        lookup = lookup.withColumn("_found", lit(True))
        select_exprs.append(f"_lookup._found IS NOT NULL AS {quoted(matched)}")

    equality_op = "<=>" if match_null_keys else "="
    conditions = [
        f"_rows.{key} {equality_op} _lookup.{key}" for key in map(quoted, keys)
    ]
    if hot is None:
        lookup = broadcast(lookup)
    elif hot:
        rows, lookup = _salt_hot_keys(rows, lookup, keys, hot)
        conditions.append("_rows._salt = _lookup._salt")
    if hot is not None and rows.isStreaming:
        # Force a sort-merge join, or Spark would still broadcast a table below its own threshold.
        lookup = lookup.hint("merge")
    joined_df = rows.alias("_rows").join(
        lookup.alias("_lookup"), expr(" AND ".join(conditions)), "left"
    )
    return joined_df.selectExpr(*select_exprs)


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], hot: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of the join to spread hot keys across partitions.

    The salt is a hash of the row's content, so a retried task sends it to the same partition.
    """
    n_salts = _SALTS_PER_PARTITION * _shuffle_partitions(rows)
    is_hot = f"xxhash64({', '.join(map(quoted, keys))}) IN ({', '.join(f'{h}L' for h in hot)})"
    return (
        rows.selectExpr("*", f"IF({is_hot}, pmod(hash(*), {n_salts}), 0) AS _salt"),
        lookup.selectExpr(
            "*", f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0))) AS _salt"
        ),
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
