"""Join strategies with checked sizes and skew handling.

A side is broadcast only after its row count has been checked against a
bound.  Beyond the bound the join shuffles; keys that carry a large share of
the fact rows are salted so that one key is spread over many tasks instead of
landing on one.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound for broadcasting a dimension.  At ~100 bytes a row this keeps a
# broadcast under a few hundred megabytes per executor.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
# A key holding at least this share of the fact rows is "hot".  At most
# 1 / share keys can qualify, which bounds the hot-key list.
DEFAULT_HOT_KEY_SHARE = 0.002
# Tasks each hot key is spread over.
DEFAULT_SALT_BUCKETS = 64
# Fact rows that one task of a shuffle join sorts, a few hundred megabytes.
DEFAULT_ROWS_PER_TASK = 2_000_000


# Largest table that materialize_small keeps as a local relation.
DEFAULT_LOCAL_ROWS = 100_000


def materialize(df: DataFrame, max_rows: int = DEFAULT_LOCAL_ROWS) -> tuple[DataFrame, list | None]:
    """Compute ``df`` once and cut its lineage; return it and, if small, its rows.

    Statistics tables (one row per group) are fetched, at most
    ``max_rows + 1`` rows, and rebuilt as a local relation: later plans then
    embed the values, broadcast them at a known size and never recompute
    the aggregation that produced them.  A larger table is persisted and
    written to the checkpoint folder instead, so it survives the loss of an
    executor; its rows are not returned.  Either way its shuffles run once.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = kept.limit(max_rows + 1).collect()
        if len(rows) <= max_rows:
            return df.sparkSession.createDataFrame(rows, df.schema), rows
        return kept.checkpoint(eager=True), None
    finally:
        kept.unpersist()


def materialize_small(df: DataFrame, max_rows: int = DEFAULT_LOCAL_ROWS) -> DataFrame:
    """:func:`materialize` without the rows."""
    return materialize(df, max_rows)[0]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    Counting reads no columns of a file scan; callers pass small, already
    materialized tables or dimensions whose count is cheap.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def hot_keys(fact: DataFrame, key: str, share: float = DEFAULT_HOT_KEY_SHARE, total: int | None = None) -> list:
    """Keys holding at least ``share`` of the fact rows.

    Counts are pre-aggregated per partition before the shuffle, so a hot key
    costs one row per partition.  No more than ``1 / share`` keys can reach
    the threshold, so the list returned is bounded.  ``total`` is the number of fact
    rows, if known.
    """
    total = fact.count() if total is None else total
    threshold = max(1, math.ceil(total * share))
    bound = int(1 / share) + 1
    counts = (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") >= threshold)
        .limit(bound)
    )
    return [row[key] for row in counts.collect()]


def salted_left_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    keys_to_salt: list,
    buckets: int = DEFAULT_SALT_BUCKETS,
    row_key: str = "TransactionID",
    tasks: int | None = None,
) -> DataFrame:
    """Left join on ``key`` where rows of ``keys_to_salt`` spread over buckets.

    Each fact row of a hot key gets a bucket from a hash of its ``row_key`` (of all
    columns if it has none), so the assignment is the same if a task is retried and
    no other column has to be read; each dimension row of a hot key is copied once
    per bucket.  Rows without a key are spread too.  Other keys use bucket 0.
    ``tasks`` fixes the number of tasks, which else is the session's.
    """
    if not keys_to_salt and tasks is None:
        return fact.join(dim, on=key, how="left")
    is_hot = F.col(key).isin(keys_to_salt)
    own = [row_key] if row_key in fact.columns else fact.columns
    salt = "__salt"
    fact_salted = fact.withColumn(
        salt,
        F.when(is_hot | F.col(key).isNull(), F.pmod(F.xxhash64(*own), F.lit(buckets))).otherwise(F.lit(0)),
    )
    dim_salted = dim.withColumn(
        salt,
        F.explode(
            F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>"))
            .otherwise(F.array(F.lit(0).cast("bigint")))
        ),
    )
    if tasks is not None:
        fact_salted, dim_salted = (side.repartition(tasks, key, salt) for side in (fact_salted, dim_salted))
    return fact_salted.join(dim_salted, on=[key, salt], how="left").drop(salt)


def left_join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    hot_key_share: float = DEFAULT_HOT_KEY_SHARE,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    keys_to_salt: list | None = None,
    key_source: DataFrame | None = None,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """Left equi-join of a fact table to a dimension, keeping every fact row.

    A dimension of at most ``broadcast_max_rows`` rows is broadcast, so the
    fact table is never shuffled.  A larger one is joined by shuffle, with
    hot fact keys salted; adaptive execution splits any remaining skew.  Hot
    keys are found by counting the fact table unless ``keys_to_salt`` names
    them.  ``key_source`` is counted in its place: the stored rows that a costly
    fact table is made from, so that counting never repeats its shuffles, or those
    behind a stream, which cannot be counted itself.

    Where the session's shuffle partitions would leave a task more than
    ``rows_per_task`` of the counted rows, the join uses more tasks, so that the
    memory of each does not grow with the fact table.
    """
    if dim.count() <= broadcast_max_rows:
        return fact.join(F.broadcast(dim), on=key, how="left")
    counted = fact if key_source is None else key_source
    tasks = None
    if not counted.isStreaming and (keys_to_salt is None or key_source is not None):
        total = counted.count()
        needed = math.ceil(total / rows_per_task)
        tasks = needed if needed > int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None
        keys_to_salt = hot_keys(counted, key, hot_key_share, total) if keys_to_salt is None else keys_to_salt
    return salted_left_join(fact, dim, key, keys_to_salt or [], salt_buckets, tasks=tasks)


def has_few_splits(df: DataFrame) -> bool:
    """True when the scan of ``df`` yields fewer splits than the cluster has cores.

    Meant for a plain file scan, whose split count is known from the file
    listing; asking a plan with shuffles would run them under adaptive
    execution.  Sessions that expose no partition count (a remote session,
    say) are treated as well split, leaving the input as the scan splits it.
    """
    try:
        return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        return False


def spread_small_input(df: DataFrame, key: str = "TransactionID") -> DataFrame:
    """``df`` hash-partitioned on ``key`` when its scan yields fewer splits
    than the cluster has cores.

    An input stored as one large row group is read by one task, and every
    step fused with the scan would run on that task alone.  Hashing on a
    near-unique key spreads it evenly and deterministically, so a retried
    task sees the same rows, and needs no sort (a round-robin split would
    sort every row to be repeatable).  The partition count is the session's
    shuffle partitioning, so a later aggregate on the same key reuses it and
    adaptive execution may coalesce it.  An input in many files or row
    groups is left as the scan splits it.
    """
    if has_few_splits(df):
        return df.repartition(key)
    return df
