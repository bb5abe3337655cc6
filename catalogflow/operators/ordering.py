"""Order-dependent helpers that stay distributed at any size.

A window without a partition key moves every row into one task.  These
helpers number rows and compute running totals with a range sort and a small
per-partition (or per-block) table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogflow.session import ensure_checkpoint_dir


def with_sequence(
    df: DataFrame,
    order_by: list[str],
    name: str = "seq",
    group_by: list[str] | None = None,
) -> DataFrame:
    """Add a 1-based row number in ``order_by`` order (within ``group_by`` groups).

    The rows are range-partitioned and sorted, written once to the checkpoint
    folder so that counting and numbering see the same partitions, then every
    row gets its partition's starting offset (a table with one row per
    partition, so broadcasting it is bounded) plus its index inside the
    partition.  ``order_by`` must give every row a distinct position.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = list(group_by or []) + list(order_by)
    ordered = df.orderBy(*keys).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    index = F.col("_row") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + index + F.lit(1)
    )
    if group_by:
        # a group's first number is one partially aggregated row per group
        starts = numbered.groupBy(*group_by).agg(F.min(name).alias("_start"))
        numbered = numbered.join(starts, group_by).withColumn(
            name, F.col(name) - F.col("_start") + F.lit(1)
        )
    return numbered.drop("_pid", "_row", "_off", "_start")


def running_total(
    df: DataFrame,
    partition_by: list[str],
    order_by: str,
    value: str | list[str],
    name: str | list[str],
    block_size: int = 4096,
) -> DataFrame:
    """Running sums of ``value`` column(s) per ``partition_by`` group in ``order_by`` order.

    ``order_by`` must be an integer column that is unique within a group.  A
    plain window would hold a whole group in one task; here rows are first
    summed per block of ``block_size`` consecutive order values (one small row
    per block), the blocks get their starting offsets from a window over block
    rows only, and each block then runs its own window.  Every task therefore
    holds at most one block, however large a group is.
    """
    values = [value] if isinstance(value, str) else list(value)
    names = [name] if isinstance(name, str) else list(name)
    block = F.floor(F.col(order_by) / F.lit(block_size)).cast("bigint")
    with_block = df.withColumn("_blk", block)
    sums = with_block.groupBy(*partition_by, "_blk").agg(
        *[F.sum(v).alias(f"_bsum{i}") for i, v in enumerate(values)]
    )
    prior = Window.partitionBy(*partition_by).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sums.select(
        *partition_by,
        "_blk",
        *[F.coalesce(F.sum(f"_bsum{i}").over(prior), F.lit(0)).alias(f"_boff{i}") for i in range(len(values))],
    )
    inside = Window.partitionBy(*partition_by, "_blk").orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = with_block.join(offsets, [*partition_by, "_blk"])
    for i, (v, n) in enumerate(zip(values, names)):
        out = out.withColumn(n, F.col(f"_boff{i}") + F.sum(v).over(inside))
    return out.drop("_blk", *[f"_boff{i}" for i in range(len(values))])


def top_k(df: DataFrame, k: int, value: str, key: str, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties by ``key`` ascending, ranked 1..k.

    The limit runs as a per-partition top-k followed by a merge of at most k
    rows per partition, so it never gathers the input in one place.
    """
    order: list[Column] = [F.col(value).desc(), F.col(key).asc()]
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
