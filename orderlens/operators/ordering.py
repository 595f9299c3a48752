"""Row numbering inside groups that stays safe when one group is huge.

``row_number() over (partition by g order by k)`` sends a whole group to
one task.  Here the rows are range-partitioned on (g, k) instead, so a hot
group is cut across many partitions; rows are numbered inside each
(partition, group) piece, and each piece is shifted by the sizes of the
pieces of the same group in earlier partitions.  That offset table has at
most one row per partition, so it is broadcast with a known bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import store


def _default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in its group.

    ``order_cols`` must make the order total within a group (end with a
    unique id).  NULL group values form their own group; NULLs sort first.
    """
    keys = list(group_cols) + list(order_cols)
    n = num_partitions or _default_partitions(df)
    sort_keys = [F.col(c).asc_nulls_first() for c in keys]
    # Ranges are cut by a sample.  Both uses below must see the same cuts, so the rows are stored once.
    ranged = store(df.repartitionByRange(n, *sort_keys).withColumn("_pid", F.spark_partition_id()), "ranges")

    piece = Window.partitionBy("_pid", *group_cols).orderBy(*sort_keys)
    local = ranged.withColumn("_local", F.row_number().over(piece))

    group = F.struct(*[F.col(c) for c in group_cols])
    key = F.struct(*[F.col(c) for c in keys])
    summary = local.groupBy("_pid").agg(
        F.min_by(group, key).alias("first_group"),
        F.max_by(group, key).alias("last_group"),
        F.max_by(F.col("_local"), key).alias("last_count"),
    )
    # A group that spans partitions ends each of them but the last, so its rows
    # so far are a running sum over the partitions that end with it.
    so_far = F.sum("last_count").over(Window.partitionBy("last_group").orderBy("_pid"))
    in_order = Window.orderBy("_pid")
    summed = summary.withColumn("_so_far", so_far)
    offsets = summed.select(
        "_pid",
        "first_group",
        F.when(F.lag("last_group").over(in_order).eqNullSafe(F.col("first_group")), F.lag("_so_far").over(in_order))
        .otherwise(F.lit(0))
        .alias("_offset"),
    )
    # One row per range partition: a broadcast with a known size bound.
    with_offsets = local.join(F.broadcast(offsets), "_pid", "left")
    same_as_first = group.eqNullSafe(F.col("first_group"))
    position = F.col("_local") + F.when(same_as_first, F.col("_offset")).otherwise(F.lit(0))
    return with_offsets.withColumn(out_col, position.cast("bigint")).drop(
        "_pid", "_local", "first_group", "_offset"
    )

