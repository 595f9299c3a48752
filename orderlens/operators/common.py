"""Small relational building blocks shared by the operators.

They favour aggregations (which combine map-side before the shuffle) over
windows, so that a very hot key never has to be sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_2xx(status: Column | str = "status_code") -> Column:
    """True for a response with status 200-299; a missing response is False."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.between(200, 299), F.lit(False))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def flag_latest(df: DataFrame, keys: Sequence[str], order_col: str, flag: str = "kept") -> DataFrame:
    """Flag, within each key group, the row with the largest ``order_col``.

    The largest value per key is found with a map-side-combined aggregation
    and joined back, so a hot key is never sorted in one task.
    """
    latest = df.groupBy(*keys).agg(F.max(order_col).alias("_latest"))
    joined = join_null_safe(df, latest, keys)
    return joined.withColumn(flag, F.col(order_col) == F.col("_latest")).drop("_latest")


def count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")
