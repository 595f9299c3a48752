"""Word and shingle expressions shared by the text operators.

A word is a run of characters other than the six ASCII white-space
characters.  All expressions are native and take whole texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SHINGLE_WORDS = 5


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text, in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(tokens: Column, width: int) -> Column:
    """64-bit hash of each run of ``width`` tokens, in order; none if there are fewer.

    ``tokens`` must be a plain column: it is read at every position.
    """
    starts = F.when(F.size(tokens) >= width, F.sequence(F.lit(0), F.size(tokens) - width)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)]))


def rows_where(condition: Column, row: str = "_row") -> Column:
    """The fields of the struct ``row`` where ``condition`` holds, else no row.

    Unlike a filter it isn't pushed below the columns that it reads, where
    their expressions would be repeated.
    """
    return F.inline(F.when(condition, F.array(row)))
