"""Distinct texts delivered under one file name, and the line patterns of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import strip_ws
from orderlens.operators.common import join_null_safe
from orderlens.operators.documents import NO_OPEN_LINE, UNKNOWN_AMENDMENT
from orderlens.operators.ordering import number_within_groups


def deliveries(docs: DataFrame) -> DataFrame:
    """Every document that has a text, with the text's SHA-256 digest in its place."""
    return docs.where(F.col("text").isNotNull()).select("file_name", "doc_id", "received_at", F.sha2("text", 256).alias("digest"))


def number_versions(deliveries: DataFrame) -> DataFrame:
    """One row per file name and text, numbered by first delivery.

    ``latest`` marks the version that the last delivery of the name had; an old
    text that is delivered again can be the latest.
    """
    arrival = F.struct("received_at", "doc_id")
    versions = deliveries.groupBy("file_name", "digest").agg(
        F.min(arrival).alias("first"), F.max(arrival).alias("last"), F.count(F.lit(1)).alias("deliveries")
    )
    newest = versions.groupBy("file_name").agg(F.max("last").alias("newest"))
    flat = join_null_safe(versions, newest, ["file_name"]).select(
        "file_name",
        "digest",
        "first.doc_id",
        F.col("first.received_at").alias("first_received_at"),
        F.col("last.received_at").alias("last_received_at"),
        "deliveries",
        (F.col("last") == F.col("newest")).alias("latest"),
    )
    return number_within_groups(flat, ["file_name"], ["first_received_at", "doc_id"], "version")


def line_patterns(text: Column) -> Column:
    """The distinct lines of a text without outer white space and with "#" for each number; no empty ones."""
    patterns = F.transform(F.split(text, "\n", -1), lambda line: F.regexp_replace(strip_ws(line), "[0-9]+", "#"))
    return F.array_remove(F.array_distinct(patterns), "")


def rejected_line_patterns(outcomes: DataFrame) -> DataFrame:
    """Patterns of unrecognised documents, and how many documents of each outcome have them.

    ``outcomes`` has ``outcome`` (type or reason) and ``patterns``.  Lines of
    recognised documents are dropped unless a rejected one has their pattern.
    """
    lines = outcomes.select("outcome", F.explode("patterns").alias("pattern"))
    reasons = F.col("outcome").isin(UNKNOWN_AMENDMENT, NO_OPEN_LINE)
    rejected = lines.where(reasons).groupBy("pattern").agg(
        *[F.count_if(F.col("outcome") == reason).alias(reason) for reason in (UNKNOWN_AMENDMENT, NO_OPEN_LINE)]
    )
    recognised = lines.where(~reasons).join(rejected, "pattern", "left_semi").groupBy("pattern").agg(F.count(F.lit(1)).alias("recognised"))
    return rejected.join(recognised, "pattern", "left").withColumn("recognised", F.coalesce("recognised", F.lit(0)))
