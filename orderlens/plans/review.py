"""Jobs that look for lost orders, dropped versions and keywords that the rules lack."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import documents, tracing, versions
from orderlens.plans.documents import parsed_docs
from orderlens.plans.downloads import fetches, listing
from orderlens.rules import DEFAULT_RULES, Rules
from orderlens.session import job_dir, store
from orderlens.sinks.keyed import KeyedTable
from orderlens.sources.tables import read_table


def archive_versions(docs: DataFrame, path: str) -> DataFrame:
    """Add documents to the version archive at ``path``; returns all versions it holds.

    A text is stored once, under its digest, whatever its names and however
    often it is delivered.  Only texts that the archive lacks are read again and
    written.  Documents that are in the archive already change nothing.
    """
    spark = docs.sparkSession
    given = store(versions.deliveries(docs), "deliveries")
    text_schema = docs.select(F.lit("").alias("digest"), "text").schema
    texts = KeyedTable(spark, f"{path}/texts", text_schema, ["digest"], ["digest"])
    known = texts.read().select("digest")
    missing = store(given.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(known, "digest", "left_anti"), "missing-texts")
    texts.append(docs.join(missing, "doc_id").select("digest", "text"), missing)

    delivered = KeyedTable(spark, f"{path}/deliveries", given.schema, ["file_name"], ["file_name", "doc_id"])
    delivered.add(given)
    delivered.compact()
    return versions.number_versions(delivered.read())


def version_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct text delivered under one file name, as a version of its own."""
    found = archive_versions(read_table(spark, base_dir, "order_docs"), job_dir(spark, "version_archive", base_dir))
    return found.select("file_name", "version", "doc_id", "first_received_at", "last_received_at", "deliveries", "latest")


def rejected_line_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line patterns of unrecognised documents, with how often recognised ones have them."""
    outcome = F.coalesce("change_type", "reject_reason").alias("outcome")
    read = parsed_docs(spark, base_dir).select(outcome, versions.line_patterns(F.col("text")).alias("patterns"))
    # Rejected and recognised documents are read apart from here on; texts are parsed once.
    return versions.rejected_line_patterns(store(read, "line-patterns"))


ANY_CASE = replace(DEFAULT_RULES, any_case=True)


def rule_change_impact(spark: SparkSession, base_dir: str, changed: Rules = ANY_CASE) -> DataFrame:
    """Documents that ``changed`` rules would classify differently; by default, keywords in any case."""
    return documents.rule_change_impact(read_table(spark, base_dir, "order_docs"), changed)


def trace_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every listed order got: link, download, document, record, archive."""
    return tracing.trace_orders(
        listing(spark, base_dir),
        read_table(spark, base_dir, "order_links"),
        fetches(spark, base_dir),
        parsed_docs(spark, base_dir).select("file_name", "change_type"),
        read_table(spark, base_dir, "archive_ledger"),
    )
