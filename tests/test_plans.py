"""Plan shapes that matter at scale."""

import os

from pyspark.sql import functions as F

from orderlens.operators import archive, downloads, insights
from orderlens.operators.documents import order_records, parse_documents, where_derived


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_hot_key_jobs_aggregate_instead_of_windows(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "order_docs.parquet"))
    ledger = spark.read.parquet(os.path.join(small_dir, "archive_ledger.parquet"))
    fetches = spark.read.parquet(os.path.join(small_dir, "fetches.parquet"))
    routed = archive.route_documents(parse_documents(docs))
    records = order_records(parse_documents(docs), ("doc_id", "run_id", "received_at"))
    for df in (
        archive.process_documents(routed, ledger),
        downloads.latest_downloads(fetches),
        downloads.store_downloads(fetches),
        downloads.drain_order_queue(spark.createDataFrame([("P", "O")], "part_number string, order_label string"), fetches),
        insights.current_order_state(records),
    ):
        plan = _plan(df)
        assert "Window" not in plan
        assert "HashAggregate" in plan or "SortAggregate" in plan or "ObjectHashAggregate" in plan


def test_fence_keeps_filters_above_extraction(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "order_docs.parquet"))
    parsed = parse_documents(docs)
    fenced = where_derived(parsed, F.col("change_type") == "LOGISTIC_COST").select("doc_id")
    plan = _optimized(fenced)
    filter_line = next(line for line in plan.splitlines() if "Filter" in line)
    assert "regexp" not in filter_line and "change_type" in filter_line


def test_scan_reads_only_needed_columns(spark, small_dir):
    """Part codes need only the file name: the document text is never read."""
    docs = spark.read.parquet(os.path.join(small_dir, "order_docs.parquet"))
    plan = _plan(parse_documents(docs).select("doc_id", "part_code"))
    assert "ReadSchema: struct<doc_id:bigint,file_name:string>" in plan
