"""Streams equal their batch counterparts, whatever the batch split, and a
restart from the checkpoint neither loses nor repeats anything."""

import os

from pyspark.sql import functions as F

from orderlens.operators.documents import order_records, parse_documents
from orderlens.plans.inbox import INBOX_OUTPUT_COLUMNS, process_files
from orderlens.session import job_dir
from orderlens.sinks.writers import write_runs
from orderlens.sources.inbox import scan_documents
from orderlens.streaming import jobs
from orderlens.streaming.jobs import (
    current_store,
    daily_outcome_counts,
    read_order_records,
    start_daily_outcomes,
    start_fetch_outcomes,
    start_inbox,
    start_order_records,
)
from orderlens.operators import downloads as dl


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, oldest first, so a stream sees several batches."""
    ids = df.withColumn("_part", F.abs(F.xxhash64(*df.columns[:1])) % parts)
    for p in range(parts):
        ids.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_order_records_stream_equals_batch(spark, odd_dir, scratch_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "order_docs.parquet"))
    src = _split_into_files(docs, os.path.join(scratch_dir, "src"), 3)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1).parquet(src)
    _run(start_order_records(stream, out, cp))
    # a restart with nothing new changes nothing
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1).parquet(src)
    _run(start_order_records(stream, out, cp))
    batch = order_records(parse_documents(docs))
    got = read_order_records(spark, out, batch.schema)
    cols = ["doc_id", "run_id", "file_name", "site", "order_code", "change_type", "reject_reason"]
    assert got.count() == docs.count()
    assert _rows(got, cols) == _rows(batch, cols)


def test_daily_outcomes_stream(spark, odd_dir, scratch_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "order_docs.parquet"))
    src = _split_into_files(docs, os.path.join(scratch_dir, "src"), 4)
    out, cp = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "cp")
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", 1).parquet(src)
    _run(start_daily_outcomes(stream, out, cp))
    cols = ["arrival_day", "outcome", "documents"]
    assert _rows(spark.read.parquet(out), cols) == _rows(daily_outcome_counts(docs), cols)


def test_fetch_stream_store(spark, odd_dir, scratch_dir):
    fetches = spark.read.parquet(os.path.join(odd_dir, "fetches.parquet"))
    src = _split_into_files(fetches, os.path.join(scratch_dir, "src"), 3)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for _ in range(2):
        stream = spark.readStream.schema(fetches.schema).option("maxFilesPerTrigger", 1).parquet(src)
        _run(start_fetch_outcomes(stream, out, cp))
    store = current_store(spark.read.parquet(f"{out}/store_log"))
    assert _rows(store, ["file_name", "fetch_seq"]) == _rows(dl.store_downloads(fetches), ["file_name", "fetch_seq"])
    report = spark.read.parquet(f"{out}/report")
    assert report.count() == fetches.count()


def test_inbox_stream_equals_batch(spark, odd_dir, scratch_dir):
    files = spark.read.parquet(os.path.join(odd_dir, "inbox_files.parquet"))
    ledger = spark.read.parquet(os.path.join(odd_dir, "archive_ledger.parquet"))
    first_run = ledger.agg(F.max("run_id")).first()[0] + 1
    src = _split_into_files(files, os.path.join(scratch_dir, "src"), 3)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    for _ in range(2):
        stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", 1).parquet(src)
        _run(start_inbox(spark, stream, ledger, out, cp, first_run))
    got = spark.read.parquet(f"{out}/records")
    batch = process_files(scan_documents(files), ledger, first_run)
    assert _rows(got, INBOX_OUTPUT_COLUMNS) == _rows(batch, INBOX_OUTPUT_COLUMNS)
    runs = [r.run_id for r in got.select("run_id").distinct().collect()]
    assert len(runs) >= 2 and min(runs) == first_run


def _batches(spark, job, tables):
    return len([name for name in os.listdir(f"{job_dir(spark, job, tables)}/checkpoint/commits") if name.isdigit()])


def _add_files(df, table, count):
    """Spread ``df`` over so many files of the table, each written on its own."""
    for part in range(count):
        df.where(F.col(df.columns[0]) % count == part).coalesce(1).write.mode("append").parquet(table)


def _documents(spark, first, last):
    text = F.concat(F.lit("Order No.\n A12 345678\nLocationA\nOPEN BRL 1,"), F.lpad(F.col("id").cast("string"), 2, "0"))
    return spark.range(first, last).select(
        F.col("id").alias("doc_id"),
        F.lit(1).cast("long").alias("run_id"),
        F.format_string("P%d_A.pdf", "id").alias("file_name"),
        F.timestamp_seconds("id").alias("received_at"),
        F.when(F.col("id") % 4 != 0, text).alias("text"),
    )


def _inbox_files(spark, first, last):
    docs = _documents(spark, first, last)
    content = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id").alias("file_id"),
        F.concat(F.lit("file:/srv/orders/inbox/"), "file_name").alias("path"),
        F.col("received_at").alias("modification_time"),
        F.length(content).cast("long").alias("length"),
        content.alias("content"),
    )


def test_waiting_inbox_files_are_one_run(spark, scratch_dir):
    entries = [(7, "LocationA", "Processados", "P1_A.pdf", None)]
    ledger = spark.createDataFrame(entries, "run_id long, site string, status string, file_name string, filed_at timestamp")
    ledger.write.parquet(f"{scratch_dir}/archive_ledger.parquet")
    _add_files(_inbox_files(spark, 0, 12), f"{scratch_dir}/inbox_files.parquet", 4)
    got = jobs.process_inbox_stream(spark, scratch_dir)
    assert _batches(spark, "process_inbox_stream", scratch_dir) == 1
    assert _rows(got, ["file_name"]) == sorted((f"P{i}_A.pdf",) for i in range(12))
    assert _rows(got.where("existing"), ["file_name"]) == [("P1_A.pdf",)]
    _add_files(_inbox_files(spark, 12, 16), f"{scratch_dir}/inbox_files.parquet", 2)
    assert jobs.process_inbox_stream(spark, scratch_dir).count() == 16
    assert _batches(spark, "process_inbox_stream", scratch_dir) == 2


def test_a_small_run_is_written_to_one_file(spark, scratch_dir):
    rows = spark.range(500).select(F.lit(3).alias("run_id"), "id")
    write_runs(rows, scratch_dir, tiebreak=("id",), run=3)
    assert len([name for name in os.listdir(f"{scratch_dir}/run_id=3") if name.startswith("part-")]) == 1
    assert spark.read.parquet(scratch_dir).count() == 500


def test_waiting_documents_are_one_batch_of_records(spark, scratch_dir):
    _add_files(_documents(spark, 0, 12), f"{scratch_dir}/order_docs.parquet", 4)
    got = jobs.order_records_stream(spark, scratch_dir)
    assert _batches(spark, "order_records_stream", scratch_dir) == 1
    assert _rows(got, ["doc_id"]) == [(i,) for i in range(12)]


def test_large_tables_are_read_in_several_batches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    _add_files(_documents(spark, 0, 12), f"{scratch_dir}/order_docs.parquet", 3)
    got = jobs.order_records_stream(spark, scratch_dir)
    assert _batches(spark, "order_records_stream", scratch_dir) == 3
    assert _rows(got, ["doc_id"]) == [(i,) for i in range(12)]


def test_waiting_documents_are_counted_in_one_batch(spark, scratch_dir):
    _add_files(_documents(spark, 0, 12), f"{scratch_dir}/order_docs.parquet", 4)
    got = jobs.daily_outcomes_stream(spark, scratch_dir)
    assert _batches(spark, "daily_outcomes_stream", scratch_dir) == 1
    assert sorted((r.outcome, r.documents) for r in got.collect()) == [("NEW_ORDER", 9), ("undecodable", 3)]
