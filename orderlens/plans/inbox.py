"""Inbox jobs: list, decode and process one inbox folder as one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators import archive, runs as run_ops
from orderlens.operators.documents import RECORD_COLUMNS, parse_documents
from orderlens.session import is_dir, job_dir, store
from orderlens.sinks.writers import append_ledger, append_run_log, write_records, write_report_views, write_runs
from orderlens.sources.inbox import (
    DEFAULT_INBOX,
    decode_documents as decode,
    qualified_path,
    read_inbox_folder,
    scan_documents as scan,
)
from orderlens.sources.tables import read_table

INBOX_FLAGS = ["folder", "status", "success", "failed", "existing"]
INBOX_OUTPUT_COLUMNS = [
    "file_name",
    "folder",
    "status",
    "change_type",
    "reject_reason",
    "success",
    "failed",
    "existing",
]


def scan_documents(spark: SparkSession, base_dir: str, folder: str = DEFAULT_INBOX) -> DataFrame:
    """Document files at the top level of the inbox folder."""
    files = read_table(spark, base_dir, "inbox_files")
    return scan(files, folder).select("file_id", "file_name", "modification_time", "length")


def decode_documents(spark: SparkSession, base_dir: str, folder: str = DEFAULT_INBOX) -> DataFrame:
    """Text of each listed file, or undecodable."""
    files = scan(read_table(spark, base_dir, "inbox_files"), folder)
    return decode(files).select("file_id", "file_name", "text", "undecodable")


def route_files(files: DataFrame, run_id, decoder=None) -> DataFrame:
    """Decode listed files, extract their records and say where each is filed.

    ``files`` has ``file_id``, ``file_name``, ``modification_time`` and
    ``content``; ``run_id`` is a Column or value.  ``decoder`` maps file bytes to
    page texts (default: UTF-8 text with form feeds between pages).
    """
    run = run_id if not isinstance(run_id, int) else F.lit(run_id)
    docs = decode(files, decoder).select(
        F.col("file_id").alias("doc_id"),
        run.cast("bigint").alias("run_id"),
        "file_name",
        "text",
        "modification_time",
    )
    return archive.route_documents(parse_documents(docs))


def process_files(files: DataFrame, ledger: DataFrame, run_id, decoder=None) -> DataFrame:
    """Process listed files as one run: decode, extract, route, flag existing files.

    The arguments are those of ``route_files``.  Existing is decided against
    ledger rows of earlier runs.
    """
    return archive.process_documents(route_files(files, run_id, decoder), ledger.where(F.col("run_id") < run_id))


def process_once(files: DataFrame, ledger: DataFrame, run_id: int, decoder=None) -> DataFrame:
    """The stored result of ``process_files``, so that reports and callers don't decode the files again.

    The flags compare every route with all others, so the routed records are
    stored first and each file is decoded and parsed once.
    """
    routed = route_files(files, run_id, decoder).select(*RECORD_COLUMNS, "modification_time", "folder", "status")
    processed = archive.process_documents(store(routed, "routed-files"), ledger.where(F.col("run_id") < run_id))
    return store(processed.select(*RECORD_COLUMNS, "modification_time", *INBOX_FLAGS), "processed-files")


def _stored_records(spark: SparkSession, schema: StructType, records: str, run: int) -> DataFrame:
    """The stored records of one run; none if it had no files."""
    if not is_dir(spark, f"{records}/run_id={run}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", records).parquet(f"{records}/run_id={run}")


def write_run_outputs(spark: SparkSession, processed: DataFrame, out: str, run: int) -> None:
    """Reports, ledger routes, run summary and run log of the processed run ``run``.

    They replace all that an earlier attempt at the run wrote.  A run without files gets a summary of zeros that counts as successful.

    The run-log time of a run is the latest modification time of its files,
    so a rerun writes the same row.
    """
    table = processed.select(*RECORD_COLUMNS, *INBOX_FLAGS)
    write_records(table, f"{out}/records", run)
    stored = _stored_records(spark, table.schema, f"{out}/records", run)
    write_report_views(stored, f"{out}/reports", run)
    append_ledger(archive.new_ledger_rows(stored), f"{out}/ledger", run)
    summary = (
        spark.range(1)
        .select(F.lit(run).cast(stored.schema["run_id"].dataType).alias("run_id"))
        .join(archive.run_summary(stored), "run_id", "left")
        .fillna(0, ["successes", "failures", "existing", "total"])
        .fillna(True, ["ok"])
    )
    write_runs(summary, f"{out}/run_summary")
    run_times = processed.groupBy("run_id").agg(F.max("modification_time").alias("started_at"))
    items = summary.join(run_times, "run_id").select(
        "run_id",
        F.lit(None).cast("string").alias("user_name"),
        F.lit("Processamento").alias("routine"),
        "started_at",
        F.col("total").alias("items"),
    )
    append_run_log(run_ops.run_log(items.where(F.col("items") > 0)), f"{out}/run_log", run)


def default_run_id(ledger: DataFrame) -> int:
    """One more than the largest run in the ledger (a single scalar)."""
    return int(ledger.agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0])


def process_inbox_batch(
    spark: SparkSession, base_dir: str, folder: str = DEFAULT_INBOX, run_id: int | None = None
) -> DataFrame:
    """Process the inbox folder as one run R and write that run's outputs.

    R defaults to one more than the largest ledger run.  Source files stay in
    place; the run's reports, new ledger routes, summary and log row are
    written under the job folder.
    """
    ledger = read_table(spark, base_dir, "archive_ledger")
    run = default_run_id(ledger) if run_id is None else run_id
    files = scan(read_table(spark, base_dir, "inbox_files"), folder)
    processed = process_once(files, ledger, run)
    write_run_outputs(spark, processed, job_dir(spark, "process_inbox_batch", base_dir), run)
    return processed.select(*INBOX_OUTPUT_COLUMNS)


def process_folder(
    spark: SparkSession,
    folder: str,
    ledger: DataFrame,
    run_id: int,
    out_dir: str,
    decoder=None,
) -> DataFrame:
    """Process the document files lying in a real inbox folder as run ``run_id``.

    The folder is listed with Spark's binary-file reader (top level only,
    names ending in ``.pdf`` in any case); each file is decoded with
    ``decoder`` and processed like ``process_inbox_batch``.  Outputs go under
    ``out_dir``; source files are left in place.
    """
    listed = read_inbox_folder(spark, folder)
    files = scan(listed, qualified_path(spark, folder))
    files = files.withColumn("file_id", F.xxhash64("path"))
    processed = process_once(files, ledger, run_id, decoder)
    write_run_outputs(spark, processed, out_dir, run_id)
    return processed.select(*INBOX_OUTPUT_COLUMNS)
