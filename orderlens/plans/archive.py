"""Processing jobs: route and file documents, account for runs, write reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import archive, runs as run_ops
from orderlens.operators.documents import RECORD_COLUMNS, order_records, where_derived
from orderlens.operators.reports import categories_present
from orderlens.plans.documents import parsed_docs
from orderlens.plans.downloads import all_download_reports
from orderlens.plans.inbox import default_run_id
from orderlens.session import job_dir, new_job_dir, store
from orderlens.sinks.keyed import KeyedTable
from orderlens.sinks.writers import (
    append_ledger,
    append_run_log,
    run_concurrently,
    write_records,
    write_report_views,
    write_runs,
)
from orderlens.sources.tables import read_table

OUTCOME_COLUMNS = [
    "doc_id",
    "run_id",
    "file_name",
    "folder",
    "status",
    "change_type",
    "reject_reason",
    "success",
    "failed",
    "existing",
]


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_ledger")


def outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes of picked-up documents with their outcome flags.

    The flags compare every route with all others, so the routes are stored
    first and each text is parsed once.
    """
    routed = archive.route_documents(parsed_docs(spark, base_dir)).where(F.col("run_id").isNotNull())
    routes = store(routed.select("doc_id", "run_id", "file_name", "folder", "status", "reject_reason"), "routes")
    return archive.process_documents(routes, ledger(spark, base_dir))


def mark_existing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Existing / failed / success flags of picked-up documents against the ledger."""
    routed = archive.route_documents(parsed_docs(spark, base_dir)).where(F.col("run_id").isNotNull())
    return archive.mark_existing(routed, ledger(spark, base_dir)).select("doc_id", "existing", "failed", "success")


def _written(spark: SparkSession, df: DataFrame, path: str, writer) -> DataFrame:
    """Write ``df`` with ``writer`` and read it back with the same schema."""
    writer(df, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def process_order_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Process every picked-up document: classify, extract, route, file, account.

    Writes, under the job folder: all records (partitioned by run and type),
    each run's summary and per-type reports,
    the newly filed ledger routes, one run-summary row per run and the run
    log.  Every write replaces only the runs it covers, so a rerun over the
    same input changes nothing.
    """
    out = new_job_dir(spark, "process_order_docs", base_dir)
    routed = archive.route_documents(parsed_docs(spark, base_dir)).where(F.col("run_id").isNotNull())
    # The documents are parsed once: the routed records are stored, and the
    # flags (which compare every route with all others) read the stored table.
    stored = _written(spark, routed.select(*RECORD_COLUMNS, "folder", "status"), f"{out}/records", write_records)
    flagged = archive.process_documents(stored, ledger(spark, base_dir))
    summary = archive.run_summary(flagged)
    runs = read_table(spark, base_dir, "runs")
    items = run_ops.run_items(runs, summary, spark.createDataFrame([], _REPORT_SCHEMA))
    # The outputs only read the stored records, so they are written side by side.
    run_concurrently(
        lambda: write_report_views(stored, f"{out}/reports"),
        lambda: append_ledger(archive.new_ledger_rows(flagged), f"{out}/ledger"),
        lambda: write_runs(summary, f"{out}/run_summary"),
        lambda: append_run_log(run_ops.run_log(items), f"{out}/run_log"),
    )
    return flagged.select(*OUTCOME_COLUMNS)


_REPORT_SCHEMA = "run_id bigint, fetch_seq bigint, file_name string, part_number string, status string, ok boolean, miss boolean"


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per processing run: successes, failures, existing, distinct files, ok."""
    return archive.run_summary(outcomes(spark, base_dir))


def file_documents(routed: DataFrame, ledger: DataFrame, path: str) -> DataFrame:
    """Merge filings into the archive table at ``path`` and return the ledger that it makes up.

    The table is keyed by folder, status and file name.  Only filings that it
    doesn't have yet are added, to the buckets of their keys, so filing the same
    documents again changes nothing.  Buckets with many small files are
    gathered now and then.  Source documents are never touched.
    """
    new = archive.filings(routed, ledger)
    table = KeyedTable(routed.sparkSession, path, new.schema, archive.ARCHIVE_KEY, new.columns)
    table.add(new)
    table.compact()
    return archive.ledger_state(table.read())


def archive_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive ledger merged with this table's routes, one row per folder, status and file name."""
    routed = archive.route_documents(parsed_docs(spark, base_dir))
    return file_documents(routed, ledger(spark, base_dir), job_dir(spark, "archive_documents", base_dir))


def export_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each run's summary and per-type reports; return rows per run and type."""
    parsed = order_records(parsed_docs(spark, base_dir))
    # Nine reports read the records, so the texts are parsed once and the records stored.
    records = store(where_derived(parsed, F.col("run_id").isNotNull() & F.col("change_type").isNotNull()), "records")
    out = new_job_dir(spark, "export_reports", base_dir)
    write_report_views(records, out)
    present = categories_present(records)
    counts = records.groupBy("run_id", "change_type").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(present, ["run_id", "change_type"], "left_semi")


def retry_archived(routed: DataFrame, ledger: DataFrame, path: str) -> DataFrame:
    """Read the archive's unprocessed files again; report and file those that now yield a record.

    The retry is a run of its own, one above the last in the ledger.  Reports
    of the recovered files go to ``path``/reports, and their new places to the
    table at ``path``/ledger, which takes a name once per place: neither names
    that the ledger has there already nor those of an earlier retry are filed again.
    """
    spark = routed.sparkSession
    run = default_run_id(ledger)
    retried = store(archive.retry_rejected(routed, ledger), "retried")
    recovered = retried.where("recovered").withColumn("run_id", F.lit(run).cast(ledger.schema["run_id"].dataType))
    # A name that lay in two folders is one document.
    write_report_views(recovered.dropDuplicates(["doc_id", "file_name"]), f"{path}/reports", run)
    new = recovered.where(~F.col("existing")).select(
        F.col("new_site").alias("folder"), F.col("new_status").alias("status"), "file_name", "run_id"
    )
    KeyedTable(spark, f"{path}/ledger", new.schema, archive.ARCHIVE_KEY, archive.ARCHIVE_KEY).add(new)
    return retried


def retry_rejected_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every unprocessed file of the archive under the current rules."""
    routed = archive.route_documents(parsed_docs(spark, base_dir))
    retried = retry_archived(routed, ledger(spark, base_dir), job_dir(spark, "retry_rejected_documents", base_dir))
    return retried.select(
        F.col("old_site").alias("site"), "file_name", "doc_id", "change_type", "reject_reason", "recovered", "new_site", "new_status", "existing"
    )


def ledger_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """File names the archive holds in several places or from several runs."""
    return archive.ledger_conflicts(ledger(spark, base_dir))


def run_items(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "runs")
    summary = archive.run_summary(outcomes(spark, base_dir))
    return run_ops.run_items(runs, summary, all_download_reports(spark, base_dir))


def run_log_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run-log rows for every run that handled items; appended as ``;`` text."""
    log = run_ops.run_log(run_items(spark, base_dir))
    append_run_log(log, new_job_dir(spark, "run_log", base_dir))
    return log


def run_notification_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status words and subject line of each run with items."""
    return run_ops.notification_status(run_items(spark, base_dir))


def run_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success flag, item count and closing message of every run, also of those that found nothing."""
    return run_ops.run_results(read_table(spark, base_dir, "runs"), run_items(spark, base_dir))


# Expected-result SQL (DuckDB dialect) for ``ledger_conflicts``.
LEDGER_CONFLICTS_SQL = """
SELECT file_name,
       count(DISTINCT (site, status)) AS placements,
       count(DISTINCT run_id) AS runs,
       count(*) AS row_count,
       count(*) - count(DISTINCT (run_id, site, status, file_name, filed_at)) AS copies
FROM archive_ledger
GROUP BY file_name
HAVING count(DISTINCT (site, status)) > 1 OR count(DISTINCT run_id) > 1
"""
