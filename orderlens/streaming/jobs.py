"""Streaming jobs over order documents, inbox files and download attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators import downloads as dl
from orderlens.operators.documents import order_records, parse_documents
from orderlens.operators.insights import outcome
from orderlens.plans.inbox import INBOX_OUTPUT_COLUMNS, default_run_id, process_once, write_run_outputs
from orderlens.session import is_dir, job_dir
from orderlens.sources.inbox import DEFAULT_INBOX, scan_documents
from orderlens.sources.tables import read_table, table_path, table_schema

# Stored bytes that one batch of a stream takes at most, though always one file.
BATCH_BYTES = 1 << 30
STREAM_RECORD_COLUMNS = ["doc_id", "run_id", "file_name", "site", "order_code", "change_type", "reject_reason"]


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a stored table as a stream of new files, with its fixed schema.

    A table stored as a folder is watched directly; a single file is picked
    out of its parent folder by name.  Files are taken oldest first.  A batch
    takes all that wait, up to ``BATCH_BYTES`` or ``max_files``: every batch has
    fixed costs, so their number must not follow the number of files.
    """
    reader = spark.readStream.schema(table_schema(spark, base_dir, name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = table_path(base_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- order records -----------------------------------------------------------


def start_order_records(docs: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Extract records from a stream of documents into ``out``.

    Records go to ``out/records``, rejections to ``out/quarantine``, each in
    a ``batch=<id>`` folder that a replay of the batch overwrites.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = order_records(parse_documents(batch)).persist()
        _overwrite(recs.where(F.col("change_type").isNotNull()), f"{out}/records/batch={batch_id}")
        _overwrite(recs.where(F.col("reject_reason").isNotNull()), f"{out}/quarantine/batch={batch_id}")
        recs.unpersist()

    writer = docs.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_order_records(spark: SparkSession, out: str, schema) -> DataFrame:
    parts = []
    for sub in ("records", "quarantine"):
        if is_dir(spark, f"{out}/{sub}"):
            parts.append(spark.read.schema(schema).parquet(f"{out}/{sub}"))
    if not parts:
        return spark.createDataFrame([], schema)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def order_records_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Records of ``order_docs`` extracted as a stream; returns everything stored so far."""
    out = job_dir(spark, "order_records_stream", base_dir)
    docs = stream_table(spark, base_dir, "order_docs", max_files)
    _run(start_order_records(docs, f"{out}/data", f"{out}/checkpoint"))
    schema = order_records(parse_documents(read_table(spark, base_dir, "order_docs"))).schema
    return read_order_records(spark, f"{out}/data", schema).select(*STREAM_RECORD_COLUMNS)


# --- daily outcome counts ----------------------------------------------------


def daily_outcome_counts(docs: DataFrame) -> DataFrame:
    """Running document counts per arrival day and outcome (no lateness limit)."""
    parsed = parse_documents(docs)
    return parsed.groupBy(F.to_date("received_at").alias("arrival_day"), outcome().alias("outcome")).agg(
        F.count(F.lit(1)).alias("documents")
    )


def start_daily_outcomes(docs: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Keep ``out`` equal to the complete table of counts after every batch.

    The state holds one count per (day, outcome); late rows update earlier
    days.  Each batch rewrites the small result table whole.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch, out)

    return (
        daily_outcome_counts(docs)
        .writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def daily_outcomes_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Daily outcome counts kept current while documents stream in."""
    out = job_dir(spark, "daily_outcomes_stream", base_dir)
    docs = stream_table(spark, base_dir, "order_docs", max_files)
    _run(start_daily_outcomes(docs, f"{out}/counts", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/counts").select("arrival_day", "outcome", "documents")


# --- fetch outcomes and the body store ----------------------------------------


def start_fetch_outcomes(fetches: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append report rows and successful bodies per batch.

    The body store is an append-only log of successful fetches; the current
    body of a name is its largest ``fetch_seq`` (see ``current_store``), so
    an upsert never rewrites earlier batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        outcomes = dl.download_outcomes(batch).persist()
        _overwrite(outcomes.drop("content", "order_label"), f"{out}/report/batch={batch_id}")
        _overwrite(
            outcomes.where("ok").select("file_name", "fetch_seq", "content"), f"{out}/store_log/batch={batch_id}"
        )
        outcomes.unpersist()

    return (
        fetches.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_store(store_log: DataFrame) -> DataFrame:
    """Latest body per file name from the store log (combined map-side)."""
    best = F.max_by(F.struct("fetch_seq", "content"), F.col("fetch_seq"))
    return store_log.groupBy("file_name").agg(best.alias("_b")).select("file_name", "_b.fetch_seq", "_b.content")


def fetch_outcomes_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Stream download attempts into report rows and the body store; returns the store."""
    out = job_dir(spark, "fetch_outcomes_stream", base_dir)
    fetches = stream_table(spark, base_dir, "fetches", max_files)
    _run(start_fetch_outcomes(fetches, f"{out}/data", f"{out}/checkpoint"))
    log_path = f"{out}/data/store_log"
    if not is_dir(spark, log_path):
        return spark.createDataFrame([], "file_name string, fetch_seq bigint")
    return current_store(spark.read.parquet(log_path)).select("file_name", "fetch_seq")


# --- inbox processing -----------------------------------------------------------


def start_inbox(
    spark: SparkSession,
    files: DataFrame,
    ledger: DataFrame,
    out: str,
    checkpoint: str,
    first_run: int,
    folder: str = DEFAULT_INBOX,
) -> StreamingQuery:
    """Process each batch of arriving inbox files as run ``first_run + batch_id``.

    Existing files are decided against the given ledger plus the routes this
    stream filed in earlier runs.  Outputs are partitioned by run, so a
    replayed batch rewrites only its own run.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = first_run + batch_id
        listed = scan_documents(batch, folder)
        filed = ledger
        ledger_dir = f"{out}/ledger"
        if is_dir(spark, ledger_dir):
            own = spark.read.parquet(ledger_dir).select("run_id", "site", "status", "file_name")
            filed = ledger.select("run_id", "site", "status", "file_name").unionByName(
                own.withColumn("run_id", F.col("run_id").cast("bigint"))
            )
        write_run_outputs(spark, process_once(listed, filed, run), out, run)

    return (
        files.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def kept_first_run(spark: SparkSession, ledger: DataFrame, folder: str, checkpoint: str) -> int:
    """The run number of the stream's first batch, fixed in ``folder`` for as long as its checkpoint lasts.

    A replayed batch so keeps its number, also after the ledger has grown.
    """
    if not (is_dir(spark, checkpoint) and is_dir(spark, folder)):
        spark.range(1).select(F.lit(default_run_id(ledger)).cast("long").alias("run_id")).write.mode("overwrite").parquet(folder)
    return spark.read.schema("run_id long").parquet(folder).first()["run_id"]


def process_inbox_stream(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Inbox files processed incrementally, one run per batch; returns all outcomes."""
    out = job_dir(spark, "process_inbox_stream", base_dir)
    ledger = read_table(spark, base_dir, "archive_ledger")
    first_run = kept_first_run(spark, ledger, f"{out}/first_run", f"{out}/checkpoint")
    files = stream_table(spark, base_dir, "inbox_files", max_files)
    _run(start_inbox(spark, files, ledger, f"{out}/data", f"{out}/checkpoint", first_run))
    records = f"{out}/data/records"
    if not is_dir(spark, records):
        return spark.createDataFrame([], _inbox_schema())
    return spark.read.parquet(records).select(*INBOX_OUTPUT_COLUMNS)


def _inbox_schema() -> str:
    return (
        "file_name string, folder string, status string, change_type string, reject_reason string, "
        "success boolean, failed boolean, existing boolean"
    )
