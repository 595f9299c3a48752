"""Idempotent, partition-scoped writers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.documents import TYPE_ORDER
from orderlens.operators.reports import (
    SHEET_NAMES,
    category_view,
    summary_view,
    type_rank,
    with_report_headers,
)
from orderlens.session import is_dir


def run_concurrently(*writes) -> None:
    """Run independent write jobs side by side; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def _write_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism)


def write_runs(
    df: DataFrame,
    path: str,
    partition_cols=("run_id",),
    fmt: str = "parquet",
    sort_cols=(),
    tiebreak=(),
    run: int | None = None,
    **options,
) -> None:
    """Write ``df`` replacing only the partitions present in it.

    Rows are range-partitioned on the partition columns, then ``sort_cols``
    (kept in order inside each file) or ``tiebreak`` columns, into a fixed
    number of writer tasks.  Each output partition is then written by one
    task, or by a few consecutive ones when it is very large (the extra
    columns let the range split a hot key), instead of one file per task and
    partition value; the files of one partition follow each other in key
    order.  The task count is explicit, so small inputs are not merged into
    a single writer.

    With ``run``, ``df`` is all that the run ``run`` has: its folder is
    replaced as a whole, also where partitions or all rows of an earlier
    attempt are gone.  A run that never had rows gets no folder.  One run has few
    partitions, so adaptive execution may choose the number of writers by size.
    """
    writers = [_write_partitions(df)] if run is None else []
    if run is not None:
        path = f"{path}/run_id={run}"
        if df.isEmpty() and not is_dir(df.sparkSession, path):
            return
        df, partition_cols = df.drop("run_id"), [c for c in partition_cols if c != "run_id"]
    keys = [*partition_cols, *sort_cols, *tiebreak]
    clustered = df
    if keys:
        clustered = (
            df.repartitionByRange(*writers, *keys).sortWithinPartitions(*keys).drop(*sort_cols)
        )
    (
        clustered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if run is None else "static")
        .options(**options)
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def write_records(records: DataFrame, path: str, run: int | None = None) -> None:
    """All records and rejections, partitioned by run and document type."""
    write_runs(records, path, ("run_id", "change_type"), tiebreak=("doc_id",), run=run)


def write_report_views(records: DataFrame, path: str, run: int | None = None) -> None:
    """Per run: the summary report and one report per type present.  ``records`` are stored ones.

    CSV with the report titles as header, one folder per sheet and run, rows
    in report order (type order, file name, doc id).  Runs with no records
    write nothing.  With ``run``, all records are of that run and replace its
    earlier reports; a type that it no longer has leaves an empty report.
    """
    recs = records.where(F.col("run_id").isNotNull() & F.col("change_type").isNotNull()).select(
        "*", type_rank().alias("_rank"), F.col("file_name").alias("_file"), F.col("doc_id").alias("_doc")
    )
    views = [("SUMMARY", None, summary_view(recs))] + [
        # A plain filter, which reads only that type's partitions of stored records.
        (t, t, category_view(recs.where(F.col("change_type") == t), t))
        for t in TYPE_ORDER
    ]

    def write(view_spec) -> None:
        key, change_type, view = view_spec
        titled = with_report_headers(view, change_type).drop("doc_id")
        write_runs(
            titled,
            f"{path}/{SHEET_NAMES[key]}",
            ("run_id",),
            fmt="csv",
            sort_cols=("_rank", "_file", "_doc"),
            run=run,
            header="true",
        )

    # The views are independent jobs; running them side by side overlaps
    # their per-partition commits, which dominate when runs are many.
    run_concurrently(*[lambda v=v: write(v) for v in views])


def append_ledger(rows: DataFrame, path: str, run: int | None = None) -> None:
    """Add a run's newly filed routes; rewriting the same run replaces them."""
    write_runs(rows, path, ("run_id",), tiebreak=("file_name",), run=run)


def append_run_log(rows: DataFrame, path: str, run: int | None = None) -> None:
    """Run-log rows as ``;``-separated text with a header, one folder per run."""
    write_runs(rows, path, ("run_id",), fmt="csv", run=run, header="true", sep=";")


def write_quarantine(rows: DataFrame, path: str) -> None:
    write_runs(rows, path, ("run_id",))


def store_bodies(stored: DataFrame, path: str) -> None:
    """Keep each file name's body; a rewrite of the store replaces it."""
    stored.write.mode("overwrite").parquet(path)
