"""Routing, the archive ledger and per-run outcome accounting.

A processed document is filed under ``<site>/Processados``; a rejected one
under ``<site>/Nao Processados``; an undecodable one under
``Falha_Extracao/Nao Processados``.  A name already filed in the same
folder and status by an earlier run is *existing* (its content is not
compared).  The ledger is a table keyed by (folder, status, file name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.common import count_if
from orderlens.operators.documents import RECORD_COLUMNS, route_columns

FAILED_FOLDER = "Falha_Extracao"
DONE = "Processados"
NOT_DONE = "Nao Processados"
ARCHIVE_KEY = ["folder", "status", "file_name"]
# Ledger entries rank after any document of the same run.
_LEDGER_DOC_ID = (1 << 63) - 1


def route_documents(parsed: DataFrame) -> DataFrame:
    """Folder, status and ``folder/status`` route of every parsed document."""
    routes = route_columns()
    return parsed.select(
        "*", routes["folder"].alias("folder"), routes["status"].alias("status")
    ).withColumn("route", F.concat_ws("/", "folder", "status"))


def ledger_keys(ledger: DataFrame) -> DataFrame:
    """Archive ledger rows as (folder, status, file_name, run_id)."""
    return ledger.select(F.col("site").alias("folder"), "status", "file_name", "run_id")


def mark_existing(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Flags against the ledger only: existing, failed, success.

    ``existing``: the same (folder, status, file_name), compared exactly, was
    filed by a smaller run.  Ledger copies are combined before the join.
    """
    first = ledger_keys(ledger).groupBy(*ARCHIVE_KEY).agg(F.min("run_id").alias("_first_run"))
    joined = routed.join(first, ARCHIVE_KEY, "left")
    existing = F.coalesce(F.col("_first_run") < F.col("run_id"), F.lit(False))
    failed = F.col("reject_reason").isNotNull()
    return joined.select(
        "*",
        existing.alias("existing"),
        failed.alias("failed"),
        (~failed & ~existing).alias("success"),
    ).drop("_first_run")


def process_documents(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Outcome flags of picked-up documents against the ledger and each other.

    ``existing`` is true when the same key was filed by the ledger under a
    smaller run, or is the route of another document with a smaller run (or
    the same run and a smaller ``doc_id``).  The earliest filing per key is
    found with one map-side-combined ``min`` over (run_id, doc_id), so hot
    keys do not concentrate in one task; the result does not depend on row
    order or partitioning.
    """
    docs = routed.where(F.col("run_id").isNotNull())
    order = F.struct(F.col("run_id"), F.col("doc_id"))
    filings = docs.select(*ARCHIVE_KEY, order.alias("_t")).unionByName(
        ledger_keys(ledger).select(
            *ARCHIVE_KEY,
            F.struct(F.col("run_id"), F.lit(_LEDGER_DOC_ID).alias("doc_id")).alias("_t"),
        )
    )
    first = filings.groupBy(*ARCHIVE_KEY).agg(F.min("_t").alias("_first"))
    joined = docs.join(first, ARCHIVE_KEY, "left")
    existing = F.coalesce(F.col("_first") < order, F.lit(False))
    failed = F.col("reject_reason").isNotNull()
    return joined.select(
        "*",
        failed.alias("failed"),
        existing.alias("existing"),
        (~failed & ~existing).alias("success"),
    ).drop("_first")


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Per run: names that succeeded, failed or were existing; total; ok.

    Flags are first combined per (run, file name): existing if any document
    is existing, failed if any failed, success if any succeeded and the name
    is not existing.
    """
    per_name = outcomes.groupBy("run_id", "file_name").agg(
        F.max("existing").alias("existing"),
        F.max("failed").alias("failed"),
        F.max("success").alias("success"),
    )
    return (
        per_name.groupBy("run_id")
        .agg(
            count_if(F.col("success") & ~F.col("existing")).alias("successes"),
            count_if(F.col("failed")).alias("failures"),
            count_if(F.col("existing")).alias("existing"),
            F.count(F.lit(1)).alias("total"),
        )
        .withColumn("ok", F.col("failures") == 0)
    )


def filings(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every time a name was put into a place of the archive: by a document, or by a ledger row.

    Exact copies of ledger rows are one filing.  Documents that no run has
    picked up are left out.
    """
    no_time = F.lit(None).cast(ledger.schema["filed_at"].dataType)
    docs = routed.where(F.col("run_id").isNotNull()).select(*ARCHIVE_KEY, "run_id", "doc_id", no_time.alias("filed_at"))
    entries = ledger.select(F.col("site").alias("folder"), "status", "file_name", "run_id", F.lit(None).cast("long").alias("doc_id"), "filed_at")
    return docs.unionByName(entries.distinct())


def ledger_state(filings: DataFrame) -> DataFrame:
    """The ledger after all filings: one row per key.

    ``first_run_id`` is the smallest run of any filing; ``from_docs`` is true
    when no ledger row of the key has a run at or below it.
    """
    merged = filings.groupBy(*ARCHIVE_KEY).agg(
        F.min("run_id").alias("first_run_id"),
        F.min(F.when(F.col("doc_id").isNull(), F.col("run_id"))).alias("_first_ledger_run"),
        F.count(F.lit(1)).alias("filings"),
    )
    from_docs = F.col("_first_ledger_run").isNull() | (F.col("_first_ledger_run") > F.col("first_run_id"))
    return merged.select(*ARCHIVE_KEY, "first_run_id", from_docs.alias("from_docs"), "filings")


def archive_merge(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger after filing these documents, without storing it."""
    return ledger_state(filings(routed, ledger))


def new_ledger_rows(outcomes: DataFrame) -> DataFrame:
    """Routes this run files for the first time (not existing), as ledger rows."""
    return outcomes.where(~F.col("existing")).select(
        "run_id", F.col("folder").alias("site"), "status", "file_name"
    ).distinct()


def rejected_documents(routed: DataFrame) -> DataFrame:
    """Quarantine list: documents that yield no record, with reason and route."""
    return routed.where(F.col("reject_reason").isNotNull()).select(
        "doc_id", "run_id", "file_name", "reject_reason", "folder", "status"
    )


def ledger_conflicts(ledger: DataFrame) -> DataFrame:
    """File names the archive holds in several folders/statuses or from several runs."""
    row = F.struct(*[F.col(c) for c in ledger.columns])
    return (
        ledger.groupBy("file_name")
        .agg(
            F.count_distinct("site", "status").alias("placements"),
            F.count_distinct("run_id").alias("runs"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(row).alias("_distinct_rows"),
        )
        .where((F.col("placements") > 1) | (F.col("runs") > 1))
        .select(
            "file_name",
            "placements",
            "runs",
            "row_count",
            (F.col("row_count") - F.col("_distinct_rows")).alias("copies"),
        )
    )


def retry_rejected(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """What the unprocessed files of the archive yield when they are read again.

    ``routed`` are the parsed documents with their routes.  One row per folder
    and file name that the ledger has as not processed, with the record and
    route of the last delivered document of that name (``doc_id`` is NULL and
    the place unchanged where there is none).  ``recovered``: it is a record
    now.  ``existing``: the ledger has that name in the new place already.
    """
    files = ledger.where(F.col("status") == NOT_DONE).select(F.col("site").alias("old_site"), "file_name").distinct()
    read = F.struct(*[c for c in RECORD_COLUMNS if c != "file_name"], F.col("folder").alias("new_site"), F.col("status").alias("new_status"))
    # Records are narrow and combined before the shuffle, so neither texts nor hot names travel.
    last = routed.groupBy("file_name").agg(F.max_by(read, F.struct("received_at", "doc_id")).alias("_read"))
    found = files.join(last, "file_name", "left").select("old_site", "file_name", "_read.*")
    placed = found.withColumns(
        {
            "recovered": F.col("change_type").isNotNull(),
            "new_site": F.coalesce("new_site", "old_site"),
            "new_status": F.coalesce("new_status", F.lit(NOT_DONE)),
        }
    )
    filed = ledger.select(F.col("site").alias("new_site"), F.col("status").alias("new_status"), "file_name").distinct()
    existing = F.col("recovered") & F.coalesce("_filed", F.lit(False))
    return (
        placed.join(filed.withColumn("_filed", F.lit(True)), ["new_site", "new_status", "file_name"], "left")
        .withColumn("existing", existing)
        .drop("_filed")
    )
