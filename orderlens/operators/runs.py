"""Run accounting: run numbers, elapsed time, the run log and notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROCESSING_ROUTINE = "Processamento"
ALL_ORDERS_ROUTINE = "Download Todos"
REQUESTED_ROUTINE = "Download Especifico"

# Assumed manual effort per item and the fixed robot time per run, in seconds.
MANUAL_SECONDS_PER_ITEM = 90
BOT_SECONDS_PER_RUN = 45
LATE_MINUTES = 7 * 24 * 60

# Notification titles per routine.
TITLES = {
    PROCESSING_ROUTINE: "Processamento de PDFs",
    REQUESTED_ROUTINE: "Download de Pedidos Específicos",
    ALL_ORDERS_ROUTINE: "Download de Todos os Pedidos",
}


def next_run_id(runs: DataFrame) -> DataFrame:
    """One row: the largest run_id plus one, or 1 for an empty log."""
    return runs.agg((F.coalesce(F.max("run_id"), F.lit(0)) + 1).cast("bigint").alias("next_run_id"))


def _micros_between(start: str, end: str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (wall-clock, no time zone)."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")


def run_elapsed(runs: DataFrame) -> DataFrame:
    """Whole seconds each run took (floor); NULL and ``died`` when it never finished."""
    micros = _micros_between("started_at", "finished_at")
    return runs.select(
        "run_id",
        "routine",
        F.floor(micros / 1_000_000).cast("bigint").alias("elapsed_seconds"),
        F.col("finished_at").isNull().alias("died"),
        "stopped",
    )


def decode_failures_by_run(docs: DataFrame) -> DataFrame:
    """Per processing run: documents, undecodable ones and their share."""
    return (
        docs.where(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_if(F.col("text").isNull()).cast("bigint").alias("undecodable"),
        )
        .withColumn("share", (F.col("undecodable") / F.col("documents")).cast("double"))
    )


def inbox_arrival_lag(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: how long its documents waited in the inbox before the run started.

    ``runs`` has one small row per run; the join lets the planner broadcast
    it when its measured size allows, and the wait is aggregated map-side.
    """
    lag = F.floor(_micros_between("received_at", "started_at") / 60_000_000).cast("bigint")
    joined = docs.where(F.col("run_id").isNotNull()).select("run_id", "received_at").join(
        runs.select("run_id", "started_at"), "run_id"
    )
    return (
        joined.withColumn("lag", lag)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.min("received_at").alias("min_received_at"),
            F.max("received_at").alias("max_received_at"),
            F.max("lag").alias("max_lag_minutes"),
            F.count_if(F.col("lag") > LATE_MINUTES).cast("bigint").alias("late"),
        )
    )


def run_items(runs: DataFrame, processing_summary: DataFrame, download_report: DataFrame) -> DataFrame:
    """Items each run handled: processing runs count distinct files, download
    runs their report rows.  Also carries the success/failure/existing counts."""
    processing = runs.where(F.col("routine").contains(PROCESSING_ROUTINE)).join(
        processing_summary.select(
            "run_id",
            F.col("total").alias("items"),
            "successes",
            "failures",
            "existing",
        ),
        "run_id",
    )
    download_counts = download_report.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("ok")).cast("bigint").alias("successes"),
        F.count_if(~F.col("ok")).cast("bigint").alias("failures"),
        F.lit(0).cast("bigint").alias("existing"),
    )
    downloads = runs.where(F.col("routine").isin(ALL_ORDERS_ROUTINE, REQUESTED_ROUTINE)).join(
        download_counts, "run_id"
    )
    return processing.unionByName(downloads).where(F.col("items") > 0)


def run_log(
    items: DataFrame,
    manual_seconds_per_item: int = MANUAL_SECONDS_PER_ITEM,
    bot_seconds: int = BOT_SECONDS_PER_RUN,
) -> DataFrame:
    """One run-log row per run with items: assumed manual and fixed bot seconds.

    Processing and download routines are credited ``manual_seconds_per_item``
    per item; every run is logged with the same ``bot_seconds``.
    """
    manual = F.when(
        F.col("routine").contains("Processamento") | F.col("routine").contains("Download"),
        F.col("items") * manual_seconds_per_item,
    ).otherwise(F.lit(0))
    return items.select(
        "run_id",
        "user_name",
        "routine",
        F.col("started_at").alias("run_ts"),
        F.col("items").cast("bigint").alias("items"),
        manual.cast("bigint").alias("manual_seconds"),
        F.lit(bot_seconds).cast("bigint").alias("bot_seconds"),
    )


def notification_status(items: DataFrame) -> DataFrame:
    """Status words and subject line telling the user how each run ended."""
    processing = F.col("routine") == PROCESSING_ROUTINE
    status = F.concat_ws(
        "/",
        F.when(F.col("successes") > 0, F.lit("SUCESSO")),
        F.when(processing & (F.col("existing") > 0), F.lit("AVISO")),
        F.when(F.col("failures") > 0, F.lit("FALHA")),
    )
    title = F.coalesce(
        *[F.when(F.col("routine") == k, F.lit(v)) for k, v in TITLES.items()], F.col("routine")
    )
    subject = F.concat_ws(" - ", title, status, F.date_format("started_at", "dd/MM/yyyy"))
    return items.select("run_id", status.alias("status"), subject.alias("subject"))


def run_results(runs: DataFrame, items: DataFrame) -> DataFrame:
    """How every run ended, as its user reads it; ``items`` as from ``run_items``.

    A processing run is ``ok`` without failures, a download run unless it was
    stopped.  Runs of other routines have no items, no flag and no message.
    """
    processing = F.col("routine") == PROCESSING_ROUTINE
    download = F.col("routine").isin(ALL_ORDERS_ROUTINE, REQUESTED_ROUTINE)
    stopped = F.coalesce("stopped", F.lit(False))
    none = F.col("items") == 0
    counts = F.format_string(
        "Processamento concluído. Sucesso: %d, Falha: %d, Existentes: %d.", "successes", "failures", "existing"
    )
    message = (
        F.when((processing | download) & stopped, F.lit("Automação interrompida pelo usuário."))
        .when(processing & none, F.lit("Nenhum arquivo PDF encontrado para processar."))
        .when(processing, counts)
        .when(download & none, F.lit("Nenhum pedido encontrado para download com os critérios informados."))
        .when(download, F.lit("Download de arquivos concluído!"))
    )
    known = items.where(processing | download).select("run_id", "items", "successes", "failures", "existing")
    found = runs.join(known, "run_id", "left").fillna(0, ["items", "successes", "failures", "existing"])
    ok = F.when(processing, F.col("failures") == 0).when(download, ~stopped)
    return found.select("run_id", ok.alias("ok"), F.col("items").cast("bigint").alias("items"), message.alias("message"))
