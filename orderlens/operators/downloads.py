"""Download side: listings, requests, fetch attempts and their reports.

A download run searches the supplier portal (all orders, or the orders of
requested parts, or the queue of new orders), opens each listed order,
follows its last document link and stores the body.  Here those steps are
tables: parsed result pages (``listing``), split request cells
(``requests``), link lists (``order_links``) and every fetch attempt
(``fetches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import failure_name, strip_ws, success_name
from orderlens.operators.common import count_if, flag_latest, is_2xx

SUCCESS_STATUS = "Sucesso"
FAILURE_PREFIX = "Falha no download: "
SEARCH_MISS = "FALHA NA BUSCA"
GENERAL_SEARCH_MISS = "FALHA NA BUSCA GERAL"
NO_RESULT = "Nenhum resultado encontrado"
ALL_ORDERS_ROUTINE = "Download Todos"
REQUESTED_ROUTINE = "Download Especifico"
PDF_LINK_TEXT = "Pedido em PDF"

REPORT_COLUMNS = ["run_id", "fetch_seq", "file_name", "part_number", "status", "ok", "miss"]


def document_names(fetches: DataFrame) -> DataFrame:
    """Add the trimmed part and the success and failure file names."""
    part = strip_ws(F.col("part_number"))
    return fetches.withColumn("part_number", part).select(
        "*",
        success_name("part_number", "order_label").alias("success_name"),
        failure_name("part_number", "order_label").alias("failure_name"),
    )


def download_outcomes(fetches: DataFrame) -> DataFrame:
    """Every attempt as a report row: file name, status text and ``ok``.

    Success needs a 2xx response (an empty body still counts).  A failure is
    reported under the failure name with ``Falha no download: <reason>``,
    the reason being the error, else the status code, else ``N/A``.
    """
    named = document_names(fetches)
    ok = is_2xx("status_code")
    reason = F.coalesce(
        F.col("error"),
        F.concat(F.lit("Status Code: "), F.coalesce(F.col("status_code").cast("string"), F.lit("N/A"))),
    )
    return named.select(
        "fetch_seq",
        "run_id",
        F.when(ok, F.col("success_name")).otherwise(F.col("failure_name")).alias("file_name"),
        "part_number",
        "order_label",
        F.when(ok, F.lit(SUCCESS_STATUS)).otherwise(F.concat(F.lit(FAILURE_PREFIX), reason)).alias("status"),
        ok.alias("ok"),
        "content",
    )


def successful_downloads(fetches: DataFrame) -> DataFrame:
    return download_outcomes(fetches).where("ok")


def latest_downloads(fetches: DataFrame) -> DataFrame:
    """Successful attempts with ``kept`` = latest of its file name."""
    return flag_latest(successful_downloads(fetches).drop("content"), ["file_name"], "fetch_seq")


def store_downloads(fetches: DataFrame) -> DataFrame:
    """One row per file name: body of the latest successful attempt.

    ``max_by`` is combined map-side, so only one body per name and map task
    crosses the shuffle.
    """
    latest = F.max_by(F.struct("fetch_seq", "content"), F.col("fetch_seq"))
    return (
        successful_downloads(fetches)
        .groupBy("file_name")
        .agg(latest.alias("_b"))
        .select("file_name", "_b.fetch_seq", "_b.content")
    )


def empty_downloads(fetches: DataFrame) -> DataFrame:
    """Successful attempts with a zero-byte body, flagged if their name keeps them."""
    kept = latest_downloads(fetches).select("fetch_seq", "kept")
    empty = successful_downloads(fetches).where(F.length("content") == 0)
    return empty.join(kept, "fetch_seq").select("fetch_seq", "run_id", "file_name", "kept")


def fetch_retries(fetches: DataFrame) -> DataFrame:
    """Orders fetched two or more times, with whether the last attempt worked."""
    ok = is_2xx("status_code")
    return (
        fetches.withColumn("part_number", strip_ws(F.col("part_number")))
        .groupBy("part_number", "order_label")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            count_if(ok).alias("successes"),
            F.min("fetch_seq").alias("first_seq"),
            F.max("fetch_seq").alias("last_seq"),
            F.max_by(ok, F.col("fetch_seq")).alias("final_ok"),
        )
        .where(F.col("attempts") >= 2)
    )


def download_failure_reasons(fetches: DataFrame) -> DataFrame:
    """Failed attempts per run and reason, with the distinct orders behind them."""
    failed = download_outcomes(fetches).where(~F.col("ok"))
    reason = F.substring(F.col("status"), len(FAILURE_PREFIX) + 1, 1 << 30)
    return failed.groupBy("run_id", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("part_number", "order_label").alias("orders"),
    )


def last_pdf_link(order_links: DataFrame) -> DataFrame:
    """Per order, the last link whose text has ``Pedido em PDF`` (case-sensitive)."""
    candidates = order_links.where(F.col("link_text").contains(PDF_LINK_TEXT))
    best = F.max_by(F.struct("link_pos", "url"), F.struct("link_pos", "link_id"))
    return (
        candidates.groupBy("part_number", "order_label")
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("candidates"))
        .select("part_number", "order_label", "_b.link_pos", "_b.url", "candidates")
    )


def listed_orders(listing: DataFrame) -> DataFrame:
    """Distinct (part_number, order_label) pairs of a parsed listing."""
    return listing.select("part_number", "order_label").distinct()


def fetched_orders(fetches: DataFrame) -> DataFrame:
    """Distinct orders with a successful attempt (trimmed part number)."""
    return (
        fetches.where(is_2xx("status_code"))
        .select(strip_ws(F.col("part_number")).alias("part_number"), "order_label")
        .distinct()
    )


def pending_orders(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """The new-order queue: listed orders with no successful attempt yet."""
    return listed_orders(listing).join(fetched_orders(fetches), ["part_number", "order_label"], "left_anti")


def select_orders(listing: DataFrame, requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """The fetch list, in both modes.

    ``todos``: every listed order once.  ``especificos``: listed orders whose
    part was requested (exact, trimmed), each once; when nothing at all was
    requested, the pending queue instead.
    """
    pairs = listed_orders(listing)
    parts = requests.select("part_number").distinct()
    requested = pairs.join(parts, "part_number", "left_semi")
    queue_if_no_request = (
        pending_orders(listing, fetches)
        .withColumn("_k", F.lit(1))
        .join(parts.select(F.lit(1).alias("_k")).limit(1), "_k", "left_anti")
        .drop("_k")
    )
    especificos = requested.unionByName(queue_if_no_request)
    return pairs.select(F.lit("todos").alias("mode"), "part_number", "order_label").unionByName(
        especificos.select(F.lit("especificos").alias("mode"), "part_number", "order_label")
    )


def build_fetch_list(
    runs: DataFrame, listing: DataFrame, requests: DataFrame, fetches: DataFrame, order_links: DataFrame
) -> DataFrame:
    """What each download run has to fetch: every order once, with its last document link.

    Runs for all orders take what their own full searches listed.  Runs for
    requested parts take all listed orders of these parts, or the queue of
    pending orders if no part was requested.  Orders without a document link
    stay in the list.
    """
    searched = listing.where(F.col("search_term").isNull()).join(_runs_of(runs, ALL_ORDERS_ROUTINE), "run_id", "left_semi")
    part_runs = _runs_of(runs, REQUESTED_ROUTINE)
    asked = requests.join(part_runs, "run_id", "left_semi").select("run_id", "part_number").distinct()
    requested = listed_orders(listing).join(asked, "part_number")
    # The list of runs is short: one row per start of the tool.
    without = sorted(r["run_id"] for r in part_runs.join(asked, "run_id", "left_anti").collect())
    queue = pending_orders(listing, fetches).withColumn("run_id", F.explode(F.lit(without).cast("array<bigint>")))
    columns = ["run_id", "part_number", "order_label"]
    orders = searched.select(*columns).distinct().unionByName(requested.select(*columns)).unionByName(queue.select(*columns))
    links = last_pdf_link(order_links).select("part_number", "order_label", "link_pos", "url")
    return orders.join(links, ["part_number", "order_label"], "left").select(*columns, "link_pos", "url")


def unmatched_requests(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """A failed-search row per (run, requested part) that no listing row has."""
    listed_parts = listing.select("part_number").distinct()
    return (
        requests.select("run_id", "part_number")
        .distinct()
        .join(listed_parts, "part_number", "left_anti")
        .select(
            "run_id",
            "part_number",
            F.lit(SEARCH_MISS).alias("file_name"),
            F.lit(NO_RESULT).alias("status"),
            F.lit(False).alias("ok"),
        )
    )


def download_report(outcomes: DataFrame, misses: DataFrame) -> DataFrame:
    """Download outcomes followed by search misses; duplicates are kept."""
    return _as_report(outcomes, miss=False).unionByName(_as_report(misses, miss=True))


def _as_report(df: DataFrame, miss: bool) -> DataFrame:
    fetch_seq = F.col("fetch_seq") if "fetch_seq" in df.columns else F.lit(None).cast("bigint")
    return df.select(
        F.col("run_id").cast("bigint").alias("run_id"),
        fetch_seq.alias("fetch_seq"),
        "file_name",
        "part_number",
        "status",
        F.col("ok").cast("boolean").alias("ok"),
        F.lit(miss).alias("miss"),
    )


def request_coverage(requests: DataFrame, listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per requested part: requests, listed orders and downloaded orders."""
    asked = requests.groupBy("part_number").agg(F.count(F.lit(1)).alias("requests"))
    pairs = listed_orders(listing)
    listed = pairs.groupBy("part_number").agg(F.count(F.lit(1)).alias("listed_orders"))
    downloaded = (
        pairs.join(fetched_orders(fetches), ["part_number", "order_label"], "left_semi")
        .groupBy("part_number")
        .agg(F.count(F.lit(1)).alias("downloaded_orders"))
    )
    return (
        asked.join(listed, "part_number", "left")
        .join(downloaded, "part_number", "left")
        .select(
            "part_number",
            "requests",
            F.coalesce("listed_orders", F.lit(0)).cast("bigint").alias("listed_orders"),
            F.coalesce("downloaded_orders", F.lit(0)).cast("bigint").alias("downloaded_orders"),
        )
    )


def _runs_of(runs: DataFrame, routine: str) -> DataFrame:
    return runs.where(F.col("routine") == routine).select("run_id")


def download_all_orders(runs: DataFrame, listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Report of the all-orders download runs, with a general-miss row for
    runs that fetched nothing and whose full search listed nothing."""
    todo_runs = _runs_of(runs, ALL_ORDERS_ROUTINE)
    outcomes = download_outcomes(fetches).join(todo_runs, "run_id", "left_semi")
    listed_runs = listing.where(F.col("search_term").isNull()).select("run_id").distinct()
    misses = (
        todo_runs.join(fetches.select("run_id").distinct(), "run_id", "left_anti")
        .join(listed_runs, "run_id", "left_anti")
        .select(
            "run_id",
            F.lit(GENERAL_SEARCH_MISS).alias("file_name"),
            F.lit("N/A").alias("part_number"),
            F.lit(NO_RESULT).alias("status"),
            F.lit(False).alias("ok"),
        )
    )
    return download_report(outcomes, misses)


def download_requested_parts(
    runs: DataFrame, requests: DataFrame, listing: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Report of the requested-parts download runs, with a miss row per
    requested part that no listing has."""
    part_runs = _runs_of(runs, REQUESTED_ROUTINE)
    outcomes = download_outcomes(fetches).join(part_runs, "run_id", "left_semi")
    misses = unmatched_requests(requests.join(part_runs, "run_id", "left_semi"), listing)
    return download_report(outcomes, misses)


def download_summary(runs: DataFrame, all_orders: DataFrame, requested: DataFrame) -> DataFrame:
    """Per download run: successes, failures (misses included), attempts, ok, kind."""
    counts = (
        all_orders.unionByName(requested)
        .groupBy("run_id")
        .agg(count_if(F.col("ok")).alias("successes"), count_if(~F.col("ok")).alias("failures"))
    )
    download_runs = runs.where(F.col("routine").isin(ALL_ORDERS_ROUTINE, REQUESTED_ROUTINE))
    return download_runs.join(counts, "run_id", "left").select(
        "run_id",
        F.when(F.col("routine") == REQUESTED_ROUTINE, F.lit("download_especifico"))
        .otherwise(F.lit("download_todos"))
        .alias("kind"),
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        (F.coalesce("successes", F.lit(0)) + F.coalesce("failures", F.lit(0))).cast("bigint").alias("attempts"),
        F.lit(True).alias("ok"),
    )


def drain_order_queue(listing: DataFrame, fetches: DataFrame) -> DataFrame:
    """Work the queue round by round and count the attempts each order used.

    Each round gives every pending order its next attempt, and a 2xx removes
    it, until no pending order has an attempt left.  So an order uses its
    attempts up to the first successful one, or all of them.  Both numbers come
    from aggregations; no rounds are replayed.
    """
    order = ["part_number", "order_label"]
    attempts = fetches.select(
        strip_ws(F.col("part_number")).alias("part_number"),
        "order_label",
        "fetch_seq",
        is_2xx("status_code").alias("ok"),
    )
    removed = attempts.where("ok").groupBy(*order).agg(F.min("fetch_seq").alias("drained_seq"))
    used = attempts.join(removed, order, "left").where("drained_seq IS NULL OR fetch_seq <= drained_seq")
    per_order = used.groupBy(*order).agg(F.count(F.lit(1)).alias("attempts"), F.min("drained_seq").alias("drained_seq"))
    return listed_orders(listing).join(per_order, order, "left").select(
        *order,
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.col("drained_seq").isNotNull().alias("drained"),
        "drained_seq",
    )


def listing_search_coverage(pages: DataFrame, listing: DataFrame) -> DataFrame:
    """Per stored search: pages, page reads, listed rows and distinct orders."""
    page_stats = pages.groupBy("search_id").agg(
        F.min("run_id").alias("run_id"),
        F.min("search_term").alias("search_term"),
        F.count_distinct("page_no").alias("pages"),
        F.count(F.lit(1)).alias("page_reads"),
    )
    listed = listing.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_distinct("part_number", "order_label").alias("orders"),
    )
    return page_stats.join(listed, "search_id", "left").select(
        "search_id",
        "run_id",
        "search_term",
        F.col("pages").cast("bigint"),
        F.col("page_reads").cast("bigint"),
        F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


def report_parts(report: DataFrame) -> DataFrame:
    """Split report rows into the ``Sucesso`` and ``Falhas`` parts."""
    part = F.when(F.col("ok"), F.lit("Sucesso")).otherwise(F.lit("Falhas"))
    return report.withColumn("report_part", part)
