"""Download jobs over listings, requests, links and fetch attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import downloads as dl
from orderlens.operators.documents import RECORD_COLUMNS, order_records, parse_documents
from orderlens.operators.archive import route_documents
from orderlens.session import job_dir, new_job_dir, store
from orderlens.sinks.writers import store_bodies, write_records, write_report_views, write_runs
from orderlens.sources.inbox import decode_documents
from orderlens.sources.listing import parse_listing as parse_pages
from orderlens.sources.requests import cells_without_parts, load_part_requests as split_requests
from orderlens.sources.tables import read_table
from orderlens.functions.text import WS_CHARS


def fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetches")


def listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_pages(read_table(spark, base_dir, "listing_pages"))


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_requests(read_table(spark, base_dir, "request_sheets"))


def parse_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order listed on the stored portal result pages."""
    return listing(spark, base_dir)


def load_part_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per part number typed into the request sheets."""
    return requests(spark, base_dir)


def request_cells_without_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request cells that yield no part number."""
    return cells_without_parts(read_table(spark, base_dir, "request_sheets"))


def document_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success and failure file names of every download attempt."""
    return dl.document_names(fetches(spark, base_dir)).select("fetch_seq", "success_name", "failure_name")


def download_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every download attempt as a report row."""
    return dl.download_outcomes(fetches(spark, base_dir)).select(
        "fetch_seq", "run_id", "file_name", "part_number", "status", "ok"
    )


def latest_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful attempts, flagged when they are the latest of their file name."""
    return dl.latest_downloads(fetches(spark, base_dir)).select("fetch_seq", "file_name", "kept")


def store_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest successful body per file name, written to the download store."""
    stored = dl.store_downloads(fetches(spark, base_dir))
    path = job_dir(spark, "download_store", base_dir)
    store_bodies(stored, path)
    return spark.read.schema(stored.schema).parquet(path)


def empty_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful downloads with an empty body."""
    return dl.empty_downloads(fetches(spark, base_dir))


def fetch_retries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders fetched more than once and whether the last attempt worked."""
    return dl.fetch_retries(fetches(spark, base_dir))


def download_failure_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed downloads per run and reason."""
    return dl.download_failure_reasons(fetches(spark, base_dir))


def last_pdf_link(spark: SparkSession, base_dir: str) -> DataFrame:
    """The document link each order's download follows."""
    return dl.last_pdf_link(read_table(spark, base_dir, "order_links"))


def select_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fetch list in both modes (all orders; requested parts or the queue)."""
    return dl.select_orders(listing(spark, base_dir), requests(spark, base_dir), fetches(spark, base_dir))


def unmatched_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested parts the portal listing does not hold."""
    return dl.unmatched_requests(requests(spark, base_dir), listing(spark, base_dir))


def pending_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed orders not yet downloaded successfully."""
    return dl.pending_orders(listing(spark, base_dir), fetches(spark, base_dir))


def download_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """All download outcomes followed by all failed part searches."""
    outcomes = dl.download_outcomes(fetches(spark, base_dir))
    misses = dl.unmatched_requests(requests(spark, base_dir), listing(spark, base_dir))
    return dl.download_report(outcomes, misses)


def request_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per requested part: requests, listed orders, downloaded orders."""
    return dl.request_coverage(requests(spark, base_dir), listing(spark, base_dir), fetches(spark, base_dir))


def _runs(spark, base_dir):
    return read_table(spark, base_dir, "runs")


def build_fetch_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders that each download run has to fetch, with their last document links."""
    return _fetch_list(spark, base_dir, _runs(spark, base_dir))


def _fetch_list(spark: SparkSession, base_dir: str, runs: DataFrame) -> DataFrame:
    links = read_table(spark, base_dir, "order_links")
    return dl.build_fetch_list(runs, listing(spark, base_dir), requests(spark, base_dir), fetches(spark, base_dir), links)


def download_all_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report of the all-orders download runs, with general search misses.

    Also writes, under the job folder, what these runs had to fetch, the report
    parts, the body store and a summary of every run.
    """
    runs = _runs(spark, base_dir).where(F.col("routine") == dl.ALL_ORDERS_ROUTINE)
    report = dl.download_all_orders(runs, listing(spark, base_dir), fetches(spark, base_dir))
    return _write_download_runs(spark, base_dir, "download_all_orders", runs, report)


def download_requested_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report of the requested-parts download runs, with a miss per unlisted part.

    Writes the same tables as the job for all orders.
    """
    runs = _runs(spark, base_dir).where(F.col("routine") == dl.REQUESTED_ROUTINE)
    report = dl.download_requested_parts(runs, requests(spark, base_dir), listing(spark, base_dir), fetches(spark, base_dir))
    return _write_download_runs(spark, base_dir, "download_requested_parts", runs, report)


def _write_download_runs(spark: SparkSession, base_dir: str, job: str, runs: DataFrame, report: DataFrame) -> DataFrame:
    out = new_job_dir(spark, job, base_dir)
    report = store(report, "download-report")
    write_runs(_fetch_list(spark, base_dir, runs), f"{out}/fetch_list", tiebreak=("part_number", "order_label"))
    write_runs(_report_sheets(report), f"{out}/report", ("run_id", "report_part"), fmt="csv", header="true")
    store_bodies(dl.store_downloads(fetches(spark, base_dir).join(runs, "run_id", "left_semi")), f"{out}/store")
    write_runs(dl.download_summary(runs, report, spark.createDataFrame([], report.schema)), f"{out}/summary")
    return report


def _report_sheets(report: DataFrame) -> DataFrame:
    """Report rows with the report's column titles and their part (sheet)."""
    return dl.report_parts(report).select(
        "run_id",
        "report_part",
        F.col("file_name").alias("Arquivo"),
        F.col("part_number").alias("Part Number"),
        F.col("status").alias("Status"),
    )


def all_download_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = _runs(spark, base_dir)
    lst = listing(spark, base_dir)
    f = fetches(spark, base_dir)
    return dl.download_all_orders(runs, lst, f).unionByName(
        dl.download_requested_parts(runs, requests(spark, base_dir), lst, f)
    )


def download_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per download run: successes, failures, attempts, ok and kind."""
    runs = _runs(spark, base_dir)
    lst = listing(spark, base_dir)
    f = fetches(spark, base_dir)
    return dl.download_summary(
        runs,
        dl.download_all_orders(runs, lst, f),
        dl.download_requested_parts(runs, requests(spark, base_dir), lst, f),
    )


def write_download_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each run's report as Sucesso and Falhas parts; return rows per part."""
    report = download_report(spark, base_dir)
    write_runs(
        _report_sheets(report),
        new_job_dir(spark, "download_report", base_dir),
        ("run_id", "report_part"),
        fmt="csv",
        header="true",
    )
    return dl.report_parts(report).groupBy("run_id", "report_part").agg(F.count(F.lit(1)).alias("row_count"))


def drain_order_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attempts each queued order needed until the queue is drained."""
    return dl.drain_order_queue(listing(spark, base_dir), fetches(spark, base_dir))


def listing_search_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored search: pages, repeated reads, listed rows and orders."""
    pages = read_table(spark, base_dir, "listing_pages")
    return dl.listing_search_coverage(pages, parse_pages(pages))


def process_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode and classify the stored bodies of successful downloads.

    One row per stored file name (its latest successful body).  The records,
    the per-type reports and the routes are written under the job folder;
    each body is filed under the run that fetched it.
    """
    f = fetches(spark, base_dir)
    stored = dl.store_downloads(f).join(f.select("fetch_seq", "run_id"), "fetch_seq")
    decoded = decode_documents(stored).withColumn("doc_id", F.col("fetch_seq"))
    routed = route_documents(parse_documents(decoded))
    # Records, reports and routes read the parsed rows, not the bodies.
    parsed = store(routed.select(*RECORD_COLUMNS, "folder", "status", "fetch_seq"), "parsed-downloads")
    out = new_job_dir(spark, "process_downloads", base_dir)
    write_records(order_records(parsed), f"{out}/records")
    write_report_views(order_records(parsed), f"{out}/reports")
    write_runs(parsed.select("run_id", "folder", "status", "file_name", "fetch_seq"), f"{out}/routes")
    return parsed.select("file_name", "fetch_seq", "site", "order_code", "change_type", "reject_reason")


# Expected-result SQL (DuckDB dialect).  ``_TRIM`` strips the same Unicode white
# space as the jobs do.
_TRIM = "regexp_replace(part_number, '^[" + WS_CHARS + "]+|[" + WS_CHARS + "]+$', '', 'g')"

DOCUMENT_NAMES_SQL = f"""
WITH f AS (SELECT fetch_seq, {_TRIM} AS p, order_label AS o FROM fetches)
SELECT fetch_seq,
       translate(p, '_/.', '   ') || '_' || replace(o, '_', '') || '.pdf' AS success_name,
       replace(p, ' ', '_') || '_' || o || '.pdf (FALHA)' AS failure_name
FROM f
"""

DOWNLOAD_OUTCOMES_SQL = f"""
WITH f AS (
  SELECT *, {_TRIM} AS p, coalesce(status_code BETWEEN 200 AND 299, false) AS is_ok FROM fetches
)
SELECT fetch_seq, run_id,
       CASE WHEN is_ok THEN translate(p, '_/.', '   ') || '_' || replace(order_label, '_', '') || '.pdf'
            ELSE replace(p, ' ', '_') || '_' || order_label || '.pdf (FALHA)' END AS file_name,
       p AS part_number,
       CASE WHEN is_ok THEN 'Sucesso'
            ELSE 'Falha no download: ' || coalesce(error, 'Status Code: ' || coalesce(CAST(status_code AS VARCHAR), 'N/A'))
       END AS status,
       is_ok AS ok
FROM f
"""

FETCH_RETRIES_SQL = f"""
WITH f AS (
  SELECT {_TRIM} AS part_number, order_label, fetch_seq,
         coalesce(status_code BETWEEN 200 AND 299, false) AS is_ok
  FROM fetches
)
SELECT part_number, order_label, count(*) AS attempts, count(*) FILTER (WHERE is_ok) AS successes,
       min(fetch_seq) AS first_seq, max(fetch_seq) AS last_seq, arg_max(is_ok, fetch_seq) AS final_ok
FROM f
GROUP BY part_number, order_label
HAVING count(*) >= 2
"""

REQUEST_CELLS_WITHOUT_PARTS_SQL = """
SELECT row_id, run_id, row_no, cell, CASE WHEN cell IS NULL THEN 'null' ELSE 'blank' END AS reason
FROM request_sheets
WHERE cell IS NULL OR regexp_full_match(cell, '[,;""" + WS_CHARS + """]*')
"""

LAST_PDF_LINK_SQL = """
SELECT part_number, order_label, link_pos, url, candidates
FROM (
  SELECT *, row_number() OVER (PARTITION BY part_number, order_label ORDER BY link_pos DESC, link_id DESC) AS rn,
         count(*) OVER (PARTITION BY part_number, order_label) AS candidates
  FROM order_links
  WHERE contains(link_text, 'Pedido em PDF')
)
WHERE rn = 1
"""

_OUTCOMES_CTE = f"""
WITH o AS (
  SELECT fetch_seq, run_id, order_label, content, {_TRIM} AS part_number,
         coalesce(status_code BETWEEN 200 AND 299, false) AS is_ok, status_code, error
  FROM fetches
), n AS (
  SELECT *,
         CASE WHEN is_ok THEN translate(part_number, '_/.', '   ') || '_' || replace(order_label, '_', '') || '.pdf'
              ELSE replace(part_number, ' ', '_') || '_' || order_label || '.pdf (FALHA)' END AS file_name,
         coalesce(error, 'Status Code: ' || coalesce(CAST(status_code AS VARCHAR), 'N/A')) AS reason
  FROM o
)
"""

LATEST_DOWNLOADS_SQL = _OUTCOMES_CTE + """
SELECT fetch_seq, file_name, fetch_seq = max(fetch_seq) OVER (PARTITION BY file_name) AS kept
FROM n WHERE is_ok
"""

STORE_DOWNLOADS_SQL = _OUTCOMES_CTE + """
SELECT file_name, fetch_seq, content
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY fetch_seq DESC) AS rn FROM n WHERE is_ok)
WHERE rn = 1
"""

EMPTY_DOWNLOADS_SQL = _OUTCOMES_CTE + """
SELECT fetch_seq, run_id, file_name, kept
FROM (SELECT *, fetch_seq = max(fetch_seq) OVER (PARTITION BY file_name) AS kept FROM n WHERE is_ok)
WHERE octet_length(content) = 0
"""

DOWNLOAD_FAILURE_REASONS_SQL = _OUTCOMES_CTE + """
SELECT run_id, reason, count(*) AS failures, count(DISTINCT (part_number, order_label)) AS orders
FROM n WHERE NOT is_ok
GROUP BY run_id, reason
"""

LOAD_PART_REQUESTS_SQL = f"""
WITH pieces AS (
  SELECT row_id, run_id, pos,
         regexp_replace(parts[pos], '^[{WS_CHARS}]+|[{WS_CHARS}]+$', '', 'g') AS part_number
  FROM (SELECT row_id, run_id, string_split_regex(cell, '[,;]') AS parts FROM request_sheets WHERE cell IS NOT NULL),
       LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS pos)
)
SELECT row_id, run_id, CAST(row_number() OVER (PARTITION BY row_id ORDER BY pos) AS INTEGER) AS item_pos, part_number
FROM pieces WHERE part_number <> ''
"""
