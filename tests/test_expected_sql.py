"""Jobs with expected-result SQL agree with DuckDB over the same stored tables."""

import os
from decimal import Decimal

import duckdb
import pytest

from orderlens.plans import archive, documents, downloads, insights, runs

CASES = [
    (runs.run_elapsed, runs.RUN_ELAPSED_SQL),
    (runs.decode_failures_by_run, runs.DECODE_FAILURES_BY_RUN_SQL),
    (runs.next_run_id, runs.NEXT_RUN_ID_SQL),
    (runs.inbox_arrival_lag, runs.INBOX_ARRIVAL_LAG_SQL),
    (archive.ledger_conflicts, archive.LEDGER_CONFLICTS_SQL),
    (documents.document_part_codes, documents.DOCUMENT_PART_CODES_SQL),
    (insights.repeated_file_names, insights.REPEATED_FILE_NAMES_SQL),
    (insights.duplicate_documents, insights.DUPLICATE_DOCUMENTS_SQL),
    (downloads.document_names, downloads.DOCUMENT_NAMES_SQL),
    (downloads.download_outcomes, downloads.DOWNLOAD_OUTCOMES_SQL),
    (downloads.fetch_retries, downloads.FETCH_RETRIES_SQL),
    (downloads.request_cells_without_parts, downloads.REQUEST_CELLS_WITHOUT_PARTS_SQL),
    (downloads.last_pdf_link, downloads.LAST_PDF_LINK_SQL),
    (downloads.latest_downloads, downloads.LATEST_DOWNLOADS_SQL),
    (downloads.store_downloads, downloads.STORE_DOWNLOADS_SQL),
    (downloads.empty_downloads, downloads.EMPTY_DOWNLOADS_SQL),
    (downloads.download_failure_reasons, downloads.DOWNLOAD_FAILURE_REASONS_SQL),
    (downloads.load_part_requests, downloads.LOAD_PART_REQUESTS_SQL),
]
TABLES = ["order_docs", "archive_ledger", "fetches", "request_sheets", "order_links", "runs"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    df = job(spark, base)
    expected = con.execute(sql).fetchall()
    cols = df.columns
    got = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert sorted(got, key=_key) == sorted(want, key=_key)
