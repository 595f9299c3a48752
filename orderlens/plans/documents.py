"""Document jobs over ``order_docs``: lines, rules, types and typed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import amount, date_tokens as date_tokens_of
from orderlens.functions.text import piece_count, price_unit, term_days as term_days_of
from orderlens.operators import archive, documents, reports
from orderlens.operators.documents import (
    AMENDMENT_TYPES,
    CLOSED_ORDER,
    LOGISTIC_COST,
    NEW_ORDER,
    PAYMENT_TERMS,
    PRICE_CHANGE,
    document_lines as split_lines,
    marker_columns,
    order_records,
    parse_documents,
    where_derived,
    with_parsed_dates,
)
from orderlens.session import new_job_dir
from orderlens.sinks.writers import write_quarantine
from orderlens.sources.tables import read_table


def order_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_docs")


def parsed_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``order_docs`` with every derived column (see ``parse_documents``)."""
    return parse_documents(order_docs(spark, base_dir))


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_records(parsed_docs(spark, base_dir))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every decoded document, numbered from 1."""
    return split_lines(order_docs(spark, base_dir))


def document_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword flags deciding each decoded document's type."""
    docs = order_docs(spark, base_dir).where(F.col("text").isNotNull())
    return docs.select("doc_id", *[c.alias(n) for n, c in marker_columns(F.col("text")).items()])


def document_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plant site of each decoded document and whether a line named one."""
    return parsed_docs(spark, base_dir).where(F.col("text").isNotNull()).select(
        "doc_id", "site", F.col("site_named").alias("named")
    )


def document_order_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase-order code of each decoded document, and whether the anchored rule found it."""
    return parsed_docs(spark, base_dir).where(F.col("text").isNotNull()).select(
        "doc_id", "order_code", "by_anchor"
    )


def document_part_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part code and its compact form, from every document's file name."""
    return parsed_docs(spark, base_dir).select("doc_id", "part_code", "part_code_compact")


def line_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money amount of every line by the leftmost-amount rule."""
    return document_lines(spark, base_dir).select("doc_id", "line_no", amount("line").alias("amount"))


def piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece count of every line."""
    return document_lines(spark, base_dir).select("doc_id", "line_no", piece_count("line").alias("pieces"))


def price_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pricing unit (pieces per price) of every line."""
    return document_lines(spark, base_dir).select("doc_id", "line_no", price_unit("line").alias("unit"))


def term_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment days named in every line."""
    return document_lines(spark, base_dir).select("doc_id", "line_no", term_days_of("line").alias("days"))


def date_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date tokens of every END-DATE line."""
    return (
        document_lines(spark, base_dir)
        .where(F.col("line").contains("END-DATE"))
        .select("doc_id", "line_no", date_tokens_of("line").alias("tokens"))
    )


def classify_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document type or rejection reason of every document."""
    return parsed_docs(spark, base_dir).select("doc_id", "change_type", "reject_reason")


def _of_type(spark, base_dir, *types):
    return where_derived(parsed_docs(spark, base_dir), F.col("change_type").isin(*types))


def closed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity, unit price and pricing unit of closed orders."""
    return _of_type(spark, base_dir, CLOSED_ORDER).select("doc_id", "quantity", "unit_price", "price_unit")


def new_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit price and pricing unit of new orders."""
    return _of_type(spark, base_dir, NEW_ORDER).select("doc_id", "unit_price", "price_unit")


def amendment_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change date and old/new validity ends of amendments, as text and as dates."""
    dated = with_parsed_dates(_of_type(spark, base_dir, *AMENDMENT_TYPES))
    return dated.select(
        "doc_id",
        "change_date",
        "old_end_date",
        "new_end_date",
        "change_date_parsed",
        "old_end_date_parsed",
        "new_end_date_parsed",
    )


def old_new_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line numbers of the old-value and new-value lines of amendments."""
    return _of_type(spark, base_dir, *AMENDMENT_TYPES).select("doc_id", "old_line_no", "new_line_no")


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old price, new price and pricing unit of price-change amendments."""
    return _of_type(spark, base_dir, PRICE_CHANGE).select("doc_id", "old_price", "new_price", "price_unit")


def payment_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old and new payment terms and the prices named in payment-terms amendments."""
    return _of_type(spark, base_dir, PAYMENT_TERMS).select(
        "doc_id", "old_term_days", "new_term_days", "old_price", "new_price", "price_unit"
    )


def logistic_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transport, packaging, stated total and base prices of logistic-cost amendments."""
    return _of_type(spark, base_dir, LOGISTIC_COST).select(
        "doc_id", "transport", "packaging", "stated_total", "old_base", "new_base", "price_unit"
    )


def _difference():
    from orderlens.functions.text import MONEY

    return (F.col("stated_total") - F.col("computed_total")).try_cast(MONEY).alias("difference")


def reconcile_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stated total against new base + transport + packaging, per logistic-cost amendment."""
    return _of_type(spark, base_dir, LOGISTIC_COST).select(
        "doc_id", "stated_total", "computed_total", "totals_match", _difference()
    )


def logistic_total_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic-cost amendments whose stated total differs from its parts, and by how much."""
    mismatches = where_derived(
        parsed_docs(spark, base_dir), (F.col("change_type") == LOGISTIC_COST) & ~F.col("totals_match")
    )
    return mismatches.select("doc_id", "run_id", "file_name", "order_code", "stated_total", "computed_total", _difference())


def extract_order_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed order record, or a rejection, per document, in one wide schema."""
    return records(spark, base_dir)


def route_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive folder, status and route of every document."""
    return archive.route_documents(parsed_docs(spark, base_dir)).select("doc_id", "folder", "status", "route")


def rejected_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine list of rejected documents; also written as a quarantine table."""
    rejected = archive.rejected_documents(archive.route_documents(parsed_docs(spark, base_dir)))
    path = new_job_dir(spark, "quarantine", base_dir)
    write_quarantine(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)


def summary_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary report: every record in the summary columns."""
    return reports.summary_view(records(spark, base_dir))


def view_new_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The new-order report."""
    return reports.category_view(records(spark, base_dir), documents.NEW_ORDER)


def view_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price-change report."""
    return reports.category_view(records(spark, base_dir), documents.PRICE_CHANGE)


def view_logistic_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The logistic-cost report."""
    return reports.category_view(records(spark, base_dir), documents.LOGISTIC_COST)


def view_payment_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment-terms report."""
    return reports.category_view(records(spark, base_dir), documents.PAYMENT_TERMS)


def view_validity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validity-change report."""
    return reports.category_view(records(spark, base_dir), documents.VALIDITY_CHANGE)


def view_cancellations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cancellation report."""
    return reports.category_view(records(spark, base_dir), documents.CANCELLATION)


def view_closed_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closed-order report."""
    return reports.category_view(records(spark, base_dir), documents.CLOSED_ORDER)


def report_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's position in its run's report (type order, then file name)."""
    return reports.report_order(records(spark, base_dir))


def categories_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document types present in each run."""
    return reports.categories_present(records(spark, base_dir))


# Expected-result SQL (DuckDB dialect) for ``document_part_codes``.
DOCUMENT_PART_CODES_SQL = """
SELECT doc_id,
       split_part(file_name, '_', 1) AS part_code,
       replace(split_part(file_name, '_', 1), ' ', '') AS part_code_compact
FROM order_docs
"""
