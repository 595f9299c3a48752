"""Order analytics jobs over the extracted records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import insights
from orderlens.operators.documents import PAYMENT_TERMS, order_records, where_derived, with_parsed_dates
from orderlens.plans.documents import parsed_docs
from orderlens.sources.tables import read_table


def records_with_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_records(parsed_docs(spark, base_dir), ("doc_id", "run_id", "received_at"))


def price_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's price changes in arrival order with the relative change."""
    return insights.price_change_history(records_with_arrival(spark, base_dir))


def document_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents per arrival month, site and outcome."""
    return insights.document_type_counts(records_with_arrival(spark, base_dir))


def repeated_file_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """File names delivered more than once."""
    return insights.repeated_file_names(read_table(spark, base_dir, "order_docs"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with identical text."""
    return insights.duplicate_documents(read_table(spark, base_dir, "order_docs"))


def validity_extensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days each amendment moves an order's validity end."""
    dated = with_parsed_dates(order_records(parsed_docs(spark, base_dir)))
    return insights.validity_extensions(dated)


def payment_term_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment-terms amendments per (old, new) term."""
    terms = where_derived(order_records(parsed_docs(spark, base_dir)), F.col("change_type") == PAYMENT_TERMS)
    return insights.payment_term_shifts(terms)


def approx_distinct_parts_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct parts per site, with exact record counts."""
    return insights.approx_distinct_parts_by_site(order_records(parsed_docs(spark, base_dir)))


def approx_change_pct_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of relative price changes."""
    return insights.approx_change_pct_quantiles(price_change_history(spark, base_dir))


def top_parts_by_documents(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The parts with the most documents."""
    return insights.top_parts_by_documents(parsed_docs(spark, base_dir), k)


def part_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, orders, price changes, rejections and last arrival per part."""
    return insights.part_activity(records_with_arrival(spark, base_dir))


def unresolved_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that name no site."""
    return insights.unresolved_sites(parsed_docs(spark, base_dir))


def order_code_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with a missing, fallback or mismatching order code."""
    return insights.order_code_anomalies(parsed_docs(spark, base_dir))




# Expected-result SQL (DuckDB dialect) for the duplicate reports.
REPEATED_FILE_NAMES_SQL = """
SELECT file_name, count(*) AS documents, count(DISTINCT run_id) AS runs, count(DISTINCT text) AS texts,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM order_docs
GROUP BY file_name
HAVING count(*) >= 2
"""

DUPLICATE_DOCUMENTS_SQL = """
SELECT min(doc_id) AS first_doc_id, count(*) AS documents, count(DISTINCT file_name) AS file_names,
       count(DISTINCT run_id) AS runs
FROM order_docs
WHERE text IS NOT NULL
GROUP BY text
HAVING count(*) >= 2
"""


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each order's documents unfold: first/last type, amendments, span, late amendments."""
    return insights.order_lifecycle(records_with_arrival(spark, base_dir))
