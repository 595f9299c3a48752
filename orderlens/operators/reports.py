"""Report views of the order records.

The summary view holds every record in twelve columns; each document type
has its own view.  ``REPORT_HEADERS`` are the column titles the exported
reports carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.documents import (
    CANCELLATION,
    CLOSED_ORDER,
    LOGISTIC_COST,
    NEW_ORDER,
    PAYMENT_TERMS,
    PRICE_CHANGE,
    TYPE_ORDER,
    VALIDITY_CHANGE,
    where_derived,
)
from orderlens.operators.ordering import number_within_groups

COMMON = ["file_name", "order_code", "part_code", "site", "change_type"]
DATES = ["change_date", "old_end_date", "new_end_date"]

SUMMARY_COLUMNS = [
    "file_name",
    "order_code",
    "part_code",
    "part_code_compact",
    "new_base",
    "packaging",
    "transport",
    "stated_total",
    "computed_total",
    "totals_match",
    "unit_price",
    "price_unit",
]

VIEW_COLUMNS = {
    NEW_ORDER: COMMON + ["unit_price", "price_unit"],
    PRICE_CHANGE: COMMON + DATES + ["old_price", "new_price", "price_unit"],
    LOGISTIC_COST: COMMON
    + DATES
    + ["old_base", "new_base", "packaging", "transport", "stated_total", "computed_total", "totals_match", "price_unit"],
    PAYMENT_TERMS: COMMON + DATES + ["old_term_days", "new_term_days", "old_price", "new_price", "price_unit"],
    VALIDITY_CHANGE: COMMON + DATES,
    CANCELLATION: COMMON,
    CLOSED_ORDER: COMMON + ["quantity", "unit_price", "price_unit"],
}

# Report sheet names and column titles of the exported workbook-style reports.
SHEET_NAMES = {
    "SUMMARY": "RESUMO",
    NEW_ORDER: "PEDIDO NOVO",
    PRICE_CHANGE: "ALTERAÇÃO DE PREÇO",
    LOGISTIC_COST: "CUSTO LOGISTICO",
    PAYMENT_TERMS: "PRAZO PAGAMENTO",
    VALIDITY_CHANGE: "ALTERAÇÃO VALIDADE",
    CANCELLATION: "CANCELAMENTO",
    CLOSED_ORDER: "FECHADO",
}
REPORT_HEADERS = {
    "file_name": "Arquivo",
    "site": "Location",
    "order_code": "Codigo pedido",
    "part_code": "Codigo peça",
    "part_code_compact": "Código pedido formatado",
    "change_type": "Tipo de Alteração",
    "quantity": "Quantidade",
    "unit_price": "Preço Peça",
    "price_unit": "Preço por Peça",
    "change_date": "Data da Alteração",
    "old_end_date": "Data validade antiga",
    "new_end_date": "Data validade nova",
    "old_price": "Preço Antigo",
    "new_price": "Preço Novo",
    "old_term_days": "Prazo antigo",
    "new_term_days": "Prazo novo",
    "old_base": "Valor antigo",
    "new_base": "Valor novo",
    "transport": "Valor transporte",
    "packaging": "Valor embalagem",
    "stated_total": "Valor final",
    "computed_total": "Valor código",
    "totals_match": "Documento X Codigo é Válido",
}
# In the amendment sheets the pricing-unit title is written in lower case.
AMENDMENT_PRICE_UNIT_HEADER = "Preço por peça"


def records_only(records: DataFrame) -> DataFrame:
    return where_derived(records, F.col("change_type").isNotNull())


def summary_view(records: DataFrame) -> DataFrame:
    """Every record in the summary columns; price_unit only for new/closed orders."""
    unit = F.when(F.col("change_type").isin(NEW_ORDER, CLOSED_ORDER), F.col("price_unit"))
    cols = [unit.alias("price_unit") if c == "price_unit" else F.col(c) for c in SUMMARY_COLUMNS]
    return records_only(records).select("doc_id", "run_id", *cols, *_carried(records))


def category_view(records: DataFrame, change_type: str) -> DataFrame:
    """Records of one type in that type's report columns."""
    return where_derived(records, F.col("change_type") == change_type).select(
        "doc_id", "run_id", *VIEW_COLUMNS[change_type], *_carried(records)
    )


def _carried(records: DataFrame) -> list[str]:
    """Helper columns (``_`` prefix) travel with a view, e.g. sort keys for writers."""
    return [c for c in records.columns if c.startswith("_")]


def type_rank():
    """1-based rank of the document type in report order."""
    return F.array_position(F.array(*[F.lit(t) for t in TYPE_ORDER]), F.col("change_type")).cast("int")


def report_order(records: DataFrame) -> DataFrame:
    """Position of each record in its run's report: type order, file name, doc id."""
    ranked = records_only(records).select("doc_id", "run_id", "change_type", "file_name", type_rank().alias("type_rank"))
    numbered = number_within_groups(ranked, ["run_id"], ["type_rank", "file_name", "doc_id"], "report_pos")
    return numbered.select("doc_id", "run_id", "change_type", "type_rank", "report_pos")


def categories_present(records: DataFrame) -> DataFrame:
    """Distinct (run, type) among records of picked-up documents."""
    return (
        records_only(records)
        .where(F.col("run_id").isNotNull())
        .select("run_id", "change_type")
        .distinct()
    )


def with_report_headers(view: DataFrame, change_type: str | None) -> DataFrame:
    """Rename view columns to the report titles (``None`` = summary)."""
    amendment = change_type in (PRICE_CHANGE, LOGISTIC_COST, PAYMENT_TERMS)
    out = []
    for c in view.columns:
        if c in ("doc_id", "run_id") or c.startswith("_"):
            out.append(F.col(c))
        elif c == "price_unit" and amendment:
            out.append(F.col(c).alias(AMENDMENT_PRICE_UNIT_HEADER))
        else:
            out.append(F.col(c).alias(REPORT_HEADERS.get(c, c)))
    return view.select(*out)
