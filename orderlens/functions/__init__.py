"""Column expressions shared by every operator (money, counts, dates, names)."""

from orderlens.functions.text import (
    WS,
    amount,
    date_tokens,
    failure_name,
    first_line,
    line_no_of,
    line_where,
    order_label,
    parse_day_month_year,
    piece_count,
    price_unit,
    split_items,
    strip_ws,
    success_name,
    term_days,
)

__all__ = [
    "WS",
    "amount",
    "date_tokens",
    "failure_name",
    "first_line",
    "line_no_of",
    "line_where",
    "order_label",
    "parse_day_month_year",
    "piece_count",
    "price_unit",
    "split_items",
    "strip_ws",
    "success_name",
    "term_days",
]
