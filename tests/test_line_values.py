"""Line rules on single lines and documents made up for the test, with the values a reader finds in them."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderlens.functions.text import amount, date_tokens, piece_count, price_unit, term_days
from orderlens.operators.documents import order_records, parse_documents

LINES = [
    # line, amount, pieces, unit, days
    ("250 PCS 12,50 10", "12.50", 250, 10, None),
    ("OLD 1.234,56 BRL per 100", "1234.56", 0, 100, None),
    ("NEW 1 234,56 BRL", "1234.56", 0, 56, None),  # the digits before the currency
    ("TOTAL 99.90", "99.90", 0, 1, None),
    ("OLD 30 days", "0.00", 0, 1, 30),
    ("NEW 60 DAYS", "0.00", 0, 1, 60),
    ("**** BRL", "0.00", 0, 1, None),
    ("", "0.00", 0, 1, None),
]


def test_values_of_lines(spark):
    rows = spark.createDataFrame([(i, line[0]) for i, line in enumerate(LINES)], "i int, line string")
    line = F.col("line")
    got = rows.select("i", amount(line), piece_count(line), price_unit(line), term_days(line)).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [(D(a), p, u, d) for _, a, p, u, d in LINES]


def test_dates_of_a_line(spark):
    row = spark.createDataFrame([("END-DATE 01.02.24 31.12.2024 1.2.24",)], "line string")
    assert row.select(date_tokens(F.col("line"))).first()[0] == ["01/02/24", "31/12/2024"]


def _price_change(before: str, between: str = "") -> str:
    head = f"Order No.\nA 45 000123\nPlant LocationA {before}\nAmendment PRICE CHANGE\n"
    return head + f"OLD 10,00 BRL per 5\n{between}NEW 11,50 BRL per 5\nOLD 99,00 BRL per 7"


@pytest.mark.parametrize("before", ["", "é" * 20, "\U0001f600" * 20, "\U0001f600 \U00020000 x"])
def test_old_and_new_lines_after_any_characters(spark, before):
    texts = [(1, 1, "PN_A45.pdf", _price_change(before)), (2, 1, "PN_A45.pdf", _price_change(before, "\U0001f600\n" * 2))]
    parsed = parse_documents(spark.createDataFrame(texts, "doc_id long, run_id long, file_name string, text string"))
    lines = parsed.orderBy("doc_id").select("old_line_no", "new_line_no").collect()
    assert [tuple(r) for r in lines] == [(5, 6), (5, 8)]
    for r in order_records(parsed).collect():
        assert (r.old_price, r.new_price, r.price_unit) == (D("10.00"), D("11.50"), 5)
