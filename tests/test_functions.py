"""Scalar rules: money, piece counts, pricing units, days, dates, names."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions import (
    amount,
    date_tokens,
    failure_name,
    order_label,
    parse_day_month_year,
    piece_count,
    price_unit,
    split_items,
    strip_ws,
    success_name,
    term_days,
)

NBSP = " "


def _eval(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()
    return [r.r for r in rows]


AMOUNTS = [
    ("1.234,56", "1234.56"),
    ("1 234,56", "1234.56"),
    ("12.50", "12.50"),
    ("1.234.567,89", "1234567.89"),
    ("OLD ****", "0.00"),
    ("", "0.00"),
    (None, "0.00"),
    ("12345,67", "2345.67"),
    ("1,234.56", "1.23"),
    ("1.234", "1.23"),
    ("12,3456", "12.34"),
    ("-5,00", "5.00"),
    ("15.03.2024 OLD 10,00 BRL", "15.03"),
    ("OPEN 10 250,00 BRL", "10250.00"),
    ("1" + NBSP + "234,56", "234.56"),
    ("1.234.567.890.123.456.789,00", "0.00"),
    ("9" * 18 + ",00", "9999.00"),
]


def test_amount(spark):
    got = _eval(spark, amount, [a for a, _ in AMOUNTS])
    assert got == [Decimal(e) for _, e in AMOUNTS]


def test_piece_count(spark):
    vals = ["250 PCS", "7pcs", "1.500 PCS", "PCS", None, "9" * 30 + " PCS", "5" + NBSP + "PCS"]
    assert _eval(spark, piece_count, vals) == [250, 7, 500, 0, 0, 0, 5]


def test_price_unit(spark):
    vals = [
        "12,50 BRL per 100",
        "12,50 10 BRL",
        "12,50 BRL",
        "12,00 BRL",
        "Bumper 7",
        "12,50 10x",
        "****",
        None,
        "12,50 10" + NBSP + "x",
        "12,50" + NBSP + "10",
        "a 1,00 b 2,00 30 BRL",
    ]
    assert _eval(spark, price_unit, vals) == [100, 10, 50, 0, 7, 1, 1, 1, 10, 10, 30]


def test_term_days(spark):
    assert _eval(spark, term_days, ["OLD 30 days", "NEW 60DAYS", "NEW DAYS", None]) == [30, 60, None, None]


def test_date_tokens(spark):
    got = _eval(spark, date_tokens, ["END-DATE 01.02.24 31.12.2024", "END-DATE 1.2.24"])
    assert got == [["01/02/24", "31/12/2024"], []]


def test_parse_dates(spark):
    got = _eval(spark, parse_day_month_year, ["01/02/24", "31/12/2024", "31/02/2025", "01/02/202"])
    assert [str(d) if d else None for d in got] == ["2024-02-01", "2024-12-31", None, None]


def test_order_label_and_names(spark):
    assert _eval(spark, lambda c: order_label(strip_ws(c)), [" A45000123 de 01.02.2024 "]) == ["A45000123"]
    df = spark.createDataFrame([("12.345/6_B", "A45_1"), ("PN 1", "A45_1")], "p string, o string")
    rows = df.select(success_name("p", "o").alias("s"), failure_name("p", "o").alias("f")).collect()
    assert rows[0].s == "12 345 6 B_A451.pdf"
    assert rows[1].f == "PN_1_A45_1.pdf (FALHA)"


def test_split_items(spark):
    assert _eval(spark, split_items, [" a; b,,a ;", "", "\tx" + NBSP + ";;"]) == [["a", "b", "a"], [], ["x"]]


@pytest.mark.parametrize("value", [" x ", "\tx　", NBSP + "x\r\n"])
def test_strip(spark, value):
    assert _eval(spark, strip_ws, [value]) == ["x"]
