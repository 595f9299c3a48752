"""Golden documents: one per classification rule, plus precedence edges.

The documents are made up for the test in the layout of supplier orders.
"""

from decimal import Decimal as D


from orderlens.operators.documents import (
    RECORD_COLUMNS,
    document_lines,
    order_records,
    parse_documents,
    with_parsed_dates,
)


def H(letter):
    return ["Order No.", f"{letter} 45 000123", "Plant LocationA"]


CHANGE = ["Amendment", "PRICE CHANGE"]
LOGI = ["Amendment", "LOGISTIC COSTS"]
G16 = H("A") + CHANGE + ["NEW 9,00", "OLD 10,00 BRL per 1", "x", "x", "x", "NEW 11,00 BRL"]
G17 = H("A") + CHANGE + ["NEW 9,00", "OLD 10,00 BRL per 1", "x", "x", "x", "x", "NEW 11,00 BRL"]

GOLDEN = {
    1: H("A") + ["OPEN 1.234,56 BRL per 100"],
    2: H("P") + ["250 PCS 12,50 10"],
    3: H("F") + CHANGE,
    4: H("A") + CHANGE + ["END-DATE 01.02.24 31.12.2024 31.12.2025", "OLD 10,00 BRL per 100", "NEW 11,50 BRL per 100"],
    5: H("A") + LOGI + ["PRICE ADJUSTMENT", "OLD 100,00 BRL", "NEW 110,00 BRL", "Transport 5,00", "Packaging 2,50", "TOTAL 117,50 BRL per 1"],
    6: H("A") + LOGI + ["PRICE ADJUSTMENT", "OLD 100,00 BRL", "NEW 110,00 BRL", "Transport 5,00", "Packaging 2,50", "TOTAL 118,00 BRL per 1"],
    7: H("A") + LOGI + ["Transport 5,00", "Packaging 2,50", "TOTAL 107,50 BRL"],
    8: H("A") + ["Amendment", "TERMS OF PAYMENT", "PRICE CHANGE", "OLD 30 days", "NEW 60 DAYS"],
    9: H("A") + ["Amendment", "END-DATE 01.02.2024"],
    10: H("P") + ["Amendment", "Order cancellation"],
    11: H("A") + ["Amendment", "OPEN 5,00 BRL"],
    12: H("A"),
    13: None,
    14: ["REF 12345678"],
    15: ["Order No.", "A 12345678", "10 PCS OPEN 5,00 BRL per 1"],
    16: G16,
    17: G17,
    18: H("A") + ["AMENDMENT", "OPEN 2,00 BRL"],
    19: ["Plant LocationB and LocationA", "OPEN 1,00"],
    20: [""],
}


def _records(spark):
    rows = [
        (k, 1, "PN 001_A45000123.pdf", None if v is None else "\n".join(v))
        for k, v in GOLDEN.items()
    ]
    docs = spark.createDataFrame(rows, "doc_id long, run_id long, file_name string, text string")
    parsed = parse_documents(docs)
    recs = with_parsed_dates(order_records(parsed)).join(
        parsed.select("doc_id", "old_line_no", "new_line_no", "by_anchor", "site_named"), "doc_id"
    )
    return {r.doc_id: r for r in recs.collect()}


def test_golden(spark):
    r = _records(spark)
    assert r[1].change_type == "NEW_ORDER" and r[1].unit_price == D("1234.56") and r[1].price_unit == 100
    assert r[1].order_code == "A45000123" and r[1].site == "LocationA"
    assert r[1].part_code == "PN 001" and r[1].part_code_compact == "PN001"
    assert (r[2].change_type, r[2].quantity, r[2].unit_price, r[2].price_unit) == ("CLOSED_ORDER", 250, D("12.50"), 10)
    assert r[3].change_type == "CLOSED_ORDER" and r[3].quantity is None and r[3].unit_price is None
    g4 = r[4]
    assert g4.change_type == "PRICE_CHANGE"
    assert (g4.old_price, g4.new_price, g4.price_unit) == (D("10.00"), D("11.50"), 100)
    assert (g4.change_date, g4.old_end_date, g4.new_end_date) == ("01/02/24", "31/12/2024", "31/12/2025")
    assert str(g4.change_date_parsed) == "2024-02-01"
    g5 = r[5]
    assert g5.change_type == "LOGISTIC_COST"
    assert (g5.old_base, g5.new_base, g5.transport, g5.packaging) == (D("100.00"), D("110.00"), D("5.00"), D("2.50"))
    assert (g5.stated_total, g5.computed_total, g5.totals_match, g5.price_unit) == (D("117.50"), D("117.50"), True, 1)
    assert (r[6].stated_total, r[6].computed_total, r[6].totals_match) == (D("118.00"), D("117.50"), False)
    g7 = r[7]
    assert (g7.old_base, g7.new_base, g7.computed_total, g7.totals_match, g7.price_unit) == (
        D("100.00"), D("100.00"), D("107.50"), True, 50)
    g8 = r[8]
    assert g8.change_type == "PAYMENT_TERMS"
    assert (g8.old_term_days, g8.new_term_days, g8.old_price, g8.new_price, g8.price_unit) == (30, 60, D("0.00"), D("0.00"), 1)
    assert r[9].change_type == "VALIDITY_CHANGE" and r[9].change_date == "01/02/2024" and r[9].old_end_date is None
    assert r[10].change_type == "CANCELLATION" and r[10].quantity is None
    assert r[11].change_type is None and r[11].reject_reason == "unknown_amendment"
    assert r[12].reject_reason == "no_open_line"
    assert r[13].reject_reason == "undecodable" and r[13].site is None and r[13].order_code is None
    assert (r[14].change_type, r[14].order_code, r[14].site) == ("CLOSED_ORDER", "F12345678", "LocationB")
    assert r[14].by_anchor is False
    assert (r[15].change_type, r[15].order_code, r[15].unit_price, r[15].price_unit) == ("NEW_ORDER", "A1234567810", D("5.00"), 1)
    assert (r[16].old_price, r[16].new_price, r[16].price_unit) == (D("10.00"), D("11.00"), 1)
    assert (r[16].old_line_no, r[16].new_line_no) == (7, 11)
    assert (r[17].old_price, r[17].new_price) == (D("10.00"), D("9.00"))
    assert (r[17].old_line_no, r[17].new_line_no) == (7, 6)
    assert r[18].change_type == "NEW_ORDER"
    assert r[19].site == "LocationA" and r[19].site_named is True and r[19].order_code is None
    assert r[20].reject_reason == "no_open_line" and r[20].site_named is False
    for rec in r.values():
        assert (rec.change_type is None) != (rec.reject_reason is None)


def test_record_schema(spark):
    docs = spark.createDataFrame([(1, 1, "a_b.pdf", "x")], "doc_id long, run_id long, file_name string, text string")
    recs = order_records(parse_documents(docs))
    assert recs.columns == RECORD_COLUMNS
    types = dict(recs.dtypes)
    assert types["unit_price"] == "decimal(18,2)" and types["quantity"] == "bigint"
    assert types["old_term_days"] == "int" and types["totals_match"] == "boolean"


def test_lines_keep_blanks(spark):
    docs = spark.createDataFrame(
        [(1, "a\r\n\nb \n"), (2, ""), (3, None)], "doc_id long, text string"
    )
    rows = document_lines(docs).orderBy("doc_id", "line_no").collect()
    assert [(r.doc_id, r.line_no, r.line) for r in rows] == [
        (1, 1, "a\r"), (1, 2, ""), (1, 3, "b "), (1, 4, ""), (2, 1, "")]


def test_extraction_plan_has_no_shuffle_or_python(spark):
    docs = spark.createDataFrame([(1, 1, "a_b.pdf", "x")], "doc_id long, run_id long, file_name string, text string")
    plan = order_records(parse_documents(docs))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_custom_rules(spark):
    from orderlens.rules import Rules

    # a made-up layout with other keywords
    rules = Rules(sites=("Plant North", "Plant South"), amendment="Aditivo", price_updates=("NOVO PRECO",),
                  old="ANTIGO", new="NOVO", currency="EUR", closed_prefixes=("Z",))
    text = "\n".join(["Order No.", "A 45 000123", "Plant North", "Aditivo", "NOVO PRECO",
                      "ANTIGO 10,00 EUR per 10", "NOVO 12,00 EUR"])
    docs = spark.createDataFrame([(1, 1, "P_X.pdf", text), (2, 1, "Q_Y.pdf", "Order No.\nZ 45 000001\nx")],
                                 "doc_id long, run_id long, file_name string, text string")
    r = {x.doc_id: x for x in order_records(parse_documents(docs, rules)).collect()}
    assert (r[1].change_type, r[1].site, r[1].old_price, r[1].new_price, r[1].price_unit) == (
        "PRICE_CHANGE", "Plant North", D("10.00"), D("12.00"), 10)
    assert r[2].change_type == "CLOSED_ORDER" and r[2].site == "Plant South"
