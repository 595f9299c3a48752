"""Analytics against brute force over the sf0.01 records (collected in Python)."""

import math
import os
from collections import defaultdict

import pytest

from orderlens.operators import insights
from orderlens.operators.documents import order_records, parse_documents


@pytest.fixture(scope="module")
def recs(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "order_docs.parquet"))
    df = order_records(parse_documents(docs), ("doc_id", "run_id", "received_at"))
    return df, [r.asDict() for r in df.collect()]


def test_current_order_state(recs):
    df, rows = recs
    got = {r.order_code: r for r in insights.current_order_state(df).collect()}
    by_code = defaultdict(list)
    for r in rows:
        if r["change_type"] and r["order_code"]:
            by_code[r["order_code"]].append(r)
    assert set(got) == set(by_code)
    for code, items in by_code.items():
        items.sort(key=lambda r: (r["received_at"], r["doc_id"]))
        price = term = until = None
        for r in items:
            p = r["unit_price"] if r["change_type"] in ("NEW_ORDER", "CLOSED_ORDER") else (
                r["new_price"] if r["change_type"] in ("PRICE_CHANGE", "PAYMENT_TERMS") else None)
            price = p if p is not None else price
            term = r["new_term_days"] if r["new_term_days"] is not None else term
            until = r["new_end_date"] if r["new_end_date"] is not None else until
        g = got[code]
        assert (g.documents, g.last_doc_id, g.last_change_type) == (len(items), items[-1]["doc_id"], items[-1]["change_type"])
        assert (g.unit_price, g.term_days, g.valid_until) == (price, term, until)
        assert g.cancelled == any(r["change_type"] == "CANCELLATION" for r in items)


def test_price_change_history_and_quantiles(recs):
    df, rows = recs
    hist = insights.price_change_history(df)
    got = {r.doc_id: r for r in hist.collect()}
    changes = [r for r in rows if r["change_type"] == "PRICE_CHANGE" and r["order_code"]]
    assert set(got) == {r["doc_id"] for r in changes}
    seqs = defaultdict(list)
    for r in changes:
        seqs[r["order_code"]].append(r)
    for items in seqs.values():
        items.sort(key=lambda r: (r["received_at"], r["doc_id"]))
        for i, r in enumerate(items, 1):
            g = got[r["doc_id"]]
            assert g.seq == i
            if r["old_price"] == 0:
                assert g.change_pct is None
            else:
                expected = (float(r["new_price"]) - float(r["old_price"])) / float(r["old_price"]) * 100.0
                assert math.isclose(g.change_pct, expected, rel_tol=1e-12, abs_tol=1e-12)
    values = sorted(g.change_pct for g in got.values() if g.change_pct is not None)
    n = len(values)
    for q in insights.approx_change_pct_quantiles(hist).collect():
        assert q.n == n
        exact_rank = math.ceil(q.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == q.q_value]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_top_parts_and_distinct_parts(recs, spark, data_root):
    df, rows = recs
    parsed = parse_documents(spark.read.parquet(os.path.join(data_root, "sf0.01", "order_docs.parquet")))
    top = insights.top_parts_by_documents(parsed, 10).orderBy("part_rank").collect()
    counts = defaultdict(int)
    orders = defaultdict(set)
    for r in rows:
        counts[r["part_code"]] += 1
        if r["order_code"]:
            orders[r["part_code"]].add(r["order_code"])
    expected = sorted(counts, key=lambda p: (-counts[p], p.encode()))[:10]
    assert [t.part_code for t in top] == expected
    assert [t.documents for t in top] == [counts[p] for p in expected]
    assert [t.orders for t in top] == [len(orders[p]) for p in expected]
    exact = defaultdict(set)
    for r in rows:
        if r["change_type"]:
            exact[r["site"]].add(r["part_code"])
    for r in insights.approx_distinct_parts_by_site(df).collect():
        assert abs(r.parts - len(exact[r.site])) <= 0.05 * len(exact[r.site])


def test_order_lifecycle(recs):
    df, rows = recs
    got = {r.order_code: r for r in insights.order_lifecycle(df).collect()}
    by_code = defaultdict(list)
    for r in rows:
        if r["change_type"] and r["order_code"]:
            by_code[r["order_code"]].append(r)
    assert set(got) == set(by_code)
    amend = {"PRICE_CHANGE", "PAYMENT_TERMS", "LOGISTIC_COST", "VALIDITY_CHANGE"}
    for code, items in by_code.items():
        items.sort(key=lambda r: (r["received_at"], r["doc_id"]))
        g = got[code]
        assert (g.first_change_type, g.last_change_type) == (items[0]["change_type"], items[-1]["change_type"])
        assert g.amendments == sum(r["change_type"] in amend for r in items)
        span = items[-1]["received_at"] - min(r["received_at"] for r in items)
        assert g.span_days == span.days
        closes = [r["received_at"] for r in items if r["change_type"] in ("CLOSED_ORDER", "CANCELLATION")]
        late = bool(closes) and any(r["received_at"] > min(closes) for r in items if r["change_type"] in amend)
        assert g.amended_after_close == late
