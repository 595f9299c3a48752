"""Keyed tables, as-of lookups and order history against plain windows and plain Python, on made-up rows."""

import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from orderlens.operators import archive
from orderlens.plans.archive import file_documents

RECORD = """doc_id long, received_at timestamp, order_code string, part_code string, file_name string, text_digest string,
    change_type string, unit_price decimal(18,2), new_price decimal(18,2), price_unit long, old_price decimal(18,2),
    old_term_days int, new_term_days int, new_end_date string, old_end_date_parsed date, new_end_date_parsed date"""
NAMES = [f.split()[0] for f in RECORD.replace("(18,2)", "").split(",")]


def records(spark, n, seed=1):
    """One order and part has about half of all documents; times repeat."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        kind = rng.choice(["NEW_ORDER", "PRICE_CHANGE", "CLOSED_ORDER", "PAYMENT_TERMS", "VALIDITY_CHANGE", "CANCELLATION"])
        code = rng.choice(["A1", "A1", "A2", f"B{rng.randrange(9)}"])
        price = Decimal(rng.choice([0, 5, 5, 7])) if rng.random() < 0.8 else None
        end = datetime(2025, 1, rng.randrange(1, 4)).date() if rng.random() < 0.3 else None
        row = dict.fromkeys(NAMES) | {"doc_id": i, "received_at": datetime(2024, 1, 1) + timedelta(days=rng.randrange(n // 3))}
        row |= {"order_code": code, "part_code": code.lower(), "file_name": f"f{i % 40}", "text_digest": f"d{rng.randrange(3)}", "change_type": kind}
        row |= {"unit_price" if kind in ("NEW_ORDER", "CLOSED_ORDER") else "new_price": price, "price_unit": rng.choice([0, 1, 100])}
        row |= {"old_price": Decimal(rng.choice([0, 5, 7])), "old_term_days": rng.choice([None, 30]), "new_term_days": rng.choice([None, None, 30, 60])}
        row |= {"new_end_date": str(end) if end else None, "new_end_date_parsed": end, "old_end_date_parsed": datetime(2025, 1, 1).date()}
        rows.append(tuple(row[c] for c in NAMES))
    return spark.createDataFrame(rows, RECORD)


def in_order(df):
    return sorted((r.asDict() for r in df.collect()), key=lambda r: (r["received_at"], r["doc_id"]))


def as_set(df):
    return sorted(map(tuple, df.collect()), key=str)


def expected_history(rows):
    out = {}
    for r in rows:
        versions = out.setdefault(r["order_code"], [])
        state = versions[-1][2] if versions else (None, None, None, None, False)
        price = r["unit_price"] if r["change_type"] in ("NEW_ORDER", "CLOSED_ORDER") else r["new_price"] if r["change_type"] in ("PRICE_CHANGE", "PAYMENT_TERMS") else None
        now = (price, r["price_unit"]) if price is not None else state[:2]
        now += (r["new_term_days"] or state[2], r["new_end_date"] or state[3], state[4] or r["change_type"] == "CANCELLATION")
        if not versions or now != state:
            versions.append((r["doc_id"], r["received_at"], now))
    return {(o, i + 1): (v[0], v[1], vs[i + 1][1] if i + 1 < len(vs) else None, *v[2]) for o, vs in out.items() for i, v in enumerate(vs)}


def test_filing_in_batches(spark, scratch_dir):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, 1, 2, 3]), f"n{rng.randrange(12)}", rng.choice("AB"), "Processados") for i in range(80)]
    routed = spark.createDataFrame(rows, "doc_id long, run_id long, file_name string, folder string, status string")
    entries = [(rng.randrange(4), rng.choice("AB"), "Processados", f"n{rng.randrange(15)}", None) for _ in range(30)]
    ledger = spark.createDataFrame(entries * 2, "run_id long, site string, status string, file_name string, filed_at timestamp")
    for batch in (routed.where("doc_id < 30"), routed.where("doc_id >= 20"), routed):
        got = file_documents(batch, ledger, f"{scratch_dir}/archive")
    assert as_set(got) == as_set(archive.archive_merge(routed, ledger))
    names = {}
    for _, run, name, folder, _ in rows:
        if run is not None:
            names.setdefault((folder, name), []).append(run)
    for run, folder, _, name, _ in set(entries):
        names.setdefault((folder, name), []).append(run)
    assert {(r.folder, r.file_name): (r.first_run_id, r.filings) for r in got.collect()} == {k: (min(v), len(v)) for k, v in names.items()}
