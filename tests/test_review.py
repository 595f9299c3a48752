"""Versions, line patterns, traced orders and fetch lists on rows made up for the test."""

import os
import random
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from orderlens.operators import downloads, versions
from orderlens.operators.tracing import trace_orders
from orderlens.plans.review import archive_versions

LISTING = "search_id long, run_id long, search_term string, page_no int, row_pos int, order_label string, part_number string"
LINKS = "link_id long, part_number string, order_label string, link_pos int, link_text string, url string"
FETCHES = "fetch_seq long, run_id long, part_number string, order_label string, status_code int, content binary, error string"


def test_versions_of_a_name(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(i, f"n{rng.randrange(6)}", datetime(2024, 1, 1) + timedelta(days=rng.randrange(30)), rng.choice(["a", "b", "B", "a ", None])) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, file_name string, received_at timestamp, text string")
    for batch in (docs.where("doc_id >= 40"), docs.where("doc_id < 50"), docs):
        got = archive_versions(batch, scratch_dir).collect()
    groups, last = {}, {}
    for doc, name, day, text in rows:
        if text is not None:
            groups.setdefault((name, text), []).append((day, doc))
            last[name] = max(last.get(name, (day, doc, text)), (day, doc, text))
    names = {}
    for (name, text), seen in sorted(groups.items(), key=lambda g: min(g[1])):
        names.setdefault(name, []).append((min(seen)[1], min(seen)[0], max(seen)[0], len(seen), last[name][2] == text))
    assert {(r.file_name, r.version): (r.doc_id, r.first_received_at, r.last_received_at, r.deliveries, r.latest) for r in got} == {
        (name, i + 1): v for name, found in names.items() for i, v in enumerate(found)
    }
    assert sorted(r.text for r in spark.read.parquet(f"{scratch_dir}/texts/rows").collect()) == ["B", "a", "a ", "b"]
    files = sum(len(f) for _, _, f in os.walk(scratch_dir))
    assert archive_versions(docs, scratch_dir).count() == len(got)
    assert sum(len(f) for _, _, f in os.walk(scratch_dir)) == files


def test_line_patterns_of_rejected_documents(spark):
    rng = random.Random(2)
    kinds = ["unknown_amendment", "no_open_line", "undecodable", "NEW_ORDER", "CANCELLATION"]
    line = [" Revision 12\r", "Revision 7", "revision 7", "Issued 03.02.2025", "", "  OPEN\t", "OPEN 1 234,50 BRL"]
    rows = [(k := rng.choice(kinds), None if k == "undecodable" else "\n".join(rng.choices(line, k=rng.randrange(5)))) for _ in range(60)]
    rows += [("NEW_ORDER", "only here"), ("no_open_line", "only there 5")]
    docs = spark.createDataFrame(rows, "outcome string, text string")
    expected = {}
    for kind, text in rows:
        for pattern in {re.sub("[0-9]+", "#", part.strip()) for part in (text or "").split("\n")} - {""}:
            expected.setdefault(pattern, []).append(kind)
    expected = {p: (k.count(kinds[0]), k.count(kinds[1]), k.count(kinds[3]) + k.count(kinds[4])) for p, k in expected.items()}
    got = versions.rejected_line_patterns(docs.select("outcome", versions.line_patterns(F.col("text")).alias("patterns")))
    assert {r.pattern: tuple(r[1:]) for r in got.collect()} == {p: n for p, n in expected.items() if n[0] + n[1]}


def test_orders_are_traced_once(spark):
    listed = [("A 1", "X1"), ("A 1", "X1"), ("A 2", "X2"), ("A 3", "X3_1"), ("A 4", "X4"), ("A 5", "X5"), ("A 6", "X6")]
    listing = spark.createDataFrame([(1, 1, None, 1, i, order, part) for i, (part, order) in enumerate(listed)], LISTING)
    links = spark.createDataFrame([(i, p, o, 1, "Pedido em PDF", "u") for i, (p, o) in enumerate(listed[:5])] + [(9, "A 6", "X6", 1, "Voltar", "u")], LINKS)
    tries = [("A 2 ", "X2", 404), ("A 3", "X3_1", 200), (" A 3", "X3_1", 500), ("A 4", "X4", 200), ("Z", "Z", 200)]
    fetches = spark.createDataFrame([(i, 1, p, o, s, None, None) for i, (p, o, s) in enumerate(tries)], FETCHES)
    outcomes = spark.createDataFrame([("A 4_X4.pdf", None), ("A 4_X4.pdf", None), ("A 5_X5.pdf", "NEW_ORDER"), ("Z_Z.pdf", None)], "file_name string, change_type string")
    ledger = spark.createDataFrame([("A 6_X6.pdf", "Processados"), ("A 6_X6.pdf", "Processados"), ("A 5_X5.pdf", "Nao Processados")], "file_name string, status string")
    got = {r.part_number: tuple(r[2:]) for r in trace_orders(listing, links, fetches, outcomes, ledger).collect()}
    assert got == {
        "A 1": (True, 0, False, "A 1_X1.pdf", 0, 0, False, "linked"),
        "A 2": (True, 1, False, "A 2_X2.pdf", 0, 0, False, "linked"),
        "A 3": (True, 2, True, "A 3_X31.pdf", 0, 0, False, "fetched"),
        "A 4": (True, 1, True, "A 4_X4.pdf", 2, 0, False, "delivered"),
        "A 5": (False, 0, False, "A 5_X5.pdf", 1, 1, False, "extracted"),
        "A 6": (False, 0, False, "A 6_X6.pdf", 0, 0, True, "archived"),
    }


def test_fetch_list_of_each_run(spark):
    runs = spark.createDataFrame([(1, "Download Todos"), (2, "Download Especifico"), (3, "Download Especifico"), (4, "Processamento")], "run_id long, routine string")
    pages = [(1, 1, None, "O1", "P1"), (1, 1, None, "O1", "P1"), (2, 1, "P2", "O2", "P2"), (3, 4, None, "O3", "P1"), (4, 2, "P3", "O4", "P3")]
    listing = spark.createDataFrame([(s, r, t, 1, i, o, p) for i, (s, r, t, o, p) in enumerate(pages)], LISTING)
    requests = spark.createDataFrame([(2, "P1"), (2, "P1"), (2, "P9"), (1, "P2")], "run_id long, part_number string")
    fetches = spark.createDataFrame([(1, 1, " P1", "O1", 200, None, None), (2, 1, "P2", "O2", 404, None, None)], FETCHES)
    links = spark.createDataFrame([(1, "P1", "O1", 1, "Pedido em PDF", "a"), (2, "P1", "O1", 3, "Pedido em PDF (rev 1)", "b"), (3, "P2", "O2", 1, "Anexos", "c")], LINKS)
    got = downloads.build_fetch_list(runs, listing, requests, fetches, links).collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, "P1", "O1", 3, "b"),
        (2, "P1", "O1", 3, "b"),
        (2, "P1", "O3", None, None),
        (3, "P1", "O3", None, None),
        (3, "P2", "O2", None, None),
        (3, "P3", "O4", None, None),
    ]
