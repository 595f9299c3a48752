"""Routing, existing-file detection, run accounting and report order.

Expected values come from brute-force Python over small made-up rows.
"""

import random

from pyspark.sql import functions as F

from orderlens.operators import archive
from orderlens.operators.ordering import number_within_groups
from orderlens.operators.reports import report_order, summary_view, type_rank

ROUTED = "doc_id long, run_id long, file_name string, folder string, status string, reject_reason string"
LEDGER = "run_id long, site string, status string, file_name string, filed_at timestamp"


def test_process_documents_existing(spark):
    docs = [
        (1, 5, "a.pdf", "LocationA", "Processados", None),
        (2, 5, "a.pdf", "LocationA", "Processados", None),
        (3, 4, "a.pdf", "LocationA", "Processados", None),
        (4, 5, "b.pdf", "LocationB", "Nao Processados", "no_open_line"),
        (5, 6, "c.pdf", "LocationA", "Processados", None),
        (6, 3, "d.pdf", "LocationA", "Processados", None),
        (7, 6, "C.pdf", "LocationA", "Processados", None),
    ]
    ledger = [
        (5, "LocationB", "Nao Processados", "b.pdf", None),
        (4, "LocationB", "Nao Processados", "b.pdf", None),
        (4, "LocationB", "Nao Processados", "b.pdf", None),
        (6, "LocationA", "Processados", "c.pdf", None),
        (2, "LocationA", "Processados", "c.pdf ", None),
    ]
    routed = spark.createDataFrame(docs, ROUTED)
    led = spark.createDataFrame(ledger, LEDGER)
    got = {r.doc_id: r for r in archive.process_documents(routed, led).collect()}

    def brute(doc):
        d_id, run, name, folder, status, _ = doc
        key = (folder, status, name)
        by_ledger = any((l[1], l[2], l[3]) == key and l[0] < run for l in ledger)
        by_docs = any(
            (o[3], o[4], o[2]) == key and (o[1], o[0]) < (run, d_id) for o in docs if o[0] != d_id
        )
        return by_ledger or by_docs

    for doc in docs:
        r = got[doc[0]]
        assert r.existing == brute(doc), doc
        assert r.failed == (doc[5] is not None)
        assert r.success == (not r.failed and not r.existing)
    summary = {r.run_id: r for r in archive.run_summary(archive.process_documents(routed, led)).collect()}
    assert (summary[5].successes, summary[5].failures, summary[5].existing, summary[5].total) == (0, 1, 2, 2)
    assert summary[5].ok is False and summary[3].ok is True


def test_archive_merge(spark):
    outcomes = spark.createDataFrame(
        [(1, 3, "a.pdf", "LocationA", "Processados", None), (2, 1, "n.pdf", "LocationB", "Processados", None)], ROUTED
    )
    ledger = spark.createDataFrame(
        [(2, "LocationA", "Processados", "a.pdf", None), (2, "LocationA", "Processados", "a.pdf", None)], LEDGER
    )
    got = {r.file_name: r for r in archive.archive_merge(outcomes, ledger).collect()}
    assert (got["a.pdf"].first_run_id, got["a.pdf"].from_docs, got["a.pdf"].filings) == (2, False, 2)
    assert (got["n.pdf"].first_run_id, got["n.pdf"].from_docs, got["n.pdf"].filings) == (1, True, 1)


def test_number_within_groups_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = 0 if i % 3 == 0 else rng.randint(1, 40)
        rows.append((i, g if i % 101 else None, rng.randint(0, 20)))
    df = spark.createDataFrame(rows, "id long, g long, k long")
    got = {r.id: r.pos for r in number_within_groups(df, ["g"], ["k", "id"], "pos", num_partitions=16).collect()}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        for pos, r in enumerate(members, 1):
            expected[r[0]] = pos
    assert got == expected


RECORDS = "doc_id long, run_id long, change_type string, file_name string, price_unit long"


def test_report_order_and_summary(spark):
    recs = spark.createDataFrame(
        [
            (1, 1, "CLOSED_ORDER", "a", 5),
            (2, 1, "NEW_ORDER", "z", 7),
            (3, 1, "NEW_ORDER", "b", 8),
            (4, 1, None, "c", None),
            (5, None, "PRICE_CHANGE", "x", 9),
            (6, 2, "PRICE_CHANGE", "B", 1),
            (7, 2, "PRICE_CHANGE", "a", 1),
        ],
        RECORDS,
    )
    got = {r.doc_id: (r.type_rank, r.report_pos) for r in report_order(recs).collect()}
    assert got == {3: (1, 1), 2: (1, 2), 1: (7, 3), 5: (2, 1), 6: (2, 1), 7: (2, 2)}
    full = recs.select(
        "*",
        *[F.lit(None).alias(c) for c in ("order_code", "part_code", "part_code_compact", "new_base", "packaging",
                                          "transport", "stated_total", "computed_total", "totals_match", "unit_price")],
    )
    units = {r.doc_id: r.price_unit for r in summary_view(full).collect()}
    assert units == {1: 5, 2: 7, 3: 8, 5: None, 6: None, 7: None}
    assert recs.select(type_rank().alias("t")).where("t is null").count() == 1


def test_run_log_and_status(spark):
    from datetime import datetime

    from orderlens.operators.runs import notification_status, run_log

    items = spark.createDataFrame(
        [
            (1, "ana", "Processamento", datetime(2025, 3, 4, 10, 0), 3, 2, 1, 1),
            (2, None, "Download Todos", datetime(2025, 3, 5, 9, 0), 2, 0, 2, 0),
            (3, "bo", "Download Especifico", datetime(2025, 3, 6, 9, 0), 1, 1, 0, 0),
            (4, "cy", "Outra", datetime(2025, 3, 7, 9, 0), 5, 5, 0, 0),
        ],
        "run_id long, user_name string, routine string, started_at timestamp_ntz, items long, "
        "successes long, failures long, existing long",
    )
    log = {r.run_id: r for r in run_log(items).collect()}
    assert (log[1].manual_seconds, log[1].bot_seconds, log[2].user_name) == (270, 45, None)
    assert log[4].manual_seconds == 0
    assert run_log(items, manual_seconds_per_item=60, bot_seconds=30).where("run_id = 1").first().manual_seconds == 180
    status = {r.run_id: (r.status, r.subject) for r in notification_status(items).collect()}
    assert status[1] == ("SUCESSO/AVISO/FALHA", "Processamento de PDFs - SUCESSO/AVISO/FALHA - 04/03/2025")
    assert status[2] == ("FALHA", "Download de Todos os Pedidos - FALHA - 05/03/2025")
    assert status[3] == ("SUCESSO", "Download de Pedidos Específicos - SUCESSO - 06/03/2025")
