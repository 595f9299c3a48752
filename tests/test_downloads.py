"""Download side: names, outcomes, latest bodies, queue draining, listings.

Rows are made up for the test; expected values come from brute force in
plain Python where the rule is not a one-liner.
"""

from pyspark.sql import functions as F

from orderlens.operators import downloads as dl
from orderlens.sources.listing import parse_listing
from orderlens.sources.requests import cells_without_parts, load_part_requests

FETCH_SCHEMA = (
    "fetch_seq long, run_id long, part_number string, order_label string, "
    "requested_at timestamp, status_code int, content binary, error string"
)


def _fetches(spark, rows):
    full = [(s, r, p, o, None, c, b, e) for s, r, p, o, c, b, e in rows]
    return spark.createDataFrame(full, FETCH_SCHEMA)


def test_outcomes_and_latest(spark):
    f = _fetches(
        spark,
        [
            (1, 1, " 12.345/6_B ", "A45_1", 200, bytearray(b"x"), None),
            (2, 1, "PN 1", "A45_1", None, None, None),
            (3, 1, "PN 1", "A45_1", 404, None, None),
            (4, 2, "12.345/6_B", "A45_1", 201, bytearray(b""), None),
            (5, 2, "PN 2", "B1", None, None, "Connection reset"),
        ],
    )
    out = {r.fetch_seq: r for r in dl.download_outcomes(f).collect()}
    assert out[1].file_name == "12 345 6 B_A451.pdf" and out[1].status == "Sucesso" and out[1].part_number == "12.345/6_B"
    assert out[2].file_name == "PN_1_A45_1.pdf (FALHA)" and out[2].status == "Falha no download: Status Code: N/A"
    assert out[3].status == "Falha no download: Status Code: 404"
    assert out[5].status == "Falha no download: Connection reset"
    kept = {r.fetch_seq: r.kept for r in dl.latest_downloads(f).collect()}
    assert kept == {1: False, 4: True}
    store = dl.store_downloads(f).collect()
    assert [(r.file_name, r.fetch_seq, bytes(r.content)) for r in store] == [("12 345 6 B_A451.pdf", 4, b"")]
    empty = dl.empty_downloads(f).collect()
    assert [(r.fetch_seq, r.kept) for r in empty] == [(4, True)]
    retries = {(r.part_number, r.order_label): r for r in dl.fetch_retries(f).collect()}
    r = retries[("12.345/6_B", "A45_1")]
    assert (r.attempts, r.successes, r.first_seq, r.last_seq, r.final_ok) == (2, 2, 1, 4, True)
    assert retries[("PN 1", "A45_1")].final_ok is False


def _brute_drain(queue, attempts):
    """Replay the rounds literally."""
    pending = set(queue)
    used = {q: 0 for q in queue}
    drained = {}
    while any(used[q] < len(attempts.get(q, [])) for q in pending):
        for q in sorted(pending):
            if used[q] < len(attempts.get(q, [])):
                seq, ok = attempts[q][used[q]]
                used[q] += 1
                if ok:
                    drained[q] = seq
                    pending.discard(q)
    return used, drained


def test_drain_matches_round_replay(spark):
    # order -> ordered (seq, ok) attempts
    attempts = {
        ("P1", "O1"): [(1, True)],
        ("P1", "O2"): [(2, False), (3, True)],
        ("P2", "O3"): [(4, False), (5, False), (6, False), (7, True)],
        ("P2", "O4"): [],
        ("P3", "O5"): [(8, False), (9, False), (10, True)],
        ("P3", "O6"): [(11, False), (12, False), (13, False), (14, False), (15, False), (16, True), (17, True)],
        ("P3", "O7"): [(18, False), (19, False)],
    }
    queue = list(attempts)
    rows = []
    for (p, o), seqs in attempts.items():
        for seq, ok in seqs:
            rows.append((seq, 1, p + " ", o, 200 if ok else 500, None, None))
    f = _fetches(spark, rows)
    listing = spark.createDataFrame([(p, o) for p, o in queue], "part_number string, order_label string")
    got = {(r.part_number, r.order_label): r for r in dl.drain_order_queue(listing, f).collect()}
    used, drained = _brute_drain(queue, attempts)
    for q in queue:
        assert got[q].attempts == used[q], q
        assert got[q].drained == (q in drained)
        assert got[q].drained_seq == drained.get(q)


HTML = """<html><body><table class="table-results">
<tr><th>#</th><th>Pedido</th></tr>
<tr><td>1</td><td></td><td><a href="#"> A45000123 de 01.02.2024 </a></td><td> PN&nbsp;001 </td></tr>
<tr><td>2</td><td>x</td><td><span><a href="#">B45_2 de 02.02.2024</a></span></td><td>
  12&#47;3&nbsp;
</td></tr>
<tr><td>3</td><td></td><td>no link</td><td>PN 9</td></tr>
<tr><td>4</td><td></td><td><a href="#">C45</a></td><td></td></tr>
</table></body></html>"""


def test_parse_listing(spark):
    pages = spark.createDataFrame(
        [(1, 10, 7, None, 1, HTML), (2, 10, 7, None, 1, HTML)],
        "page_id long, search_id long, run_id long, search_term string, page_no int, html string",
    )
    rows = parse_listing(pages).orderBy("row_pos").collect()
    assert [(r.row_pos, r.order_label, r.part_number) for r in rows] == [
        (1, "A45000123", "PN\u00a0001"),
        (2, "B45_2", "12/3"),
        (3, "C45", ""),
    ]


def test_requests(spark):
    # request cells as typed into an uploaded sheet (made up for the test)
    sheets = spark.createDataFrame(
        [(1, 1, 1, " a; b,,a ;"), (2, 1, 2, None), (3, 1, 3, " ;, "), (4, 1, 4, "12345.0")],
        "row_id long, run_id long, row_no int, cell string",
    )
    parts = [(r.row_id, r.item_pos, r.part_number) for r in load_part_requests(sheets).orderBy("row_id", "item_pos").collect()]
    assert parts == [(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (4, 1, "12345.0")]
    empty = {r.row_id: r.reason for r in cells_without_parts(sheets).collect()}
    assert empty == {2: "null", 3: "blank"}


def test_select_orders_modes(spark):
    listing = spark.createDataFrame([("P1", "O1"), ("P1", "O1"), ("P2", "O2")], "part_number string, order_label string")
    f = _fetches(spark, [(1, 1, "P2", "O2", 200, None, None)])
    reqs = spark.createDataFrame([("P1",), ("P1",)], "part_number string")
    got = sorted(tuple(r) for r in dl.select_orders(listing, reqs, f).collect())
    assert got == [("especificos", "P1", "O1"), ("todos", "P1", "O1"), ("todos", "P2", "O2")]
    none = spark.createDataFrame([], "part_number string")
    got = sorted(tuple(r) for r in dl.select_orders(listing, none, f).collect())
    assert ("especificos", "P1", "O1") in got and ("especificos", "P2", "O2") not in got


def test_last_pdf_link(spark):
    links = spark.createDataFrame(
        [
            (1, "P", "O", 1, "Pedido em PDF", "u1"),
            (2, "P", "O", 3, "Pedido em PDF (rev 2)", "u3"),
            (3, "P", "O", 4, "Voltar", "u4"),
            (4, "P", "O2", 1, "pedido em pdf", "x"),
        ],
        "link_id long, part_number string, order_label string, link_pos int, link_text string, url string",
    )
    rows = dl.last_pdf_link(links).collect()
    assert [(r.order_label, r.link_pos, r.url, r.candidates) for r in rows] == [("O", 3, "u3", 2)]


def test_download_report_keeps_duplicates(spark):
    f = _fetches(spark, [(1, 1, "P", "O", 200, None, None), (2, 1, "P", "O", 200, None, None)])
    misses = spark.createDataFrame([(1, "Z", "FALHA NA BUSCA", "Nenhum resultado encontrado", False)] * 2,
                                   "run_id long, part_number string, file_name string, status string, ok boolean")
    report = dl.download_report(dl.download_outcomes(f), misses)
    assert report.count() == 4
    assert report.where(F.col("miss")).where(F.col("fetch_seq").isNull()).count() == 2
