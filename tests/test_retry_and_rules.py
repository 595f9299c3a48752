"""Changed rules, retried files and run results on rows made up for the test."""

import html
from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from orderlens.operators import documents, runs
from orderlens.operators.archive import route_documents
from orderlens.plans.archive import retry_archived
from orderlens.rules import DEFAULT_RULES
from orderlens.sources.listing import decode_references

DAY = datetime(2024, 5, 1)
OPEN = "Order No.\nA12 345678\nLocationA\nOPEN 1,00 BRL"


def test_documents_that_changed_rules_move(spark):
    texts = [
        (1, "Order No.\nA12 345678\nAMENDMENT\nPRICE CHANGE"),
        (2, "Order No.\nA12 345678\nAmendment\nprice change"),
        (3, "Order No.\nA12 345678\nopen 5 brl"),
        (3, "Order No.\nA12 345678\nopen 5 brl"),
        (4, "Order No.\nP12 345678\nAMENDMENT"),
        (5, "cancellation AMENDMENT"),
        (6, None),
        (7, OPEN),
        (8, ""),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    changed = documents.rule_change_impact(docs, replace(DEFAULT_RULES, any_case=True))
    assert sorted(map(tuple, changed.collect())) == [
        (1, "no_open_line", "PRICE_CHANGE"),
        (2, "unknown_amendment", "PRICE_CHANGE"),
        (3, "no_open_line", "NEW_ORDER"),
        (3, "no_open_line", "NEW_ORDER"),
    ]
    assert documents.rule_change_impact(docs, DEFAULT_RULES).count() == 0
    words = documents.rule_change_impact(docs, replace(DEFAULT_RULES, closed_prefixes=("A",))).collect()
    assert {(r.doc_id, r.new_outcome) for r in words} == {(i, "CLOSED_ORDER") for i in (1, 2, 3, 7)} | {(4, "no_open_line")}


def test_a_retry_files_recovered_names_once(spark, scratch_dir):
    docs = [(1, "a.pdf", 1, "nothing"), (2, "a.pdf", 2, OPEN), (3, "b.pdf", 3, OPEN), (4, "b.pdf", 3, "nothing"), (5, "c.pdf", 1, OPEN), (6, "A.pdf", 9, None)]
    rows = [(i, None, n, DAY.replace(day=d), t) for i, n, d, t in docs]
    order_docs = spark.createDataFrame(rows, "doc_id long, run_id long, file_name string, received_at timestamp, text string")
    not_done, done = "Nao Processados", "Processados"
    filed = [("LocationB", not_done, "a.pdf"), ("LocationB", not_done, "a.pdf"), ("Falha_Extracao", not_done, "a.pdf"), ("LocationB", not_done, "b.pdf")]
    filed += [("LocationB", not_done, "c.pdf"), ("LocationA", done, "c.pdf"), ("LocationB", not_done, "gone.pdf"), ("LocationB", done, "d.pdf")]
    ledger = spark.createDataFrame([(7, *f, DAY) for f in filed], "run_id long, site string, status string, file_name string, filed_at timestamp")
    routed = route_documents(documents.parse_documents(order_docs))
    for _ in range(2):
        got = retry_archived(routed, ledger, scratch_dir).collect()
        assert {(r.old_site, r.file_name): (r.doc_id, r.recovered, r.new_site, r.new_status, r.existing) for r in got} == {
            ("LocationB", "a.pdf"): (2, True, "LocationA", done, False),
            ("Falha_Extracao", "a.pdf"): (2, True, "LocationA", done, False),
            ("LocationB", "b.pdf"): (4, False, "LocationB", not_done, False),
            ("LocationB", "c.pdf"): (5, True, "LocationA", done, True),
            ("LocationB", "gone.pdf"): (None, False, "LocationB", not_done, False),
        }
        filings = spark.read.parquet(f"{scratch_dir}/ledger/rows").select("folder", "status", "file_name", "run_id").collect()
        assert list(map(tuple, filings)) == [("LocationA", done, "a.pdf", 8)]
        reports = spark.read.option("header", True).option("recursiveFileLookup", True).csv(f"{scratch_dir}/reports/*/run_id=8")
        assert reports.count() == 4  # two recovered files, in the summary and in the report of new orders


def test_every_run_has_a_result(spark):
    known = [
        (1, "Processamento", False),
        (2, "Processamento", True),
        (3, "Processamento", None),
        (4, "Download Todos", False),
        (5, "Download Especifico", False),
        (6, "Download Todos", True),
        (7, "Processamento novo", True),
        (8, None, False),
    ]
    table = spark.createDataFrame(known, "run_id long, routine string, stopped boolean")
    items = [(1, "Processamento", 5, 3, 0, 2), (2, "Processamento", 2, 1, 1, 0), (4, "Download Todos", 1, 0, 1, 0), (7, "Processamento novo", 1, 1, 0, 0)]
    counted = spark.createDataFrame(items, "run_id long, routine string, items long, successes long, failures long, existing long")
    stopped = "Automação interrompida pelo usuário."
    assert {r.run_id: tuple(r[1:]) for r in runs.run_results(table, counted).collect()} == {
        1: (True, 5, "Processamento concluído. Sucesso: 3, Falha: 0, Existentes: 2."),
        2: (False, 2, stopped),
        3: (True, 0, "Nenhum arquivo PDF encontrado para processar."),
        4: (True, 1, "Download de arquivos concluído!"),
        5: (True, 0, "Nenhum pedido encontrado para download com os critérios informados."),
        6: (False, 0, stopped),
        7: (None, 0, None),
        8: (None, 0, None),
    }


def test_character_references_are_decoded_once(spark):
    texts = ["Pe&ccedil;a &amp;lt; &#47;&#x2F;&#x1F600;", "&nbsp;a&#160;", "&unknown; & &;", "&#128;&#0;&#xD800;&#1114112;", "plain", "", "&Eacute;&amp;", "&fjlig;;"]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", decode_references(F.col("t"))).collect()
    assert {r[0]: r[1] for r in rows} == {t: html.unescape(t) for t in texts} | {None: None}
