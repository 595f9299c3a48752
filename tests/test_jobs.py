"""Whole jobs: folder reading, written outputs and rerun idempotency."""

import os

from pyspark.sql import functions as F

from orderlens.plans import archive as archive_jobs
from orderlens.session import job_dir
from orderlens.sources.inbox import decode_documents, read_inbox_folder, scan_documents


def test_read_real_folder(spark, scratch_dir):
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(os.path.join(inbox, "LocationA", "Processados"))
    # made-up document bodies: UTF-8 text with form feeds between pages
    files = {
        "PN 1_A45000001.pdf": "Order No.\nA 45 000001\x0cOPEN 1,00 BRL",
        "B.PDF": "x",
        "notes.txt": "not a document",
    }
    for name, body in files.items():
        with open(os.path.join(inbox, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    with open(os.path.join(inbox, "LocationA", "Processados", "old.pdf"), "w") as fh:
        fh.write("filed earlier")
    listed = read_inbox_folder(spark, inbox)
    folder = "file:" + inbox if not inbox.startswith("file:") else inbox
    docs = decode_documents(scan_documents(listed, folder))
    got = {r.file_name: r.text for r in docs.collect()}
    assert got == {"PN 1_A45000001.pdf": "Order No.\nA 45 000001\nOPEN 1,00 BRL", "B.PDF": "x"}


def newest_result(spark, job, tables_dir):
    base = job_dir(spark, job, tables_dir)
    return f"{base}/{max(os.listdir(base.replace('file:', '')))}"


def test_rerun_has_no_rows_of_earlier_results(spark, scratch_dir):
    from orderlens.plans import documents as document_jobs

    def documents(rows):
        table = spark.createDataFrame(rows, "doc_id long, run_id long, file_name string, received_at timestamp, text string")
        table.write.mode("overwrite").parquet(f"{scratch_dir}/order_docs.parquet")

    # made-up documents; the second one is read better the second time
    documents([(1, 1, "PN 1_A1.pdf", None, None), (2, 2, "PN 2_A2.pdf", None, None)])
    assert document_jobs.rejected_documents(spark, scratch_dir).count() == 2
    documents([(1, 1, "PN 1_A1.pdf", None, None), (2, 2, "PN 2_A2.pdf", None, "Order No.\nA 45 000001\nOPEN 1,00 BRL")])
    assert [r.doc_id for r in document_jobs.rejected_documents(spark, scratch_dir).collect()] == [1]


def test_process_order_docs_rerun_changes_nothing(spark, odd_dir):
    first = archive_jobs.process_order_docs(spark, odd_dir)
    before = sorted(map(tuple, first.collect()))
    records_before = first.where(F.col("change_type").isNotNull()).count()
    out = newest_result(spark, "process_order_docs", odd_dir)
    ledger_before = spark.read.parquet(f"{out}/ledger").count()
    log_before = spark.read.option("header", "true").option("sep", ";").csv(f"{out}/run_log").count()
    again = archive_jobs.process_order_docs(spark, odd_dir)
    assert sorted(map(tuple, again.collect())) == before
    assert newest_result(spark, "process_order_docs", odd_dir) != out
    out = newest_result(spark, "process_order_docs", odd_dir)
    assert spark.read.parquet(f"{out}/ledger").count() == ledger_before
    assert spark.read.option("header", "true").option("sep", ";").csv(f"{out}/run_log").count() == log_before
    # each archive key is filed once
    ledger = spark.read.parquet(f"{out}/ledger")
    assert ledger.groupBy("site", "status", "file_name").count().where(F.col("count") > 1).count() == 0
    # the run log is ';'-separated text with a header
    log_dir = os.path.join(out.replace("file:", ""), "run_log")
    part = next(
        os.path.join(root, f) for root, _, names in os.walk(log_dir) for f in names if f.endswith(".csv")
    )
    with open(part, encoding="utf-8") as fh:
        header = fh.readline().strip()
    assert header == "user_name;routine;run_ts;items;manual_seconds;bot_seconds"
    # every record of a run appears in that run's summary report
    summary = spark.read.option("header", "true").csv(f"{out}/reports/RESUMO")
    assert summary.count() == records_before


def test_process_real_folder(spark, scratch_dir):
    from orderlens.plans.inbox import process_folder

    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(os.path.join(inbox, "LocationB", "Processados"))
    # made-up documents; one file is deliberately corrupt (invalid UTF-8)
    bodies = {
        "PN 1_A45000001.pdf": "Order No.\nA 45 000001\nPlant LocationA\x0cOPEN 1,00 BRL".encode(),
        "PN 2_A45000002.PDF": b"\xff\xfe",
        "PN 3_A45000003.pdf": "Order No.\nA 45 000003\nNo items".encode(),
    }
    for name, body in bodies.items():
        with open(os.path.join(inbox, name), "wb") as fh:
            fh.write(body)
    with open(os.path.join(inbox, "LocationB", "Processados", "PN 9_A45000009.pdf"), "wb") as fh:
        fh.write(b"filed earlier")
    ledger = spark.createDataFrame(
        [(1, "LocationA", "Processados", "PN 1_A45000001.pdf", None)],
        "run_id long, site string, status string, file_name string, filed_at timestamp",
    )
    out = os.path.join(scratch_dir, "out")
    rows = {r.file_name: r for r in process_folder(spark, inbox, ledger, 2, out).collect()}
    assert set(rows) == set(bodies)
    a = rows["PN 1_A45000001.pdf"]
    assert (a.folder, a.status, a.change_type, a.existing, a.success) == ("LocationA", "Processados", "NEW_ORDER", True, False)
    b = rows["PN 2_A45000002.PDF"]
    assert (b.folder, b.status, b.reject_reason, b.failed) == ("Falha_Extracao", "Nao Processados", "undecodable", True)
    c = rows["PN 3_A45000003.pdf"]
    assert (c.folder, c.status, c.reject_reason) == ("LocationB", "Nao Processados", "no_open_line")
    assert sorted(os.listdir(inbox)) == sorted(list(bodies) + ["LocationB"])


def test_rerun_of_an_inbox_replaces_the_run(spark, scratch_dir):
    from orderlens.plans.inbox import process_folder

    inbox, out = os.path.join(scratch_dir, "changing"), os.path.join(scratch_dir, "changing-out")
    os.makedirs(inbox)
    ledger = spark.createDataFrame([], "run_id long, site string, status string, file_name string, filed_at timestamp")

    def process(run, body):
        # a made-up document, whose text is read differently the second time
        with open(os.path.join(inbox, "PN 1_A45000001.pdf"), "w", encoding="utf-8") as fh:
            fh.write(body)
        process_folder(spark, inbox, ledger, run, out).collect()
        records = spark.read.parquet(f"{out}/records").where(F.col("run_id") == run)
        reports = {
            sheet: spark.read.option("header", "true").csv(f"{out}/reports/{sheet}").where(F.col("run_id") == run).count()
            for sheet in os.listdir(f"{out}/reports")
        }
        return [r.change_type for r in records.collect()], sum(reports.values())

    order = "Order No.\nA 45 000001\nPlant LocationA\fOPEN 1,00 BRL"
    assert process(6, order) == (["NEW_ORDER"], 2)
    assert process(7, order) == (["NEW_ORDER"], 2)
    assert process(7, "Order No.\nA 45 000001\nNo items") == ([None], 0)
    assert spark.read.parquet(f"{out}/records").count() == 2


def test_empty_inbox_gets_a_summary(spark, scratch_dir):
    from orderlens.plans.inbox import process_folder

    inbox, out = os.path.join(scratch_dir, "no-files"), os.path.join(scratch_dir, "no-files-out")
    os.makedirs(inbox)
    ledger = spark.createDataFrame([], "run_id long, site string, status string, file_name string, filed_at timestamp")
    assert process_folder(spark, inbox, ledger, 7, out).count() == 0
    rows = spark.read.parquet(f"{out}/run_summary").collect()
    assert [(r.run_id, r.successes, r.failures, r.existing, r.total, r.ok) for r in rows] == [(7, 0, 0, 0, 0, True)]


def test_stream_keeps_its_first_run_number(spark, scratch_dir):
    from orderlens.streaming.jobs import kept_first_run

    kept, checkpoint = os.path.join(scratch_dir, "first_run"), os.path.join(scratch_dir, "stream-checkpoint")
    ledger = spark.createDataFrame([(4,)], "run_id long")
    assert kept_first_run(spark, ledger, kept, checkpoint) == 5
    os.makedirs(checkpoint)
    grown = spark.createDataFrame([(4,), (9,)], "run_id long")
    assert kept_first_run(spark, grown, kept, checkpoint) == 5
