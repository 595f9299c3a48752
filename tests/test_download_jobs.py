"""Download jobs at sf0.01 against brute force over collected inputs."""

import os
from collections import defaultdict

import pytest

from orderlens.plans import downloads as jobs



@pytest.fixture(scope="module")
def inputs(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    listing = [r.asDict() for r in jobs.listing(spark, base).collect()]
    requests = [r.asDict() for r in jobs.requests(spark, base).collect()]
    fetches = [r.asDict() for r in jobs.fetches(spark, base).drop("content").collect()]
    runs = [r.asDict() for r in spark.read.parquet(os.path.join(base, "runs.parquet")).collect()]
    return base, listing, requests, fetches, runs


def _ok(f):
    return f["status_code"] is not None and 200 <= f["status_code"] <= 299


def test_pending_unmatched_coverage(spark, inputs):
    base, listing, requests, fetches, _ = inputs
    pairs = {(r["part_number"], r["order_label"]) for r in listing}
    fetched = {(f["part_number"].strip(), f["order_label"]) for f in fetches if _ok(f)}
    assert {tuple(r) for r in jobs.pending_orders(spark, base).collect()} == pairs - fetched
    listed_parts = {p for p, _ in pairs}
    misses = {(r["run_id"], r["part_number"]) for r in requests if r["part_number"] not in listed_parts}
    assert {(r.run_id, r.part_number) for r in jobs.unmatched_requests(spark, base).collect()} == misses
    asked = defaultdict(int)
    for r in requests:
        asked[r["part_number"]] += 1
    got = {r.part_number: r for r in jobs.request_coverage(spark, base).collect()}
    assert set(got) == set(asked)
    for part, n in asked.items():
        labels = {o for p, o in pairs if p == part}
        assert (got[part].requests, got[part].listed_orders) == (n, len(labels))
        assert got[part].downloaded_orders == len({o for o in labels if (part, o) in fetched})


def test_download_runs_and_summary(spark, inputs):
    base, listing, requests, fetches, runs = inputs
    routine = {r["run_id"]: r["routine"] for r in runs}
    report = jobs.download_all_orders(spark, base).collect()
    todos = {r for r, x in routine.items() if x == "Download Todos"}
    fetch_runs = {f["run_id"] for f in fetches}
    listed_general = {r["run_id"] for r in listing if r["search_term"] is None}
    assert sum(1 for r in report if not r.miss) == sum(1 for f in fetches if f["run_id"] in todos)
    assert {r.run_id for r in report if r.miss} == {r for r in todos if r not in fetch_runs and r not in listed_general}
    summary = {r.run_id: r for r in jobs.download_summary(spark, base).collect()}
    assert set(summary) == {r for r, x in routine.items() if x in ("Download Todos", "Download Especifico")}
    for r in report:
        assert summary[r.run_id].kind == "download_todos"
    for run_id, s in summary.items():
        assert s.attempts == s.successes + s.failures and s.ok is True
