"""Test-set passages found and removed, on rows made up for the test."""

import random
import re

import pytest

from orderlens.llm import contamination
from orderlens.llm.contamination import WINDOW, find_overlaps, remove_overlaps


def brute_force(text, items):
    def split(t):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    words, hit, owners = split(text), set(), set()
    for item, t in items:
        own = split(t)
        width = min(WINDOW, len(own))
        windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set()
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in windows:
                hit.update(range(i, i + width))
                owners.add("" if item is None else str(item))
    return len(words), hit, owners


def rows(rng, n, longest):
    vocabulary = ["a", "b", "B", "é", "0x", "\U0001f600"]
    return ["".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n", "\x7f "]) for _ in range(rng.randrange(longest))) for _ in range(n)]


@pytest.mark.parametrize("block_words", [contamination.BLOCK_WORDS, 60])
def test_overlaps_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(contamination, "PIECE_WORDS", 7)
    rng = random.Random(4)
    items = [*enumerate(t for t in rows(rng, 12, 40) if len(t) > 12), (90, "a b é"), (90, "a a b b a"), (None, "0x b 0x b 0x"), (91, None), (92, " . ")]
    texts = [*rows(rng, 60, 60), None, "", "...", items[0][1] * 40]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    found = find_overlaps(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        hit = {i for s in r.found.spans for i in range(s.start, s.end)}
        assert (r.found.n_words, hit, set(r.found["items"])) == brute_force(r.row.text, items)
        assert r.row.found == "mine"


def test_passages_go_and_the_rest_stays(spark):
    item = " ".join(f"word{i}" for i in range(12))
    own = " ".join(f"mine{i}" for i in range(20))
    texts = [f"{own}. {item.upper()}! {own}", own, f"Only {item}", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    left = remove_overlaps(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"{own}. ! {own}", 1: own, 3: None}
    none = docs.where("false")
    assert remove_overlaps(none, none.selectExpr("doc_id item_id", "text")).count() == 0
    assert remove_overlaps(docs, none.selectExpr("doc_id item_id", "text")).count() == 4
