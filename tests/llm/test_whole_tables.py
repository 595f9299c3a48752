"""Scores and edited texts of stored documents, compared with plain Python."""

import hashlib
import math
import zlib
from collections import Counter

from orderlens.llm.fingerprints import document_fingerprints
from orderlens.llm.scoring import document_scores

TEXTS = ["The cat\tsat on the mat", "the THE É é \U0001f600 end", None, "", "one", "cat cat cat\nunseen", "the dog  sat", "mat dog", "a b c d e f g", "odd number"]
ROWS = [(i * 3, TEXTS[i % len(TEXTS)] and f"{TEXTS[i % len(TEXTS)]} w{i % 7}") for i in range(60)]


def stored(spark, folder):
    spark.createDataFrame(ROWS, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return folder


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_single_word_scores(spark, scratch_dir):
    split = {i: [w for w in lower(t).split() if w] + [None] for i, t in ROWS}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in split}
    counts = Counter(w for i, words in split.items() if not held_out[i] for w in words)
    total = sum(counts.values())
    for r in document_scores(spark, stored(spark, scratch_dir)).collect():
        words = split[r.doc_id]
        known = sum(counts[w] > 0 for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(words), known, total)
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(r.base_score, expected, abs_tol=1e-6)
        assert r.score <= 0


def test_edited_texts(spark, scratch_dir):
    texts = {i: t or "" for i, t in ROWS}
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    found = document_fingerprints(spark, stored(spark, scratch_dir)).collect()
    assert len(found) == len(ROWS)
    prints = {}
    for r in found:
        text, half = texts[r.doc_id], len(texts[r.doc_id]) // 2
        edited = text[: len(text) - half] + texts[following[r.doc_id]][:half]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert prints.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint
