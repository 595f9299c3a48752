"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
import re
import zlib
from collections import Counter

import pytest

from orderlens.llm.spelling import LONGEST, count_words, group_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[at + 1 :] == (b[at + 1 :] if len(a) == len(b) else b[at:])


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("lengths", [(7, 11), (LONGEST - 1, LONGEST + 3)])
def test_variants_equal_brute_force(spark, lengths):
    rng, counts = random.Random(3), {}
    for _ in range(40):
        word = "".join(rng.choice("abÿ") for _ in range(rng.randrange(*lengths)))
        for _ in range(5):
            counts[word] = rng.choice([2, 3, 30, 300, 3000])
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + "b" + word[at:], word[:at] + word[at + 1 :], word[:at] + "c" + word[at + 1 :]])
    counts = {w: n for w, n in counts.items() if len(w) >= 7}
    got = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == brute_force(counts)


def test_very_long_words(spark):
    words = {"a" * 200_000: 50, "a" * 200_001: 2, "a" * 199_999 + "b": 3}
    got = {r.word: r.n_near for r in group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert got == dict(zip(words, (2, 1, 1)))


def test_words_are_counted_with_their_typos(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["Wörterbuch", "ÉCOLES-lessons", "shortly", "tiny", "x1abcdefgh"]) for _ in range(200)) for _ in range(9)]
    rows = [*enumerate(texts), (None, texts[0]), (3, None), (4, "")]
    expected = Counter()
    for doc, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc is None else doc}:{run}".encode())
            at = h % len(run)
            expected[run if h % 31 else run[:at] + run[at + 1 :]] += 1
    counted = count_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.word: r.n for r in counted.collect()} == {w: n for w, n in expected.items() if len(w) >= 7 and n >= 2}
    assert group_variants(counted.where("false")).count() == 0
