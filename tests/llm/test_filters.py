"""Quality rules, repeated passages, near duplicates and mixing on rows made up for the test."""

import random

import pytest

from orderlens.llm.lines import drop_repeats, mark_repeats
from orderlens.llm.mixing import draw_mix, mix
from orderlens.llm.near_duplicates import drop_near_duplicates, near_duplicates, shingle_set
from orderlens.llm.quality import judge, keep_good

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, _row int"
NAMES = ["doc_id", "text", "lang", "source", "n_chars", "kept", "_row"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "and", "of"]) if rng.random() < 0.3 else f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture()
def docs(spark):
    """Builds documents that also have columns whose names clash with those the operators add."""
    return lambda rows: spark.createDataFrame([(i, t, None, None, None, "mine", 7) for i, t in rows], SCHEMA)


ODD = [(None, None), (None, "x"), (5, ""), (5, ""), (6, " \n\t"), (7, "one two")]


def test_quality_counts_and_verdict(docs):
    eight = "a b c d e f g h"
    rows = [(1, prose(1, 100)), (2, f"{eight} {eight} " + prose(2, 20)), (3, "same line\nsame line\n\nother #x"), (4, "| # " * 40)]
    got = {r.doc_id: r for r in judge(docs(rows).select("doc_id", "text", "lang")).collect()}
    assert (got[1].n_words, got[1].n_repeat_words, got[1].base_failed, got[1].kept) == (100, 0, False, True)
    assert (got[2].n_words, got[2].n_repeat_words, got[2].base_failed) == (36, 16, True)
    assert (got[3].n_dup_lines, got[3].n_symbols, got[3].word_chars) == (1, 1, 23)
    assert not got[4].kept
    assert keep_good(docs(rows)).collect() == docs(rows).where("doc_id = 1").collect()


def test_stop_words_only_count_in_languages_that_have_a_list(spark):
    plain = " ".join(f"слово{i}" for i in range(40))
    rows = [(lang, plain) for lang in ("ru", "en", None)]
    kept = {r.lang: r.kept for r in judge(spark.createDataFrame(rows, "lang string, text string")).collect()}
    assert kept == {"ru": True, "en": False, None: False}


@pytest.mark.parametrize("operator", [keep_good, drop_repeats, drop_near_duplicates, draw_mix])
def test_odd_and_missing_rows_keep_their_columns(docs, operator):
    assert operator(docs([])).count() == 0
    found = operator(docs(ODD))
    assert found.columns == NAMES
    assert all(r.kept == "mine" and r._row == 7 for r in found.collect())


def test_later_copies_of_passages_go(docs):
    passage = prose(3, 30) + "\n" + prose(4, 30)
    rows = [(1, f"first\n{passage}\nend"), (2, f"second\n\n{passage}"), (3, passage), (4, "first\nend"), (None, None)]
    marked = {r.doc_id: r.removed_lines for r in mark_repeats(docs(rows)).collect()}
    assert marked == {1: [], 2: [2, 3], 3: [0, 1], 4: [], None: []}
    left = {r.doc_id: r.text for r in drop_repeats(docs(rows)).collect()}
    assert left == {1: rows[0][1], 2: "second\n", 4: "first\nend", None: None}


def test_the_least_length_of_passages_is_a_choice(docs):
    passage = "\n".join(prose(10 + i, 2) for i in range(75))
    rows = [(1, f"first\n{passage}"), (2, f"{passage}\nlast")]
    for least, removed in ((10, 75), (150, 75), (151, 0)):
        marked = {r.doc_id: len(r.removed_lines) for r in mark_repeats(docs(rows), least).collect()}
        assert marked == {1: 0, 2: removed}


def test_near_duplicates_equal_brute_force(docs):
    rng, rows = random.Random(9), []
    for group in range(12):
        base = prose(group, rng.choice([4, 5, 30, 200])).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, " "), (902, "")]
    sets = {i: set(shingle_set(t).tolist()) for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:  # smallest reachable id
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs(rows)).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_pairs_among_documents_that_are_nearly_alike_enough(docs):
    # All share 100 shingles: 72 % with any other document, 78 % with the one of the same pair.
    shared = prose(1, 104)
    rows = [(i, " ".join([shared, *(f"pair{i // 2}-{k}" for k in range(4)), *(f"own{i}-{k}" for k in range(15))])) for i in range(240)]
    got = {r.doc_id: r.component_id for r in near_duplicates(docs(rows)).collect()}
    assert got == {i: i - i % 2 for i in range(240)}


def test_one_row_of_each_group_stays_whatever_its_id(docs):
    a, b, c, d, e = (prose(50 + i, 40) for i in range(5))
    rows = [(None, a), (None, a), (None, b), (4, c), (4, c), (4, d), (9, e), (3, e), (None, e)]
    left = [(r.doc_id, r.text) for r in drop_near_duplicates(docs(rows)).collect()]
    assert sorted(left, key=str) == sorted([(None, a), (None, b), (4, c), (4, d), (3, e)], key=str)


def test_mix_meets_targets(spark):
    rows = [(i, prose(i % 50, 20), "en", "big" if i % 4 else "small", 0, "", 0) for i in range(4000)]
    mixed = mix(spark.createDataFrame(rows, SCHEMA), keep=0.4, targets={"source": {"big": 0.5, "small": 0.5}})
    tokens = {r.source: r[1] for r in mixed.where("kept").groupBy("source").sum("tokens").collect()}
    assert abs(tokens["big"] / sum(tokens.values()) - 0.5) < 0.05
    assert abs(sum(tokens.values()) / 80_000 - 0.4) < 0.05
