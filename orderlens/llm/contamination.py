"""Removal of test-set passages from training texts, by a suffix automaton of the test items.

The items' words form one generalised suffix automaton: every run of words of
any item leads to a state.  Training texts are streamed through it word by
word; the state and the length of the longest match tell which items' windows
end at the word.  A window is ``WINDOW`` consecutive words of an item, or the
whole item if it is shorter.

The automaton of a large test set would not fit a task.  Items are therefore
cut into overlapping pieces, which keep every window, and dealt to blocks of
about ``BLOCK_WORDS`` words.  Texts pass through one block after another.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import read
from orderlens.session import store

WINDOW = 10
BLOCK_WORDS = 250_000
PIECE_WORDS = 1000

# Words are runs of digits, letters and characters beyond ASCII; only A-Z are put into lower case.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {b: b + 32 for b in range(65, 91)}
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


class Automaton:
    """Every run of words of some items, and the items whose windows a text contains."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]
        known = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in items if words]
        for _, words in known:
            state = 0
            for word in words:
                state = self._grow(state, word)

        self.owners: dict[int, set[str]] = {}
        for item, words in known:
            width = min(window, len(words))
            for _, state, length in self._matches(words):
                if length == width:
                    self.owners.setdefault(state, set()).add(item)
        # The closest state, from each one upwards, where a window ends.
        self.above = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.size.__getitem__):
            self.above[state] = state if state in self.owners else self.above[self.link[state]]

        # A text is only streamed where all neighbouring words are neighbours in some item, too.
        self.shortest = min((min(window, len(words)) for _, words in known), default=window)
        self.mask = (1 << max(10, sum(len(words) for _, words in known).bit_length() + 3)) - 1
        self.neighbours = np.zeros(self.mask + 1, bool)
        for _, words in known:
            self.neighbours[self._pairs(np.array(words, np.int64))] = True

    def _add(self, size: int, link: int, steps: dict[int, int]) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.size.append(size)
        return len(self.link) - 1

    def _grow(self, state: int, word: int) -> int:
        """The state of the run of ``state`` followed by ``word``."""
        steps, size = self.steps, self.size
        if word in steps[state]:
            return self._exact(state, word)
        new, at = self._add(size[state] + 1, 0, {}), state
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._exact(at, word)
        return new

    def _exact(self, state: int, word: int) -> int:
        """The state after ``word``, split off if it also stands for longer runs."""
        whole = self.steps[state][word]
        if self.size[whole] == self.size[state] + 1:
            return whole
        part = self._add(self.size[state] + 1, self.link[whole], dict(self.steps[whole]))
        self.link[whole] = part
        while state >= 0 and self.steps[state].get(word) == whole:
            self.steps[state][word] = part
            state = self.link[state]
        return part

    def _matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """For each word its place, and state and length of the longest match that ends there (a window at most)."""
        steps, link, size, window = self.steps, self.link, self.size, self.window
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in steps[state]:
                state = link[state]
                length = size[state]
            state = steps[state].get(word, 0)
            length = length + 1 if state else 0
            if length > window:
                length = window
            while size[link[state]] >= length > 0:
                state = link[state]
            yield at, state, length

    def _pairs(self, words: np.ndarray) -> np.ndarray:
        return (words[:-1] * 0x9E3779B1 + words[1:]) & self.mask

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words that lie in windows of items, and these items."""
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        if self.shortest > 1:
            near = self.neighbours[self._pairs(ids)] & (ids[:-1] >= 0) & (ids[1:] >= 0)
            bounds = np.flatnonzero(np.diff(near, prepend=False, append=False)).reshape(-1, 2)
            parts = bounds[bounds[:, 1] - bounds[:, 0] >= self.shortest - 1].tolist()
        else:
            parts = [(0, len(ids) - 1)]
        spans: list[tuple[int, int]] = []
        ends: set[int] = set()
        for first, last in parts:
            for at, state, length in self._matches(ids[first : last + 1].tolist()):
                state = self.above[state]
                while state:
                    width = min(self.size[state], self.window)
                    if width <= length:
                        start = first + at + 1 - width
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, first + at + 1))
                        ends.add(state)
                    state = self.above[self.link[state]]
        return spans, set().union(*(self.owners[s] for s in ends))


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places without overlaps, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _pieces(items: DataFrame, window: int) -> tuple[DataFrame, int]:
    """``item`` and ``words`` of overlapping pieces of the items, dealt to ``block``; the number of blocks."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(WORD.pattern), F.lit(0))
    cut = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("all_words")).where("size(all_words) > 0")
    starts = F.expr(f"sequence(0, greatest(size(all_words) - {window}, 0), {PIECE_WORDS})")
    cut = cut.select("item", "all_words", F.explode(starts).alias("start"))
    cut = cut.select("item", "start", F.slice("all_words", F.col("start") + 1, PIECE_WORDS + window - 1).alias("words"))
    cut = store(cut, "item-pieces")
    blocks = -(-(cut.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS)
    return cut.withColumn("block", F.pmod(F.xxhash64("item", "start", "words"), F.lit(max(1, blocks)))), blocks


def _marker(automaton):
    """Column function that adds what one block's automaton finds in a text."""

    @F.pandas_udf(FOUND)
    def mark(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, spans, items in zip(texts, before["spans"], before["items"]):
            words = words_of(text)
            found, owners = automaton.value.find(words)
            if len(spans):
                found = joined([*found, *((s["start"], s["end"]) for s in spans)])
            rows.append((len(words), [{"start": a, "end": b} for a, b in found], sorted(owners.union(items))))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return mark


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` as ``row`` and, as ``found``, what they share with the test items.

    ``found`` has the number of words of the text, the spans of its words that
    lie in a window of an item (``end`` exclusive), and the ids of these items
    as text.  A NULL text has no words, and an item without words no windows.
    Items that repeat an id are one item; those without an id are named "".
    """
    pieces, blocks = _pieces(items, window)
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<start: long, end: long>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), nothing.alias("found"))
    for block in range(max(1, blocks)):
        # About BLOCK_WORDS words at a time reach the driver and each task.
        own = [(r["item"], [w.encode() for w in r["words"]]) for r in pieces.where(F.col("block") == block).select("item", "words").collect()]
        mark = _marker(docs.sparkSession.sparkContext.broadcast(Automaton(own, window)))
        rows = rows.select("row", mark(F.col("row.text"), F.col("found")).alias("found"))
        if blocks > 1:
            rows = store(rows, "overlaps")
    return rows


def _without(text: Column, spans: Column) -> Column:
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, gone in zip(texts, spans):
            if len(gone):
                places = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
                kept, at = [], 0
                for span in gone:
                    kept.append(text[at : places[span["start"]][0]])
                    at = places[span["end"] - 1][1]
                text = "".join([*kept, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    return cut(text, spans)


def remove_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, longest: int = WINDOW, most_percent: int = 50) -> DataFrame:
    """``docs`` without test passages: columns unchanged, ``text`` without them.

    Spans of ``longest`` words or more are cut out of the text, shorter ones
    stay.  Documents of which spans cover more than ``most_percent`` are dropped.
    """
    covered = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    kept = find_overlaps(docs, items, window).where(100 * covered <= most_percent * F.col("found.n_words"))
    long = F.filter("found.spans", lambda s: s["end"] - s["start"] >= longest)
    return kept.select(*[_without(F.col("row.text"), long).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    rows = find_overlaps(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return rows.select(
        "row.doc_id",
        "found.n_words",
        F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )
