"""Groups of spelling variants: the words of a corpus that are one edit apart.

The words form a trie, stored as a table of edges from node to node.  A
search state is (word, position, node, edits): the letters of ``word`` before
``position`` lead to ``node`` with so many edits.  Level by level, all states
are joined with the edges of their depth and move on by one letter; a state
without an edit may spend one.  States with one edit that end together with a
word of the trie have found a neighbour.

One edit leaves the first or the second half of a word as it is.  So every word
enters the search half-way down, where few letters may follow; the same is done
with all words reversed.  Of two neighbours only one looks for the other.

A level is one join, so words of more than ``LONGEST`` letters go another way:
for each of their letters, all the others are hashed together and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import read
from orderlens.session import store

LEAST_LETTERS, LEAST_COUNT = 7, 2
LONGEST = 40
FORM_TIMES = 10
TYPO_EVERY = 31

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PAIR = "word string, near string"
END = "."


def with_typos(run: Column, doc_id: Column) -> Column:
    """The run in lower case; one in ``TYPO_EVERY``, chosen by a checksum, lacks a letter."""
    lower = F.translate(run, UPPER, LOWER)
    h = F.crc32(F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("")), lower).cast("binary"))
    at = (h % F.length(lower)).cast("int")
    shorter = F.concat(F.substring(lower, F.lit(1), at), F.substring(lower, at + 2, F.length(lower)))
    return F.when(h % TYPO_EVERY == 0, shorter).otherwise(lower)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of the words that are long and frequent enough."""
    runs = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"{LETTERS}{{{LEAST_LETTERS},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(runs).alias("run")).select(with_typos(F.col("run"), F.col("doc_id")).alias("word"))
    counts = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def _spelled(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards, marked at both ends, and the depth at which its search starts."""
    half = F.floor(F.length("word") / 2).cast("int")
    forwards = F.struct(F.concat(F.lit(">"), "word", F.lit(END)).alias("letters"), (half + 1).alias("start"))
    backwards = F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit(END)).alias("letters"), (F.length("word") - half + 1).alias("start"))
    return words.select(F.inline(F.array(forwards, backwards)))


def _letter(i: int) -> Column:
    """The ``i``-th letter after the position of a state; "" behind the end."""
    return F.expr(f"substring(letters, position + {i}, 1)")


def _neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words of at most ``LONGEST`` letters that are one edit apart, each once."""
    spelled = _spelled(words.where(F.length("word") <= LONGEST))
    positions = spelled.select("letters", F.explode(F.expr("sequence(start, length(letters) - 1)")).alias("position"))
    # States without an edit: each word leads to the node of its own first letters.
    unedited = store(positions.withColumn("node", F.expr("substring(letters, 1, position)")).sortWithinPartitions("position"), "unedited")
    edges = unedited.select(F.col("position").alias("depth"), "node", _letter(1).alias("letter"), _letter(2).alias("after")).distinct()
    edges = store(edges.sortWithinPartitions("depth"), "edges")

    first, last = edges.agg(F.min("depth"), F.max("depth")).first()
    frontier, found = None, []
    for depth in range(first, last + 1) if last else ():
        here = unedited.where((F.col("position") == depth) & (_letter(1) != END))
        # A later letter of the alphabet in place of the own one; the other word finds the earlier one.
        replaced = here.select("letters", "node", _letter(1).alias("beyond"), F.lit(None).cast("string").alias("wanted"), _letter(2).alias("after"), (F.col("position") + 1).alias("position"))
        # The next letter, leaving out the own one; of equal letters in a row the last is left out.
        deleted = here.where(_letter(1) != _letter(2)).select("letters", "node", F.lit("").alias("beyond"), _letter(2).alias("wanted"), _letter(3).alias("after"), (F.col("position") + 2).alias("position"))
        moves = replaced.unionByName(deleted)
        if frontier is not None:  # after an edit, only the own letter is left
            moves = moves.unionByName(frontier.select("letters", "node", F.lit("").alias("beyond"), _letter(1).alias("wanted"), _letter(2).alias("after"), (F.col("position") + 1).alias("position")))
        # Moves that the letter after the next one rules out are not made.
        joined = moves.join(edges.where(F.col("depth") == depth).drop("depth"), ["node", "after"])
        taken = joined.where("letter = wanted OR (wanted IS NULL AND letter > beyond)")
        moved = store(taken.select("letters", "position", F.concat("node", "letter").alias("node")), "frontier")
        ended = F.col("node").endswith(END)
        frontier = moved.where(~ended)
        found.append(moved.where(ended).select("letters", "node"))
    if not found:
        return words.sparkSession.createDataFrame([], PAIR)
    pairs = reduce(DataFrame.unionByName, found)

    def word(column: str) -> Column:
        inner = F.expr(f"substring({column}, 2, length({column}) - 2)")
        return F.when(F.col(column).startswith("<"), F.reverse(inner)).otherwise(inner)

    # Neighbours that share the first half are found forwards already.
    half = "floor(length(word) / 2)"
    again = F.col("letters").startswith("<") & F.expr(f"substring(word, 1, int({half})) = substring(near, 1, int({half}))")
    return pairs.select("letters", word("letters").alias("word"), word("node").alias("near")).where(~again).select("word", "near")


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _without_letters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of what is left of every word without the letter at ``left_out`` (-1: of the whole word).

    The letter's ``place`` is kept empty, or closed (-1).  Where equal letters
    follow each other, closing any of them leaves the same, so one is enough.
    """
    for batch in batches:
        for number, word in zip(batch["number"], batch["word"]):
            codes = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
            parts = (codes * _BASE >> np.uint64(17)) * np.cumprod(np.full(len(codes), _BASE))
            sums = np.cumsum(parts)
            closed = sums - parts + (sums[-1] - sums) * _INVERSE
            places, first = np.arange(len(codes)), np.flatnonzero(np.diff(codes, prepend=np.uint64(0)))
            yield pd.DataFrame(
                {
                    "number": number,
                    "length": len(codes),
                    "left_out": np.concatenate([[-1], places, first]),
                    "place": np.concatenate([[-1], places, np.full(len(first), -1)]),
                    "key": np.concatenate([sums[-1:], sums[-1] - parts, closed[first]]).astype(np.int64),
                }
            )


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words one edit apart of which one has more than ``LONGEST`` letters, each once."""
    long = store(words.where(F.length("word") >= LONGEST).select(F.monotonically_increasing_id().alias("number"), "word"), "long-words")
    keys = store(long.mapInPandas(_without_letters, "number long, length long, left_out long, place long, key long"), "letters-left-out")
    other = keys.select(F.col("number").alias("other"), F.col("left_out").alias("other_out"), F.col("length").alias("other_length"), "place", "key")
    replaced = "place >= 0 AND length = other_length AND number < other"
    deleted = "place < 0 AND left_out >= 0 AND other_out < 0 AND length = other_length + 1"
    pairs = keys.join(other, ["key", "place"]).where(f"length > {LONGEST} AND (({replaced}) OR ({deleted}))").select("number", "other", "left_out", "place")
    near = long.select(F.col("number").alias("other"), F.col("word").alias("near"))
    without = [f"overlay({w} PLACING '' FROM int(left_out) + 1 FOR 1)" for w in ("word", "near")]
    exact = F.expr(f"{without[0]} = IF(place < 0, near, {without[1]})")
    return pairs.join(long, "number").join(near, "other").where(exact).select("word", "near")


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``near`` of all pairs of distinct words that differ by one letter added, left out or replaced.

    Each pair is there in both directions.
    """
    pairs = _neighbours(words).unionByName(_long_neighbours(words))
    return pairs.select(F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))))


def group_variants(words: DataFrame) -> DataFrame:
    """Each of the ``words`` (``word``, ``n``) with the form it is a variant of, if any.

    ``form`` is the most frequent neighbour (ties: the first in code-point
    order), if it occurs ``FORM_TIMES`` times as often; ``form_n`` is its count.
    ``root`` follows forms to the last one.  ``n_near`` counts neighbours.
    """
    near_counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = neighbours(words).join(near_counts, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    grouped = words.join(near, "word", "left")
    variant = -F.col("best.minus_n") >= FORM_TIMES * F.col("n")
    grouped = store(grouped.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(variant, F.col("best.near")).alias("form"), F.when(variant, -F.col("best.minus_n")).alias("form_n")), "variants")

    # Counts grow tenfold with every form, so chains are short; each round doubles the steps followed.
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return grouped.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return group_variants(store(count_words(read(spark, tables_dir, "documents")), "word-counts"))
