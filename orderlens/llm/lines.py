"""Removal of repeated passages: runs of lines that occurred before.

Every line gets an id (a hash of its text).  Prefix doubling names the runs of
1, 2, 4, ... lines that start at each line; equal names mean equal runs, so the
lines that share a name are an interval of the suffix array of all line ids
with that common prefix.  Names replace ranks, which spares a global sort for
each doubling, and a run never leaves its document, so doubling needs no
shuffle either.

A run counts once it holds ``MIN_WORDS`` words.  A repeated run of any length
is covered by the shortest such runs that start or end at each of its lines;
those are named, grouped, and all copies but the first are deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import let, read, rows_where, words
from orderlens.session import store

MIN_WORDS = 50
NO_ID = -(1 << 63)


def _line_numbers(lines: Column) -> Column:
    """The places of the lines that have a word."""
    return F.filter(
        F.transform(lines, lambda x, i: F.when(F.length(F.trim(x, F.lit(" \t\n\x0b\f\r"))) > 0, i)), lambda i: i.isNotNull()
    )


def _doubled(runs: Column, step: int) -> Column:
    """Names and word counts of runs of ``2 * step`` lines from those of ``step`` lines; NULL beyond the end."""

    def pair(x: Column, i: Column) -> Column:
        y = F.get(runs, i + step)
        return F.when(
            x.isNotNull() & y.isNotNull(), F.struct(F.xxhash64(x["name"], y["name"]).alias("name"), (x["n"] + y["n"]).alias("n"))
        )

    return F.transform(runs, pair)


def _shortest_runs(levels: list[Column], min_words: int) -> Column:
    """For each line, the shortest run from it that has ``min_words`` words: (start, end, name); none near the end."""

    def extended(r: Column, x: Column, step: int) -> Column:
        name = F.xxhash64(r["name"], x["name"])
        return F.struct((r["end"] + step).alias("end"), (r["n"] + x["n"]).alias("n"), name.alias("name"))

    def advance(k: int) -> Callable[[Column], Column]:
        """Take on the next 2^k lines if the run still has too few words with them."""

        def step(r: Column) -> Column:
            x = F.get(levels[k], r["end"])
            return F.when(r["n"] + x["n"] < min_words, extended(r, x, 1 << k)).otherwise(r)

        return step

    def finish(r: Column) -> Column:
        x = F.get(levels[0], r["end"])
        return F.when(r["n"] + x["n"] >= min_words, extended(r, x, 1))

    def run(_: Column, i: Column) -> Column:
        reach = F.struct(i.alias("end"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("name"))
        for k in reversed(range(len(levels))):
            reach = let(reach, advance(k))
        return let(let(reach, finish), lambda r: F.when(r.isNotNull(), F.struct(i.alias("start"), r["end"].alias("end"), r["name"].alias("name"))))

    return F.filter(F.transform(levels[0], run), lambda r: r.isNotNull())


def named_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(key, start, end, name) of the shortest counting runs that start, and that end, at each line."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\n\x0b\f\r"))) > 0)
    first = docs.select(
        "key",
        F.transform(lines, lambda x: F.struct(F.xxhash64(x).alias("name"), F.size(words(x)).alias("n"))).alias("f0"),
    ).withColumn("b0", F.reverse("f0"))
    # Runs of 2^levels lines hold min_words words in any case, as blank lines don't count.
    levels = min_words.bit_length()
    for k in range(1, levels):
        first = first.withColumns({f"{side}{k}": _doubled(F.col(f"{side}{k - 1}"), 1 << (k - 1)) for side in "fb"})
    sides = first.select(
        "key",
        F.size("f0").alias("n_lines"),
        *[_shortest_runs([F.col(f"{side}{k}") for k in range(levels)], min_words).alias(side) for side in "fb"],
    )
    # Runs that end at a line were found from the end; turn their places round.  Their names are a family of their own.
    turned = F.transform(
        "b",
        lambda r: F.struct(
            (F.col("n_lines") - r["end"]).alias("start"), (F.col("n_lines") - r["start"]).alias("end"), F.xxhash64(r["name"], F.lit("b")).alias("name")
        ),
    )
    return sides.select("key", F.inline(F.concat("f", turned)))


def mark_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``removed_lines`` to ``docs``: the places (from 0) of lines in runs that occurred before.

    "Before" goes by ``doc_id``, then by line; the first copy stays.  Needs
    ``doc_id`` (long) and ``text``.  Blank lines are never marked, nor is
    anything in NULL or empty texts.  A NULL id comes first; rows that repeat
    an id count as one document, so that they aren't copies of each other.
    """
    key = F.coalesce("doc_id", F.lit(NO_ID))
    runs = store(named_runs(docs.select(key.alias("key"), F.coalesce("text", F.lit("")).alias("text")), min_words), "line-runs")
    place = F.struct("key", "start")
    firsts = store(
        runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("name", "first"),
        "repeated-runs",
    )
    later = (
        runs.join(firsts, "name")
        .where(place > F.col("first"))
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "end")).alias("_runs"))
    )
    return (
        docs.withColumn("_key", key)
        .join(later, F.col("_key") == later["key"], "left")
        .withColumn("_places", F.when(F.col("_runs").isNotNull(), _line_numbers(F.split("text", "\n"))))
        .withColumn(
            "removed_lines",
            F.coalesce(
                F.sort_array(
                    F.array_distinct(
                        F.flatten(F.transform("_runs", lambda r: F.slice("_places", r["start"] + 1, r["end"] - r["start"])))
                    )
                ),
                F.array().cast("array<int>"),
            ),
        )
        .drop("_key", later["key"], "_runs", "_places")
    )


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the places ``removed``."""
    kept = let(
        F.split(text, "\n"),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed), lambda i: F.get(lines, i)), "\n"
        ),
    )
    return F.when(F.size(removed) > 0, kept).otherwise(text)


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated passages; documents of which no word is left go, columns stay."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    marked = mark_repeats(docs.select("doc_id", "text", row), min_words).withColumn("_text", without_lines(F.col("text"), F.col("removed_lines")))
    left = (F.size("removed_lines") == 0) | F.col("_text").rlike(r"[^\x20\x09-\x0D]")
    return marked.withColumns({"_left": left, "_row": F.col("_row").withField("text", F.col("_text"))}).select(rows_where(F.col("_left")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the places of its repeated lines and the text that is left."""
    marked = mark_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "removed_lines", without_lines(F.col("text"), F.col("removed_lines")).alias("text"))
