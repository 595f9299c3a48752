"""Mixing: sample documents so that sources, languages and topics reach target shares.

Documents are counted by cell (source, language, topic).  Iterative
proportional fitting rakes the token weights of the cells to the target of
each margin in turn until all hold together; a cell never gives more tokens
than it has.  Documents are then drawn with their cell's probability.
"""

from __future__ import annotations

import warnings

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import read, rows_where, words
from orderlens.session import store

# Topic and the pattern that shows it; the first that is found names the topic.
TOPICS = (
    ("licences", r"(?i)licensed under|all rights reserved|copyright"),
    ("code", r"(?m)^\s*(def |class |import |#include|function )|[{};]\s*$"),
    ("tables", r"\|[^|\n]*\|[^|\n]*\|"),
    ("contacts", r"[\w.+-]+@[\w-]+\.\w+|\+\d[\d ()-]{7,}"),
)
MARGINS = ("source", "lang", "topic")
KEEP = 0.7
EVENNESS = 0.2
TOLERANCE = 0.01
SWEEPS_A_ROUND, ROUNDS = 4, 4


def topic(text: Column) -> Column:
    return F.coalesce(*[F.when(text.rlike(pattern), F.lit(name)) for name, pattern in TOPICS], F.lit("general"))


def target_shares(cells: DataFrame, margin: str, targets: Mapping[str, float] | None) -> DataFrame:
    """Share of each value of ``margin``: as given, else the corpus share to the power 1 - EVENNESS.

    Values that ``targets`` doesn't name get no tokens; weights needn't add up to 1.
    """
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("_sum"))
    if targets is None:
        weight = F.pow(F.col("_sum"), F.lit(1 - EVENNESS))
    else:
        weight = F.coalesce(*[F.when(F.col(margin) == k, F.lit(float(v))) for k, v in targets.items()], F.lit(0.0))
    total = Window.partitionBy(F.lit(0))
    return sums.select(margin, F.try_divide(weight, F.sum(weight).over(total)).alias(f"_{margin}"))


def rake(cells: DataFrame, keep: float = KEEP, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Add ``rate``, the share of each cell's tokens to draw, to ``cells`` (the margins and ``tokens``).

    Aims at ``keep`` of all tokens.  Sweeps end when a whole sweep moves no
    cell by over 1 %, or after 16; then a warning tells that targets are missed.
    """
    start = cells
    for margin in MARGINS:
        start = start.join(target_shares(cells, margin, (targets or {}).get(margin)), margin)
    wanted = keep * F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    now = store(start.withColumns({"_wanted": wanted, "_weight": F.col("tokens") * F.lit(keep)}), "mix-cells")
    for _ in range(ROUNDS):
        for _ in range(SWEEPS_A_ROUND):
            now = now.withColumn("_before", F.col("_weight"))
            for margin in MARGINS:
                have = F.sum("_weight").over(Window.partitionBy(margin))
                scaled = F.col("_weight") * F.coalesce(F.try_divide(F.col(f"_{margin}") * F.col("_wanted"), have), F.lit(0.0))
                now = now.withColumn("_weight", F.least(F.col("tokens").cast("double"), scaled))
        now = store(now, "mix-cells")
        moved = now.agg(F.max(F.abs(F.col("_weight") - F.col("_before")) / F.col("tokens"))).first()[0]
        if (moved or 0.0) <= TOLERANCE:
            break
    else:
        warnings.warn(f"the targets can't all be met: the last sweep still moved a cell by {moved:.0%}")
    return now.select(*MARGINS, "tokens", F.try_divide("_weight", "tokens").alias("rate"))


def weigh(docs: DataFrame) -> DataFrame:
    """Add ``topic``, ``tokens`` and the cell's source and language to ``docs`` (needs text, source, lang)."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns(
        {"topic": topic(text), "tokens": F.greatest(F.lit(1), F.size(words(text))).cast("long")}
        | {f"_{m}_cell": F.coalesce(m, F.lit("")) for m in ("source", "lang")}
    )


def draw(weighed: DataFrame, keep: float = KEEP, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 42) -> DataFrame:
    """Add ``rate`` and ``kept`` to rows of ``weigh``; they are stored first, so that each text is read once."""
    weighed = store(weighed, "mix-weighed")
    cells = weighed.groupBy(F.col("_source_cell").alias("source"), F.col("_lang_cell").alias("lang"), "topic").agg(F.sum("tokens").alias("tokens"))
    rates = rake(store(cells, "mix-counts"), keep, targets).select(
        F.col("source").alias("_source_cell"), F.col("lang").alias("_lang_cell"), "topic", "rate"
    )
    number = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    joined = weighed.drop("rate", "kept").join(rates, ["_source_cell", "_lang_cell", "topic"])
    return joined.withColumn("kept", number < F.col("rate")).drop("_source_cell", "_lang_cell")


def mix(
    docs: DataFrame, keep: float = KEEP, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 42
) -> DataFrame:
    """Add ``topic``, ``tokens``, ``rate`` and ``kept`` to ``docs`` (needs doc_id, text, source, lang).

    A NULL source or language is a value of its own (the empty string).  The
    draw depends on ``doc_id`` and ``seed`` alone, so it can be repeated, and
    repeated rows stay or go together.  Texts without words weigh one token.
    Columns of ``docs`` that share a name with an added one are replaced.
    """
    return draw(weigh(docs), keep, targets, seed)


def draw_mix(docs: DataFrame, keep: float = KEEP, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """The rows of ``docs`` that are drawn, columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    weighed = weigh(docs.select("doc_id", "text", "source", "lang", row)).drop("text", "source", "lang")
    return draw(weighed, keep, targets).select(rows_where(F.col("kept")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its cell, its probability and whether it is drawn."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "lang", "text")
    return draw(weigh(docs).drop("text")).select("doc_id", "source", "lang", "topic", "tokens", "rate", "kept")
