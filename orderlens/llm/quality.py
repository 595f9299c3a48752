"""Rule-based quality filter: one table of thresholds, one projection.

Each rule bounds one measure of a text.  The table is compiled into a single
select of native expressions; nothing is shuffled and no user function runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import let, read, rows_where, window_hashes, words

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_SHARE = 0.3

# Frequent function words, and the languages that they are of.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in is that it for was as with be by on are this "
    "der die das und zu den von mit dem ist ein eine nicht im sich "
    "le la les de des du et en un une est que pour dans au "
    "el los las y del se por con una no lo su para"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``least <= measure <= most`` (None: unbounded).

    With ``languages``, texts that are known to be in another language pass as well.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] = ()

    def passes(self) -> Column:
        value, ok = F.col(self.measure), F.lit(True)
        if self.least is not None:
            ok = ok & (value >= F.lit(self.least))
        if self.most is not None:
            ok = ok & (value <= F.lit(self.most))
        if self.languages:
            ok = ok | ~F.coalesce(F.col("lang").isin(*self.languages), F.lit(True))
        return ok


RULES = (
    Rule("word_length", "mean_word_chars", least=2.0, most=15.0),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "stop_word_share", least=0.01, languages=STOP_WORD_LANGUAGES),
    Rule("repeated_lines", "dup_line_share", most=0.5),
)


def repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose content occurs twice or more in the text.

    ``hashes`` are the hashes of all windows of ``REPEAT_WINDOW`` words.  Most
    texts repeat none, which a distinct count shows without sorting.
    """

    def covered(ordered: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["h"], F.get(ordered, i + 1)["h"]
            return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

        starts = F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x["i"]))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda x, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(REPEAT_WINDOW)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(ordered, covered)).otherwise(F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts and ratios that the rules bound to ``docs`` (needs ``text``)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(" \t\n\x0b\f\r"))) > 0)
    counted = (
        docs.withColumns({"_words": words(F.col("text")), "_lines": lines})
        .withColumn("_windows", window_hashes(F.col("_words"), REPEAT_WINDOW))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_windows")).cast("long"),
                "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
            }
        )
    )
    return counted.drop("_words", "_lines", "_windows").withColumns(
        {
            "mean_word_chars": F.try_divide("word_chars", "n_words"),
            "symbols_per_word": F.try_divide("n_symbols", "n_words"),
            "stop_word_share": F.try_divide("n_stop_words", "n_words"),
            "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
        }
    )


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept`` to ``docs`` (needs ``text`` and ``lang``).

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    8-word windows.  A NULL, empty or blank text has no words and fails.
    Repeated rows are judged alike; other columns pass through (columns that
    share a name with a measure are replaced).
    """
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MAX_REPEAT_SHARE) * n)
    broken = F.array_compact(F.array(*[F.when(~F.coalesce(r.passes(), F.lit(False)), F.lit(r.name)) for r in rules]))
    return (
        measure(docs)
        .withColumns({"base_failed": failed, "failed_rules": broken})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass the base test and all rules, columns unchanged."""
    verdict = judge(docs.select("text", "lang", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")), rules)
    return verdict.select(rows_where(F.col("kept")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read(spark, tables_dir, "documents").select("doc_id", "text", "lang")).drop("text", "lang")
