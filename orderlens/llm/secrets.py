"""Secret scan: known patterns, and a battery of randomness tests for the rest.

Keys and tokens are drawn at random; words, paths and names are not.  Every
long run of encoding characters is read in the narrowest encoding that fits,
and three tests ask whether it looks like uniform draws from that alphabet:
chi-squared on the character counts, the number of runs above and below the
middle of the alphabet, and the serial correlation of neighbours.  A string is
cleared as ordinary where the Benjamini-Hochberg rule rejects randomness; the
strings that are left are reported.  The rule runs separately by encoding and
length, since short strings give the tests less to work with.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import let, read
from orderlens.session import store

# Kind, pattern, group whose length counts, least length of it.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
# Encoding, pattern of its strings, alphabet.  The first that fits is taken.  Lower and
# upper case lie in different halves, so that words make few runs.
ENCODINGS = (
    ("hex", "^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", DIGITS + "abcdef"),
    ("hex_upper", "^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", "^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", UPPER + "234567"),
    ("base36", "^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", DIGITS + LOWER),
    ("base36_upper", "^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", DIGITS + UPPER),
    ("base62", "^[0-9A-Za-z]+$", LOWER + DIGITS + UPPER),
    ("base64", "^[0-9A-Za-z+/]+$", LOWER + DIGITS + "+/" + UPPER),
)
FALSE_DISCOVERY_RATE = 0.05
# p-values are compared on a scale of tenths of a power of ten, down to 1e-30.
STEPS = 300

MATCH = "array<struct<start:int,m:string>>"
BLOCK = 128
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def matches(text: Column, pattern: str) -> Column:
    """(start, match) of each leftmost match of ``pattern``, in code points.

    Spark returns matches without places; the lengths of the pieces between
    them give the places.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.filter(
        F.zip_with(found, between, lambda m, b: F.struct(m.alias("m"), F.length(b).alias("gap"))), lambda p: p["m"].isNotNull()
    )

    def within(block: Column) -> Column:
        """Places of the matches of a block from its start, and its length."""
        return F.aggregate(
            block,
            F.struct(F.lit(0).alias("at"), F.array().cast(MATCH).alias("out")),
            lambda acc, p: F.struct(
                (acc["at"] + p["gap"] + F.length(p["m"])).alias("at"),
                F.concat(acc["out"], F.array(F.struct((acc["at"] + p["gap"]).alias("start"), p["m"].alias("m")))).alias("out"),
            ),
        )

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block, lambda x: F.struct((x["start"] + by).alias("start"), x["m"].alias("m")))

    # Every step copies the list so far.  Blocks keep the lists short, also in texts with many thousand matches.
    blocks = let(pairs, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda i: within(F.slice(p, i, BLOCK))))
    placed = F.aggregate(
        blocks,
        F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCH}>").alias("out")),
        lambda acc, b: F.struct((acc["at"] + b["at"]).alias("at"), F.concat(acc["out"], F.array(moved(b["out"], acc["at"]))).alias("out")),
        lambda acc: F.flatten(acc["out"]),
    )
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(MATCH))


def known_spans(text: Column, rank: int) -> Column:
    """Spans of the pattern at ``rank`` whose counted part is long enough."""
    kind, pattern, group, least = PATTERNS[rank]

    def long_enough(x: Column) -> Column:
        return F.length(F.regexp_extract(x["m"], pattern, group) if group else x["m"]) >= least

    def span(x: Column) -> Column:
        return F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (x["start"] + F.length(x["m"])).alias("end")
        )

    # The least lengths of whole matches go into the pattern's last quantifier where that changes no match.
    searched = pattern if group else pattern[:-1] + f"{{{least - len('AKIA') * (kind == 'access')},}}"
    return F.transform(F.filter(matches(text, searched), long_enough), span).cast(SPAN)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the normal distribution, by a logistic curve that is within 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0))))


def randomness(token: Column, alphabet: str) -> Column:
    """p-value of "``token`` is drawn uniformly from ``alphabet``": three tests, Bonferroni-corrected."""
    k, n = len(alphabet), F.length(token)
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
    squares = F.aggregate(
        F.array_distinct(F.split(token, "")),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
    )
    chi = squares * k / n - n
    p_chi = _upper_tail((chi - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))
    halves = F.translate(token, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
    runs = F.length(F.regexp_replace(halves, "0+|1+", "x"))
    p_runs = 2 * _upper_tail(F.abs(runs - 1 - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    middle, variance = (k - 1) / 2, (k * k - 1) / 12
    products = let(
        codes,
        lambda x: F.aggregate(
            F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda a, b: (a - middle) * (b - middle)),
            F.lit(0.0),
            lambda total, v: total + v,
        ),
    )
    p_serial = 2 * _upper_tail(F.abs(products) / (variance * F.sqrt(n - 1)))
    return F.least(F.lit(1.0), 3 * F.least(p_chi, p_runs, p_serial))


def judged_candidates(text: Column) -> Column:
    """Long runs of encoding characters: start, end, encoding, length class, and p-value as a step (0: p = 1)."""

    def judged(x: Column) -> Column:
        token = F.translate(x["m"], "-_", "+/")
        encoding = F.coalesce(*[F.when(token.rlike(pattern), F.lit(name)) for name, pattern, _ in ENCODINGS])
        p = F.coalesce(*[F.when(token.rlike(pattern), randomness(token, letters)) for _, pattern, letters in ENCODINGS])
        return F.struct(
            x["start"].alias("start"),
            (x["start"] + F.length(x["m"])).alias("end"),
            encoding.alias("encoding"),
            F.floor(F.log2(F.length(token).cast("double")) * 2).cast("int").alias("size_class"),
            F.least(F.lit(STEPS), F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-300)))).cast("int")).alias("step"),
        )

    return F.transform(matches(text, CANDIDATE), judged)


def cleared_from(found: DataFrame) -> DataFrame:
    """The least step at which randomness is rejected, by encoding and length class.

    Benjamini-Hochberg: the largest p-value that is no more than the rate
    times the share of strings with that p-value or a smaller one.
    """
    family = Window.partitionBy("encoding", "size_class")
    counts = found.groupBy("encoding", "size_class", "step").count()
    share = F.sum("count").over(family.orderBy(F.desc("step"))) / F.sum("count").over(family)
    return (
        counts.withColumn("share", share)
        .where(F.pow(F.lit(10.0), -F.col("step") / 10) <= FALSE_DISCOVERY_RATE * F.col("share"))
        .groupBy("encoding", "size_class")
        .agg(F.min("step").alias("cleared"))
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every text: ``doc_id`` and ``spans``, an array of (start, rank, kind, end).

    Kinds are those of ``PATTERNS`` and ``random`` for strings that only the
    tests find; a random string that touches a known span is not repeated.
    Offsets count code points, ends are exclusive.  A NULL or empty text has
    no spans; repeated rows give repeated results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.array_sort(F.concat(*[known_spans(text, rank) for rank in range(len(PATTERNS))]))
    scanned = store(docs.select("doc_id", known.alias("known"), judged_candidates(text).alias("found")), "secret-candidates")
    # One entry per encoding and length class: a few hundred at most.
    limits = {(r["encoding"], r["size_class"]): r["cleared"] for r in cleared_from(scanned.select(F.inline("found"))).collect()}
    by_family = F.from_json(F.lit(json.dumps({f"{e} {c}": step for (e, c), step in limits.items()})), "map<string,int>")

    def is_random(x: Column) -> Column:
        limit = F.element_at(by_family, F.concat_ws(" ", x["encoding"], x["size_class"]))
        touched = F.exists("known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
        return (x["step"] < F.coalesce(limit, F.lit(STEPS + 1))) & ~touched

    def span(x: Column) -> Column:
        return F.struct(x["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), F.lit("random").alias("kind"), x["end"].alias("end"))

    added = F.transform(F.filter("found", is_random), span).cast(SPAN)
    return scanned.select("doc_id", F.array_sort(F.concat("known", added)).alias("spans"))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, their digest, and all spans."""
    base = F.filter("spans", lambda x: x["rank"] < len(PATTERNS))
    counts = [
        F.size(F.filter("spans", lambda x: x["rank"] == rank)).cast("long").alias(f"n_{kind}")
        for rank, (kind, *_) in enumerate(PATTERNS)
    ]
    return find_secrets(read(spark, tables_dir, "documents")).select(
        "doc_id", *counts, F.sha2(F.encode(as_text(base), "UTF-8"), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans")
    )
