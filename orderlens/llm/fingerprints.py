"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once; the hash names a bin and the
smallest hash of each bin is kept.  An empty bin takes the value of the first
filled bin in a random order of its own (optimal densification), so that two
texts agree in a bin with the probability of their Jaccard similarity.  The
fingerprint packs the four low bits of each bin into one hexadecimal digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import SHINGLE_WORDS, let, read, window_hashes, words
from orderlens.session import store

BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
PROBES = 16


def shingle_hashes(tokens: Column) -> Column:
    """Hashes of all five-word runs; of the whole text if it has fewer words; none without words."""
    whole = F.array(F.xxhash64(F.array_join(tokens, " ")))
    few = (F.size(tokens) > 0) & (F.size(tokens) < SHINGLE_WORDS)
    return F.when(few, whole).otherwise(window_hashes(tokens, SHINGLE_WORDS))


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each bin in bin order, NULL for an empty bin.

    The high bits are the bin, so sorting brings the bins together; a last
    possible value is added for each bin so that none is missing.
    """
    shift = 64 - BIN_BITS
    last = F.array(*[F.lit(((b + 1) << shift) - 1) for b in range(-BINS // 2, BINS // 2)])
    return let(
        F.sort_array(F.concat(hashes, last)),
        lambda s: F.transform(
            F.filter(s, lambda x, i: (i == 0) | (F.shiftright(F.get(s, i - 1), shift) != F.shiftright(x, shift))),
            lambda x, i: F.when(x != F.get(last, i), x),
        ),
    )


def _densified(bins: Column) -> Column:
    """``bins`` with each empty bin filled from the first filled one in its own random order."""

    def value(x: Column, i: Column) -> Column:
        probes = [F.get(bins, F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(PROBES)]
        others = F.transform(bins, lambda y, j: F.when(y.isNotNull(), F.struct(F.xxhash64(j, i).alias("o"), y.alias("y"))))
        return F.coalesce(x, *probes, F.array_min(others)["y"])

    return F.transform(bins, value)


def fingerprint(hashes: Column) -> Column:
    """One hexadecimal digit per bin; the empty string for a text without words."""
    digits = F.lit("0123456789abcdef")
    packed = let(
        _smallest_by_bin(hashes),
        lambda bins: F.array_join(
            F.transform(_densified(bins), lambda x: F.substring(digits, x.bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1))), ""
        ),
    )
    return F.when(F.size(hashes) > 0, packed).otherwise(F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, from 0 to 1.

    Unlike values agree in their low bits by chance once in 16; the estimate
    takes that share out.  Texts without words are like each other only.
    """
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda x: x)) / F.lit(float(BINS))
    chance = 1.0 / (1 << KEPT_BITS)
    estimate = F.greatest(F.lit(0.0), (same - chance) / (1 - chance))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(estimate)


def with_fingerprint(df: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` as column ``to``; equal texts get equal ones."""
    return (
        df.withColumn("_words", words(F.lower(F.col(text))))
        .withColumn("_hashes", shingle_hashes(F.col("_words")))
        .withColumn(to, fingerprint(F.col("_hashes")))
        .drop("_words", "_hashes")
    )


def following(ids: DataFrame) -> DataFrame:
    """Add to each distinct ``key`` the next lower one as ``next_key``; the highest follows the lowest.

    The keys are cut into ranges and linked inside each range; the ends of the
    ranges are linked by a table of one row per range.
    """
    n = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = F.col("key").desc()
    ranged = store(ids.repartitionByRange(n, down).withColumn("_range", F.spark_partition_id()), "key-ranges")
    linked = ranged.withColumn("_next", F.lead("key").over(Window.partitionBy("_range").orderBy(down)))
    in_order = Window.orderBy("_range")
    after = (
        ranged.groupBy("_range")
        .agg(F.max("key").alias("_top"))
        .select("_range", F.coalesce(F.lead("_top").over(in_order), F.first("_top").over(in_order)).alias("_after"))
    )
    return (
        linked.join(after, "_range")
        .withColumn("next_key", F.coalesce("_next", "_after"))
        .drop("_range", "_next", "_after")
    )


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version of it and the document that follows.

    Documents follow one another by descending ``doc_id``, the first after the
    last.  The edited text keeps the first half of the text; the rest is
    replaced by as many characters from the start of the following document.
    ``near_edited`` and ``near_next`` tell how like the document is to each.

    Needs ``doc_id`` (long) and ``text``; a NULL text is empty, a NULL id comes
    last, and rows that repeat an id count as one document, the longest.  The
    texts cross the network once whole and once as halves.
    """
    lowest = -(1 << 63)
    keyed = docs.select(F.coalesce("doc_id", F.lit(lowest)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    links = following(keyed.groupBy("key").agg(F.max(F.length("text")).alias("n")))
    before = links.select(F.col("next_key").alias("key"), F.col("key").alias("owner"), F.floor(F.col("n") / 2).cast("int").alias("lent"))
    marked = with_fingerprint(keyed.join(before, "key")).withColumn("n", F.length("text"))
    half = (F.col("n") - F.floor(F.col("n") / 2)).cast("int")
    own = F.struct(F.col("key").alias("to"), F.lit(True).alias("own"), "n", F.left("text", half).alias("part"), "fingerprint")
    lent = F.struct(F.col("owner").alias("to"), F.lit(False).alias("own"), "n", F.left("text", "lent").alias("part"), "fingerprint")
    row = F.struct("n", "part", "fingerprint")
    paired = (
        marked.select(F.inline(F.array(own, lent)))
        .groupBy("to")
        .agg(F.max(F.when(F.col("own"), row)).alias("a"), F.max(F.when(~F.col("own"), row)).alias("b"))
        .withColumn("edited", F.concat("a.part", "b.part"))
    )
    return with_fingerprint(paired, "edited", "edited_fingerprint").select(
        F.when(F.col("to") != lowest, F.col("to")).alias("doc_id"),
        F.col("a.n").cast("long").alias("n_chars"),
        "edited",
        F.col("a.fingerprint").alias("fingerprint"),
        "edited_fingerprint",
        likeness(F.col("a.fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited version, with their likeness."""
    pairs = compare_with_edited(read(spark, tables_dir, "documents"))
    return pairs.withColumn("edited_sha256", F.sha2(F.encode("edited", "UTF-8"), 256)).drop("edited")
