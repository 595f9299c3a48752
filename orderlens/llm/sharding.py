"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Keys and virtual nodes lie on a ring of equal segments.  A key belongs to the
shard of the next virtual node clockwise; keys that would overfill it go on
clockwise to the next shard with room.  Capacities differ by one row at most
and add up to the number of rows, so every shard ends exactly full, while
most rows keep their shard when the number of shards changes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import read

SEGMENT_BITS = 12
VIRTUAL_NODES = 128


def ring_owners(shards: int, segment_bits: int = SEGMENT_BITS, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that owns each segment of the ring, by the next virtual node clockwise."""
    size = 1 << segment_bits
    nodes: dict[int, int] = {}
    for node in range(virtual_nodes):
        for shard in range(shards):
            digest = hashlib.sha256(f"shard {shard} node {node}".encode()).digest()
            nodes.setdefault(int.from_bytes(digest[:8]) % size, shard)
    owners, owner = [0] * size, nodes[min(nodes)]
    for segment in reversed(range(size)):
        owner = nodes.get(segment, owner)
        owners[segment] = owner
    return owners


def fill(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each segment out to shards.

    ``counts`` has the rows by segment.  Returns (segment, first rank, end
    rank, shard, slot of the first rank): owners are served first, then what
    overflows goes clockwise to the next segment whose owner has room.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    pieces, overflow = [], []

    def place(segment: int, start: int, end: int, shard: int) -> int:
        took = min(end - start, room[shard] - used[shard])
        if took:
            pieces.append((segment, start, start + took, shard, used[shard]))
            used[shard] += took
        return start + took

    for segment, count in sorted(counts.items()):
        rest = place(segment, 0, count, owners[segment])
        if rest < count:
            overflow.append((segment, rest, count))
    for segment, start, end in overflow:
        at = segment
        while start < end:
            at = (at + 1) % len(owners)
            start = place(segment, start, end, owners[at])
    return pieces


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``docs``.

    Shard sizes differ by one row at most.  Only the row counts of the ring's
    segments reach the driver.  Rows with a NULL or repeated key share a place
    on the ring and are dealt out like all others; an empty table stays empty.
    Keep ``docs`` narrow: its rows are shuffled once.
    """
    spark = docs.sparkSession
    point = F.xxhash64(F.col(key))
    segment = F.shiftrightunsigned(point, 64 - SEGMENT_BITS).cast("int")
    counts = {r["_segment"]: r["count"] for r in docs.groupBy(segment.alias("_segment")).count().collect()}
    pieces = spark.createDataFrame(
        fill(counts, ring_owners(shards), shards), "_segment int, _from long, _to long, shard int, _slot long"
    )
    in_segment = Window.partitionBy("_segment").orderBy("_point", *[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    ranked = (
        docs.drop("shard", "slot")
        .withColumns({"_segment": segment, "_point": point})
        .withColumn("_rank", F.row_number().over(in_segment).cast("long") - 1)
    )
    # At most one piece per segment and a few more for the overflow: a fixed bound.
    return (
        ranked.join(F.broadcast(pieces), "_segment")
        .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from"))
        .drop("_segment", "_point", "_rank", "_from", "_to", "_slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, with text size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = read(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return assign_shards(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
