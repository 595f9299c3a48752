"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its five-word shingles.  Equal sets are joined at
once.  The MinHash signatures of the distinct sets are sorted in several
orders, each led by hashes of its own.  Documents that share a prefix with
their neighbours in an order form a region; where a region is crowded, a longer
prefix is asked for, so depth follows density.  Inside a region signatures are
compared, and pairs that may be alike leave the task: all of them where they
are few, else spanning forests, which keep in one piece what may belong
together.  The pieces of all orders make clusters: documents of different
clusters are not alike.

Inside a cluster the full shingle sets are compared, in cells of bounded size,
and only links that join two groups leave a cell.  So each set is sent once
for a small cluster, and no step makes more rows than it has documents in
cells.  In a cluster of more than one cell the pairs of the forests are
confirmed first, and only documents outside the largest group that this gives
are compared with all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.text import SHINGLE_WORDS, read
from orderlens.session import store

SIMILARITY_PERCENT = 75
ORDERS, DEPTH = 12, 8
HASHES = ORDERS * DEPTH
FIRST_DEPTH = 2
# Signatures agree in 75 % of the hashes give or take 4.4 %; pairs under this share are no candidates.
LEAST_AGREEMENT = 0.58
BLOCK = 1024
HUBS, FORESTS = 2, 2
MOST_CARRIED = 16 * BLOCK
# A cell holds sets of so many shingles; each set counts as ROW_SHINGLES more, which bounds the rows.
CELL_SHINGLES, ROW_SHINGLES = 1 << 20, 2000
NO_ID = (1 << 63) - 1

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(2024).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles, A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < SHINGLE_WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(tokens), 1)], np.uint64)
    ids = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    n = len(ids) - SHINGLE_WORDS + 1
    mixed = ids[:n].copy()
    for k in range(1, SHINGLE_WORDS):
        mixed ^= mixed >> np.uint64(29)
        mixed *= _MIX
        mixed += ids[k : n + k]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _MIX)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of each of ``HASHES`` hashes over the set (32 bits each)."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 2048):
        hashed = (shingles[at : at + 2048, None] * _FACTORS) >> np.uint64(32)
        np.minimum(least, hashed.min(axis=0).astype(np.uint32), out=least)
    return least


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for key, text in zip(batch["key"], batch["text"]):
            shingles = shingle_set(text)
            if len(shingles):
                rows.append((key, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signature(shingles).astype(">u4").tobytes()))
            else:
                rows.append((key, 0, None, None))
        yield pd.DataFrame(rows, columns=["key", "n_shingles", "set_id", "signature"])


def _forests(agreement: np.ndarray, least: int) -> np.ndarray:
    """Edges of ``FORESTS`` edge-disjoint maximum spanning forests over pairs of ``least`` agreement."""
    left, size, edges = agreement.copy(), len(agreement), []
    for _ in range(FORESTS):
        best, source = np.full(size, -1, np.int16), np.zeros(size, np.int64)
        out = np.ones(size, bool)
        for _ in range(size):
            node = int(np.where(out, best, -2).argmax())
            if best[node] >= least:
                edges.append((source[node], node))
                left[source[node], node] = left[node, source[node]] = 0
            out[node] = False
            closer = out & (left[node] > best)
            best[closer], source[closer] = left[node][closer], node
    return np.array(edges, np.int64).reshape(-1, 2)


def _typical(codes: np.ndarray) -> np.ndarray:
    """Places of the rows that agree most with the most common value of each hash."""
    common = np.array([np.bincount(column, minlength=256).argmax() for column in codes.T], np.uint8)
    return np.argsort(-(codes == common).sum(axis=1), kind="stable")[:HUBS]


def _agreement(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes that each two rows have in common; none where their sizes rule out that they are alike."""
    n = len(codes)
    agreement = np.zeros((n, n), np.int16)
    for column in codes.T if n > 48 else ():
        agreement += column[:, None] == column[None, :]
    if n <= 48:
        agreement += (codes[:, None, :] == codes[None, :, :]).sum(axis=2, dtype=np.int16)
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    agreement[100 * small < SIMILARITY_PERCENT * large] = 0
    np.fill_diagonal(agreement, 0)
    return agreement


def region_pairs(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pairs of rows of one region that may be alike: all, or as many as keep them in one piece."""
    n, least = len(codes), int(LEAST_AGREEMENT * HASHES)
    agreement = _agreement(codes, sizes)
    found = np.argwhere(np.triu(agreement >= least))
    if len(found) <= (HUBS + FORESTS) * n:
        return found
    hubs = _typical(codes)
    to_hubs = np.argwhere(agreement[:, hubs] >= least)
    return np.concatenate([_forests(agreement, least), np.column_stack([to_hubs[:, 0], hubs[to_hubs[:, 1]]])])


def _regions(labels: np.ndarray, codes: np.ndarray, start: int, end: int, depth: int) -> Iterator[np.ndarray]:
    """Rows to compare together: [start, end) shares ``depth`` hashes; crowded regions are cut at the next one."""
    if end - start <= BLOCK:
        if end - start > 1:
            yield np.arange(start, end)
        return
    hubs = start + _typical(codes[start:end])
    if depth < DEPTH:
        cuts = start + 1 + np.flatnonzero(labels[start + 1 : end, depth] != labels[start : end - 1, depth])
    else:
        cuts = np.arange(start + BLOCK, end, BLOCK)
    bounds = [start, *cuts.tolist(), end]
    for a, b in zip(bounds, bounds[1:]):
        parts = _regions(labels, codes, a, b, depth + 1) if depth < DEPTH else [np.arange(a, b)]
        whole = False
        for part in parts:
            whole = True
            yield np.union1d(part, hubs)
        if not whole:
            yield np.union1d(np.arange(a, b), hubs)


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidate pairs from rows in the order of (order, label); a region may span batches.

    Regions that were not compared as a whole follow as ``unfinished`` rows, with the region as ``a`` and ``b``.
    """
    carried: pd.DataFrame | None = None
    unfinished: set[int] = set()

    def pairs(rows: pd.DataFrame, last: bool) -> tuple[pd.DataFrame, pd.DataFrame | None]:
        labels = np.frombuffer(b"".join(rows["label"]), ">u4").reshape(-1, DEPTH)
        codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(-1, HASHES)
        keys, sizes, regions = rows["key"].to_numpy(), rows["n_shingles"].to_numpy(), rows["region"].to_numpy()
        bounds = [0, *(1 + np.flatnonzero(regions[1:] != regions[:-1])).tolist(), len(rows)]
        rest = None
        if not last:
            start = bounds[-2]
            if len(rows) - start <= MOST_CARRIED:
                bounds, rest = bounds[:-1], rows.iloc[start:]
            else:  # compare what there is of a very crowded region; its end goes on to meet what follows
                rest = rows.iloc[-BLOCK:]
        found = [np.empty((0, 2), np.int64)]
        for a, b in zip(bounds, bounds[1:]):
            if b - a > BLOCK:
                unfinished.add(int(regions[a]))
            if b - a > 1:
                for part in _regions(labels, codes, a, b, FIRST_DEPTH):
                    found.append(part[region_pairs(codes[part], sizes[part])])
        at = np.concatenate(found)
        x, y = keys[at[:, 0]], keys[at[:, 1]]
        out = pd.DataFrame({"a": np.minimum(x, y), "b": np.maximum(x, y), "unfinished": False}).drop_duplicates()
        return out[out["a"] != out["b"]], rest

    for batch in batches:
        rows = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
        if len(rows):
            if carried is None:  # the task before may have the start of this region
                unfinished.add(int(rows["region"].iloc[0]))
            found, carried = pairs(rows, last=False)
            yield found
    if carried is not None:
        yield pairs(carried, last=True)[0]
    ids = np.array(sorted(unfinished), np.int64)
    yield pd.DataFrame({"a": ids, "b": ids, "unfinished": True})


def _cells(rows: DataFrame, within: str, weight: Column, most: int) -> DataFrame:
    """Each row once for every ``cell`` that it is compared in.

    Any two rows with the same ``within`` share a cell, unless both are in the
    main ``group`` there.  A cell holds rows of about twice the weight ``most``.
    """
    rows = rows.withColumn("weight", weight)
    counts = rows.groupBy(within, "group").agg(F.sum("weight").alias("w"))
    all_groups = counts.groupBy(within).agg(F.sum("w").alias("total"), F.max(F.struct("w", "group")).alias("main")).where("total > main.w")
    rows = rows.join(all_groups, within).withColumns(
        {
            "in_main": (F.col("total") > most) & (F.col("group") == F.col("main.group")),
            "aside": F.expr(f"if(total > {most}, ceil((total - main.w) / {most}), 1L)"),
            "others": F.expr(f"if(total > {most}, ceil(main.w / {most}), 0L)"),
        }
    )
    block = F.expr("if(in_main, aside + pmod(xxhash64(key), others), pmod(xxhash64(key), aside))")
    partners = F.expr("sequence(0L, if(in_main, aside, aside + others) - 1)")
    paired = rows.withColumn("block", block).withColumn("partner", F.explode(partners))
    cell = F.xxhash64(within, F.least("block", "partner"), F.greatest("block", "partner"))
    return paired.withColumn("cell", cell).drop("weight", "total", "main", "in_main", "aside", "others", "block", "partner")


def _joining(alike: np.ndarray, groups: np.ndarray) -> list[tuple[int, int]]:
    """The fewest pairs of ``alike`` that tie together all groups that it ties together."""
    near = alike | (groups[:, None] == groups[None, :])
    new, edges = np.ones(len(groups), bool), []
    for start in range(len(groups)):
        waiting = [start] if new[start] else []
        new[start] = False
        while waiting:
            node = waiting.pop()
            reached = np.flatnonzero(near[node] & new)
            new[reached] = False
            waiting += reached.tolist()
            edges += [(node, other) for other in reached.tolist() if groups[other] != groups[node]]
    return edges


def _links_in_cells(cells: DataFrame, alike: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Pairs (a, b) that join the groups of each cell; ``alike`` compares all rows of one cell."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried: list[pd.DataFrame] = []

        def joined(rows: pd.DataFrame) -> pd.DataFrame:
            ids, keys, groups = rows["cell"].to_numpy(), rows["key"].to_numpy(), rows["group"].to_numpy()
            bounds = [0, *(1 + np.flatnonzero(ids[1:] != ids[:-1])).tolist(), len(rows)]
            found = [
                (keys[a + i], keys[a + j])
                for a, b in zip(bounds, bounds[1:])
                if b - a > 1
                for i, j in _joining(alike(rows.iloc[a:b]), groups[a:b])
            ]
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        for batch in batches:
            if not len(batch):
                continue
            last = batch["cell"].to_numpy() == batch["cell"].iloc[-1]
            if last.all() and carried and carried[0]["cell"].iloc[0] == batch["cell"].iloc[0]:
                carried.append(batch)
                continue
            yield joined(pd.concat([*carried, batch[~last]], ignore_index=True))
            carried = [batch[last]]
        if carried:
            yield joined(pd.concat(carried, ignore_index=True))

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(links, "a long, b long")


def _may_be_alike(rows: pd.DataFrame) -> np.ndarray:
    codes = np.frombuffer(b"".join(rows["codes"]), np.uint8).reshape(-1, HASHES)
    return _agreement(codes, rows["n_shingles"].to_numpy()) >= int(LEAST_AGREEMENT * HASHES)


def _are_alike(rows: pd.DataFrame) -> np.ndarray:
    """Which rows share enough of their ``shingles``, by products of 0/1 matrices over the shared ones."""
    sizes = rows["n_shingles"].to_numpy()
    n = len(sizes)
    _, column, times = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint64), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = np.repeat(np.arange(n), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((n, int(column[b - 1]) - start + 1), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has @ has.T
    return 100 * common >= SIMILARITY_PERCENT * (sizes[:, None] + sizes[None, :] - common)


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = set()
    for batch in batches:
        rows = []
        for key, text in zip(batch["key"], batch["text"]):
            shingles = shingle_set(text).tobytes()
            row = key, xxhash.xxh3_128_digest(shingles)
            if row not in seen:  # rows may repeat
                seen.add(row)
                rows.append((*row, shingles))
        yield pd.DataFrame(rows, columns=["key", "set_id", "shingles"])


def _confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        alike = []
        for x, y in zip(batch["x"], batch["y"]):
            p, q = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate([p, q]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            alike.append(100 * common >= SIMILARITY_PERCENT * (len(p) + len(q) - common))
        yield batch.loc[alike, ["a", "b"]]


def _forest(sets: DataFrame) -> DataFrame:
    """Each row once for every order, with its ``label`` there and the ``region`` that the label starts with."""
    trees = sets.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
    labelled = trees.withColumn("label", F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH})")).drop("signature")
    return labelled.withColumn("region", F.expr(f"xxhash64(tree, substring(label, 1, {4 * FIRST_DEPTH}))"))


def _confirmed_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are alike."""
    x = sets.select(F.col("key").alias("a"), F.col("shingles").alias("x"))
    y = sets.select(F.col("key").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInPandas(_confirmed, "a long, b long")


def _clusters(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, component) of all sets that may be alike to others, and pairs that tie each cluster together."""
    n = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = _forest(distinct).repartitionByRange(n, "tree", F.expr("substring(label, 1, 16)")).sortWithinPartitions("tree", "label", "key")
    proposed = store(in_order.mapInPandas(_candidates, "a long, b long, unfinished boolean").distinct(), "candidates")
    pairs = proposed.where("not unfinished").select("a", "b")
    clusters = components(pairs)

    grouped = distinct.join(clusters, distinct["key"] == clusters["node"], "left").withColumn("group", F.coalesce("component", "key"))
    unfinished = proposed.where("unfinished").select(F.col("a").alias("region")).distinct()
    crowded = _forest(grouped.drop("node", "component")).join(unfinished, "region", "left_semi").drop("tree", "label")
    cells = _cells(store(crowded, "crowded-regions"), "region", F.lit(1), BLOCK)
    ties = store(_links_in_cells(cells, _may_be_alike), "ties")
    if not ties.isEmpty():
        clusters = components(clusters.toDF("a", "b").unionByName(ties))
    return clusters, pairs.unionByName(ties)


def _links(distinct: DataFrame, keyed: DataFrame) -> DataFrame:
    """Pairs of alike sets that tie together every group of near duplicates."""
    clusters, pairs = _clusters(distinct.drop("set_id"))
    members = store(distinct.join(clusters, distinct["key"] == clusters["node"]).select("key", "set_id", "n_shingles", F.col("component").alias("cluster")), "clusters")
    sets = store(keyed.join(members, "key", "left_semi").mapInPandas(_sets, "key long, set_id binary, shingles binary"), "shingle-sets")

    weight = F.col("n_shingles") + ROW_SHINGLES
    large = members.groupBy("cluster").agg(F.sum(weight).alias("weight")).where(F.col("weight") > CELL_SHINGLES)
    in_large = members.join(large, "cluster", "left_semi").select(F.col("key").alias("a"))
    first = store(_confirmed_pairs(pairs.join(in_large, "a", "left_semi"), sets), "first-links")
    members = members.withColumn("group", F.col("key"))
    if not first.isEmpty():
        groups = components(first)
        members = members.drop("group").join(groups, members["key"] == groups["node"], "left")
        members = members.select("key", "set_id", "n_shingles", "cluster", F.coalesce("component", "key").alias("group"))
    cells = _cells(members, "cluster", weight, CELL_SHINGLES).join(sets, ["key", "set_id"])
    return first.unionByName(_links_in_cells(cells.select("cell", "key", "group", "n_shingles", "shingles"), _are_alike))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked if they share 75 % of their shingles.  A component is
    named by its smallest ``doc_id``, which is kept.  Texts without words have
    no shingles and no links.  A NULL id comes after all others; rows that
    repeat an id are one document.  Only ``doc_id`` (long) and ``text`` are read.
    """
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "text")
    signed = store(keyed.mapInPandas(_signed, "key long, n_shingles long, set_id binary, signature binary"), "signatures")
    distinct = signed.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("key", "n_shingles", "signature")).alias("d"))
    # The last byte of each hash is enough to compare two signatures.
    codes = F.unhex(F.regexp_replace(F.hex("signature"), "......(..)", "$1"))
    distinct = store(distinct.select("set_id", "d.*").withColumn("codes", codes), "distinct-sets")

    # A set's first document stands for all; rows of one id are tied together by the id.
    same = signed.join(distinct.select("set_id", F.col("key").alias("a")), "set_id").select("a", F.col("key").alias("b")).where("a != b")
    groups = components(_links(distinct, keyed).unionByName(same))

    component = F.coalesce("component", "key")
    return signed.join(groups, signed["key"] == groups["node"], "left").select(
        F.when(F.col("key") != NO_ID, F.col("key")).alias("doc_id"),
        "n_shingles",
        F.when(component != NO_ID, component).alias("component_id"),
        (component == F.col("key")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates (the smallest id, NULL last), columns unchanged.

    Only texts decide: rows without an id, or with the same one, are documents of their own.
    """
    rows = store(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")), "rows")
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    members = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.key")
    gone = ids.select("key").join(kept, "key", "left_anti")
    return rows.join(gone, "key", "left_anti").select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, tables_dir, "documents"))
