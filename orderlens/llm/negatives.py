"""Hard negatives for contrastive training, by an R-tree over the vectors.

For an anchor, the rows of its own label with the highest scores are its
positives; negatives are rows of other labels that score nearly as high as a
positive.  A score is the inner product of two quantised vectors.

The tree is packed by sorting and tiling: rows are ranked by one coordinate and
cut into slabs, each slab is ranked by the next coordinate and cut into tiles,
and inside a tile the remaining levels are cut in the same way down to leaves.
Every node has the bounding box of its vectors, which bounds the scores of all
of them with a query from both sides.  Ranks are computed by Spark; a task
packs the part of the tree below one tile.

A search asks every tile for its best rows and keeps the best of these.  Tiles
and queries meet in cells of bounded size.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.text import read
from orderlens.operators.ordering import number_within_groups
from orderlens.session import store

STEPS_PER_UNIT = 256
POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT = 80
TILE, LEAF, BRANCHES = 2048, 128, 4
CELL_QUERIES = 4096

HIT = "query long, id long, score long"


def quantised(vector: Column) -> Column:
    """Whole numbers for the components, as doubles: exact sums up to 2^53."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT).cast("double"))


def usable(vector: Column) -> Column:
    """True if there is a vector without NULL, NaN or infinite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


class Tree:
    """A packed tile: rows in leaf order, and nodes with their boxes and children."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.order = np.arange(len(ids))
        self.vectors, self.nodes, self.low, self.high = vectors, [], [], []
        self._pack(0, len(ids), 0)
        self.ids, self.labels, self.vectors = ids[self.order], labels[self.order], vectors[self.order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _pack(self, start: int, end: int, axis: int) -> int:
        """Cut rows [start, end) into equal parts along ``axis``, these along the next; returns the node."""
        node = len(self.nodes)
        rows = self.vectors[self.order[start:end]]
        self.nodes.append((start, end, ()))
        self.low.append(rows.min(axis=0))
        self.high.append(rows.max(axis=0))
        if end - start > LEAF:
            axis %= self.vectors.shape[1]
            self.order[start:end] = self.order[start:end][np.argsort(rows[:, axis], kind="stable")]
            cuts = np.linspace(start, end, BRANCHES + 1).astype(int).tolist()
            self.nodes[node] = (start, end, [self._pack(a, b, axis + 1) for a, b in zip(cuts, cuts[1:])])
        return node

    def best(self, query: np.ndarray, label: int, same: bool, avoid: int, least: float, most: float, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) of the same or of other labels with a score in [least, most], ties by id.

        Nodes are visited by their highest possible score.  A node is left out
        if all its scores are outside the bounds or strictly below the kth found.
        """
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        highest, lowest = self.high @ up + self.low @ down, self.low @ up + self.high @ down
        queue, found = [(-highest[0], 0)], []
        while queue:
            bound, node = heapq.heappop(queue)
            if len(found) == k and -bound < found[-1][0]:
                break
            start, end, children = self.nodes[node]
            for child in children:
                if highest[child] >= least and lowest[child] <= most:
                    heapq.heappush(queue, (-highest[child], child))
            if not children:
                scores = self.vectors[start:end] @ query
                fits = (scores >= max(least, found[-1][0]) if len(found) == k else scores >= least) & (scores <= most)
                fits &= (self.labels[start:end] == label) == same
                at = np.flatnonzero(fits & (self.ids[start:end] != avoid))
                found += zip(scores[at].tolist(), self.ids[start + at].tolist())
                found = sorted(found, key=lambda f: (-f[0], f[1]))[:k]
        return found


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, which add nothing to a score."""
    width = max(width, 1, *map(len, vectors))
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def build_index(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` (``id``, ``label``, ``vector``) with the ``tile`` of each, and the number of tiles.

    Ranks cut slabs and tiles, so that equal vectors spread over as many tiles as they fill.
    """
    tiles = max(1, -(-rows.count() // TILE))
    slabs = int(np.ceil(np.sqrt(tiles)))
    in_slab = -(-tiles // slabs)
    axes = [F.coalesce(F.get("vector", F.lit(i)), F.lit(0.0)).alias(f"x{i}") for i in (0, 1)]
    ranked = number_within_groups(rows.select("id", "label", "vector", *axes, F.lit(0).alias("slab")), ["slab"], ["x0", "id"], "rank")
    ranked = ranked.withColumn("slab", F.floor((F.col("rank") - 1) / (TILE * in_slab))).drop("rank")
    ranked = number_within_groups(ranked, ["slab"], ["x1", "id"], "rank")
    tile = F.col("slab") * in_slab + F.floor((F.col("rank") - 1) / TILE)
    return ranked.select(tile.cast("long").alias("tile"), "id", "label", "vector"), slabs * in_slab


def _search(rows: pd.DataFrame, queries: pd.DataFrame, k: int, same: bool) -> pd.DataFrame:
    """The best rows of one tile for some queries."""
    hits = []
    if len(rows) and len(queries):
        vectors = _matrix(rows["vector"], max(map(len, queries["vector"])))
        tree = Tree(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)
        asked = _matrix(queries["vector"], vectors.shape[1])
        others = (queries[c] for c in ("label", "avoid", "least", "most"))
        for query, vector, label, avoid, least, most in zip(queries["query"], asked, *others):
            hits += [(query, i, int(score)) for score, i in tree.best(vector, label, same, avoid, least, most, k)]
    return pd.DataFrame(hits, columns=["query", "id", "score"])


def search(index: DataFrame, tiles: int, queries: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows of the index for each query: ``query``, ``id``, ``score``, ``rank``.

    A query has a ``vector``, a ``label`` that rows must have (``same``) or must
    not have, an id to ``avoid``, and the ``least`` and ``most`` score allowed.
    """
    blocks = max(1, -(-queries.count() // CELL_QUERIES))
    rows = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumns({"block": F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"), "tile": F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))})
    asked = asked.withColumn("tile", F.col("tile").cast("long"))
    cells = rows.groupBy("tile", "block").cogroup(asked.groupBy("tile", "block"))
    hits = cells.applyInPandas(lambda rows, queries: _search(rows, queries, k, same), HIT)
    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, anchor: Column) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``rows`` has ``id``, ``label`` and ``vector`` (whole numbers); ``anchor``
    tells which rows are anchors.  An anchor's positives are the ``POSITIVES``
    best other rows of its label.  Negatives score at least ``LEAST_PERCENT`` of
    the positive and at most as much; the ``NEGATIVES`` best are returned.
    Rows that repeat an anchor's id are no positives of it; each of them is an
    anchor.  A vector that is shorter than others counts as ending in zeros.
    """
    index, tiles = build_index(rows)
    index = store(index, "vector-tiles")
    anchors = store(rows.where(anchor).select(F.monotonically_increasing_id().alias("query"), "id", "label", "vector"), "anchors")
    any_score = {"avoid": F.col("id"), "least": F.lit(float("-inf")), "most": F.lit(float("inf"))}
    positives = search(index, tiles, anchors.withColumns(any_score).drop("id"), POSITIVES, same=True)

    pairs = positives.select("query", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank").join(anchors, "query")
    pairs = store(pairs.withColumn("query", F.col("query") * POSITIVES + F.col("rank") - 1).drop("rank"), "positives")
    near = {"avoid": F.col("id"), "least": F.expr(f"double(({LEAST_PERCENT} * positive_score + 99) div 100)"), "most": F.col("positive_score").cast("double")}
    negatives = search(index, tiles, pairs.withColumns(near).drop("id", "positive_id", "positive_score"), NEGATIVES, same=False)
    found = negatives.select("query", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"), "rank").join(pairs, "query")
    return found.select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh label moved on by one as label noise."""
    vectors = read(spark, tables_dir, "embeddings").where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = store(vectors.select(F.col("vec_id").alias("id"), label.cast("long").alias("label"), quantised(F.col("embedding")).alias("vector")), "vectors")
    return mine_negatives(rows, F.col("id") % 100 == 0)
