"""Language-model scores by a hashed maximum-entropy model.

The most frequent words and the end of a text are classes of their own; all
other words are classed by how they end.  A softmax over the classes sees the
class before (bigram), the one before that (skip) and a hash of both (trigram);
the word itself follows from its count within its class.  All training texts
are reduced to counts of class triples first, so every gradient step costs the
same on any corpus; the steps run on Spark's workers and are summed up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.text import read
from orderlens.session import store

TOP_WORDS, FORMS = 63, 64  # class 63 is the end of a text
CLASSES = TOP_WORDS + 1 + FORMS
END_CLASS = TOP_WORDS
PAIR_BUCKETS = 1 << 12
FEATURES = 1 + 2 * CLASSES + PAIR_BUCKETS
STEPS, RATE, PARTS = 12, 0.5, 8
# Words with at least this share of all tokens are looked up in place; there can't be more than its inverse.
FREQUENT_SHARE = 2.0**-20
CHUNK_BYTES = 1 << 20
HOLD_OUT, HOLD_OUT_OF = 2, 7

_END = np.uint64(xxhash.xxh64_intdigest(b""))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and forms (by the last two bytes) of all words, with one end after each text, and the places of the ends."""
    split = [t.split() for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(split)), np.uint64, counts.sum())
    letters = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[letters]
    last = np.flatnonzero(~space[:-1] & space[1:])
    before = np.where(space[last - 1], 0, letters[last - 1]).astype(np.int64)
    forms = (letters[last] * np.int64(37) + before * 11) % 251 % FORMS
    ends = np.cumsum(counts)
    return np.insert(hashes, ends, _END), np.insert(forms, ends, 0), ends + np.arange(len(ends))


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows and their lower-cased texts, about ``CHUNK_BYTES`` at a time."""
    for batch in batches:
        texts, size, start = [], 0, 0
        for at, text in enumerate(batch["text"]):
            texts.append((text or "").encode("utf-8", "replace").lower())
            size += len(texts[-1])
            if size >= CHUNK_BYTES or at + 1 == len(batch):
                yield batch.iloc[start : at + 1], texts
                texts, size, start = [], 0, at + 1


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, texts in _chunks(batches):
        hashes, forms, _ = tokens(texts)
        word, first, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pd.DataFrame({"word": word.view(np.int64), "form": forms[first], "n": n})


def classes(hashes: np.ndarray, forms: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Class of each token; ``top`` has the hashes of the most frequent words in ascending order."""
    found = TOP_WORDS + 1 + forms
    if len(top):
        at = np.minimum(np.searchsorted(top, hashes), len(top) - 1)
        found = np.where(top[at] == hashes, at, found)
    return np.where(hashes == _END, END_CLASS, found)


def contexts(y: np.ndarray) -> np.ndarray:
    """The two classes before each token as one number; a text starts after an end."""
    one = np.concatenate([[END_CLASS], y[:-1]])
    two = np.where(one == END_CLASS, END_CLASS, np.concatenate([[END_CLASS], one[:-1]]))
    return two * CLASSES + one


def features(context: np.ndarray) -> np.ndarray:
    """Rows of the weight table that are active in each context."""
    two, one = np.divmod(context, CLASSES)
    pair = (context * 2654435761 >> 7) % PAIR_BUCKETS
    return np.stack([np.zeros_like(one), 1 + one, 1 + CLASSES + two, 1 + 2 * CLASSES + pair], axis=1)


def log_probabilities(weights: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural logarithm of each class's probability in each context."""
    logits = weights[features(context)].sum(axis=1)
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _totals(triples: DataFrame, weights: np.ndarray | None) -> np.ndarray:
    """How often each feature meets each class: as counted, or as the model with ``weights`` expects."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(b["triple"].to_numpy(), b["n"].to_numpy()) for b in batches]
        total = np.zeros((FEATURES, CLASSES))
        if rows:
            triple, n = (np.concatenate(column) for column in zip(*rows))
            context, place = np.unique(triple // CLASSES, return_inverse=True)
            met = np.zeros((len(context), CLASSES))
            met[place, triple % CLASSES] = n
            if weights is not None:
                met = np.exp(log_probabilities(weights, context)) * met.sum(axis=1, keepdims=True)
            for column in features(context).T:
                order = np.argsort(column, kind="stable")
                feature, starts = np.unique(column[order], return_index=True)
                total[feature] += np.add.reduceat(met[order], starts)
        yield pd.DataFrame({"total": [total.astype(np.float32).tobytes()]})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES * CLASSES)
        for batch in batches:
            for one in batch["total"]:
                total += np.frombuffer(one, np.float32)
        yield pd.DataFrame({"total": [total.astype(np.float32).tobytes()]})

    # The few tables, all of one fixed size, are added up by a task, so that the driver gets a single one.
    found = triples.mapInPandas(part, "total binary").repartition(1).mapInPandas(added, "total binary").first()
    if found is None:  # no triples at all
        return np.zeros((FEATURES, CLASSES))
    return np.frombuffer(found["total"], np.float32).reshape(FEATURES, CLASSES).astype(float)


def train(triples: DataFrame) -> np.ndarray:
    """Weights of the class model from (triple, n) by gradient steps scaled for each weight.

    The table of triples has a fixed greatest size, and so have the sums that
    reach the driver.
    """
    spread = store(triples, "class-triples").coalesce(PARTS)
    counted, weights = _totals(spread, None), np.zeros((FEATURES, CLASSES))
    weights[0] = np.log(counted[0] + 1)
    for _ in range(STEPS):
        expected = _totals(spread, weights.astype(np.float32))
        weights += RATE * (counted - expected) / (np.maximum(counted, expected) + 1)
    return weights


def score(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Log10 probabilities of all texts, learned from those not held out.

    Reads ``doc_id`` (long), ``text`` and the boolean column ``held_out``.
    Returns ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``,
    ``base_score`` (single words, one added to each count) and ``score`` (the
    model) per row.  A NULL or empty text is its end alone.  Repeated rows are
    scored alike and count as often as they occur; where nothing is left to
    learn from, every word is unknown.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out")).select("text")

    counted = training.mapInPandas(_word_counts, "word long, form long, n long")
    counts = store(counted.groupBy("word").agg(F.min("form").alias("form"), F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    end = int(_END.view(np.int64))
    best = counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(TOP_WORDS).select("word").collect()
    top = np.sort(np.array([r["word"] for r in best], np.int64).view(np.uint64))

    def triple_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(CLASSES**3, np.int64)
        for _, texts in _chunks(batches):
            hashes, forms, _ = tokens(texts)
            y = classes(hashes, forms, top)
            n += np.bincount(contexts(y) * CLASSES + y, minlength=len(n))
        seen = np.flatnonzero(n)
        for at in range(0, len(seen), 1 << 16):
            yield pd.DataFrame({"triple": seen[at : at + (1 << 16)], "n": n[seen[at : at + (1 << 16)]]})

    triples = training.mapInPandas(triple_counts, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    weights = train(triples)
    class_scores = np.concatenate(
        [(log_probabilities(weights, two * CLASSES + np.arange(CLASSES)) / np.log(10)).astype(np.float32) for two in range(CLASSES)]
    )

    # Size of each class of words: counts with one added, and one for the words never seen.
    own = [int(w) for w in top.view(np.int64)] + [end]
    grouped = counts.where(~F.col("word").isin(own)).groupBy("form").agg(F.sum(F.col("n") + 1).alias("n")).collect()
    sizes = np.ones(CLASSES)
    for r in grouped:
        sizes[TOP_WORDS + 1 + r["form"]] += r["n"]
    class_sizes = np.log10(sizes)

    frequent = counts.where(F.col("n") >= F.lit(FREQUENT_SHARE * total)).orderBy(F.col("word")).select("word", "n").toArrow()
    known_words = frequent["word"].to_numpy()
    known_scores = np.log10(frequent["n"].to_numpy() + 1.0)
    shared = spark.sparkContext.broadcast((class_scores, class_sizes, known_words, known_scores))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        class_scores, class_sizes, known_words, known_scores = shared.value
        next_row = TaskContext.get().partitionId() << 33
        for rows, texts in _chunks(batches):
            hashes, forms, ends = tokens(texts)
            y, words = classes(hashes, forms, top), hashes.view(np.int64)
            at = np.minimum(np.searchsorted(known_words, words), max(len(known_words) - 1, 0))
            known = known_words[at] == words if len(known_words) else np.zeros(len(words), bool)
            single = np.where(known, known_scores[at], 0.0) if len(known_words) else np.zeros(len(words))
            model = class_scores[contexts(y), y].astype(float) + np.where(y > END_CLASS, single - class_sizes[y], 0.0)
            starts = np.concatenate([[0], ends[:-1] + 1])
            rare = np.flatnonzero(~known)
            yield pd.DataFrame(
                {
                    "row": np.arange(next_row, next_row + len(rows)),
                    "doc_id": rows["doc_id"].astype("Int64").to_numpy(),
                    "held_out": rows["held_out"].to_numpy(),
                    "n_tokens": ends + 1 - starts,
                    "known": np.add.reduceat(known.astype(np.int64), starts),
                    "single": np.add.reduceat(single, starts),
                    "model": np.add.reduceat(model, starts),
                    "rare": np.split(words[rare], np.searchsorted(rare, ends[:-1])),
                }
            )
            next_row += len(rows)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, known long, single double, model double, rare array<long>"
    scanned = store(docs.mapInPandas(scan, schema), "scanned")
    rare = scanned.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rest = rare.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score"))
    more = F.coalesce("rare_score", F.lit(0.0))
    return scanned.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("single") + more - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; one in seven, by its id's checksum, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_OF == HOLD_OUT
    return score(read(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out")))
