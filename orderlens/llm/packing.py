"""Packing of tokenized documents into training sequences of one window.

Every document is cut into full windows; what is left at its end, shorter than
a window, is to share one.  Each task gathers such rests, enumerates the
combinations of two or three lengths that fill a window exactly, and finds by
non-negative least squares how often to repeat each so that the histogram of
lengths is met.  The repeat counts are rounded, and rests without a place are
packed greedily: the longest that fits goes next, and a rest is cut only where
none fits.  A last, partly filled window is divided into sequences whose
lengths are powers of two, which need no padding.

Tasks share nothing, so there is no shuffle, and a lost task is simply repeated.
"""

from __future__ import annotations

import base64
import bisect
import functools
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.text import read

WINDOW = 1024
END_ID = 0
RESTS_AT_ONCE = 1 << 15
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# The pre-tokenizer pattern and the special token that belong to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@functools.cache
def byte_pairs(tokenizer_dir: str) -> tiktoken.Encoding:
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


@functools.cache
def slow_byte_pairs(tokenizer_dir: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def token_ids(text: str | None, tokenizer_dir: str) -> np.ndarray:
    """The ids of ``text`` and the end id."""
    try:
        ids = byte_pairs(tokenizer_dir).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # the faster library gives up on white space of some 100,000 characters
        ids = slow_byte_pairs(tokenizer_dir).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_ID).astype("<u4")


@functools.cache
def combinations(window: int) -> np.ndarray:
    """All (a, b, c) with a >= b >= c >= 0 and b > 0 that add up to ``window``."""
    a, b = np.meshgrid(np.arange(1, window), np.arange(1, window), indexing="ij")
    c = window - a - b
    keep = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[keep], b[keep], c[keep]], axis=1)


def repeat_counts(histogram: np.ndarray, window: int, rounds: int = 12, added: int = 160) -> tuple[np.ndarray, np.ndarray]:
    """Combinations, and how often to repeat each, that meet ``histogram`` best (non-negative least squares).

    An active-set method: each round adds the combinations that reduce the
    error most, solves for all chosen ones and drops those that turn negative.
    """
    wanted = histogram.astype(float)
    every = combinations(window)
    every = every[((histogram[every] > 0) | (every == 0)).all(axis=1)]
    chosen, times = np.empty(0, np.int64), np.empty(0)

    def matrix(which: np.ndarray) -> np.ndarray:
        m = np.zeros((window, len(which)))
        for column in every[which].T:
            np.add.at(m, (column, np.arange(len(which))), 1.0)
        m[0] = 0
        return m

    for _ in range(rounds if len(every) else 0):
        error = wanted - matrix(chosen) @ times
        error[0] = 0
        gain = error[every].sum(axis=1) / np.sqrt((every > 0).sum(axis=1))
        gain[chosen] = 0
        best, used = [], np.zeros(window, bool)
        for at in np.argsort(-gain, kind="stable")[: 40 * added]:
            if gain[at] <= 0.5 or len(best) == added:
                break
            if not used[every[at]].any():
                best.append(at)
                used[every[at]] = True
                used[0] = False
        if not best:
            break
        chosen = np.concatenate([chosen, np.array(best, np.int64)])
        while len(chosen):
            m = matrix(chosen)
            times = np.linalg.solve(m.T @ m + 1e-6 * np.eye(len(chosen)), m.T @ wanted)
            if (times > 0).all():
                break
            chosen, times = chosen[times > 0], times[times > 0]
    return every[chosen], times


def arrange(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (rest, from, to) that hold every token of rests of the given lengths once."""
    free: dict[int, list[int]] = {}
    for rest, length in enumerate(lengths.tolist()):
        free.setdefault(length, []).append(rest)
    sequences = []
    chosen, times = repeat_counts(np.bincount(lengths, minlength=window), window)
    for at in np.argsort(-times, kind="stable"):
        parts = [p for p in chosen[at].tolist() if p]
        for _ in range(round(times[at])):
            if any(len(free[p]) < parts.count(p) for p in parts):
                break
            sequences.append([(free[p].pop(), 0, p) for p in parts])

    left = sorted((length, rest, 0) for length, rests in free.items() for rest in rests)
    while left:
        room, sequence = window, []
        while room and left:
            at = bisect.bisect_right(left, (room, len(lengths), 0)) - 1
            length, rest, start = left.pop(at)  # where none fits, at is -1: the longest is cut
            took = min(length, room)
            sequence.append((rest, start, start + took))
            room -= took
            if took < length:
                bisect.insort(left, (length - took, rest, start + took))
        sequences.extend([sequence] if not room else _powers_of_two(sequence))
    return sequences


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    total = sum(end - start for _, start, end in pieces)
    for size in (1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1):
        sequence = []
        while size:
            rest, start, end = pieces.pop(0)
            took = min(end - start, size)
            sequence.append((rest, start, start + took))
            size -= took
            if start + took < end:
                pieces.insert(0, (rest, start + took, end))
        yield sequence


def pack(docs: DataFrame, tokenizer_dir: str, window: int = WINDOW) -> DataFrame:
    """The pieces of all documents and their places in sequences of ``window`` tokens.

    Reads ``doc_id`` (long) and ``text``.  One row per piece: the document's
    ids from ``start`` on (``ids``: little-endian unsigned 32-bit numbers), the
    number of ids of the document (an end id included), the sequence and the
    offset there.  A NULL or empty text is the end id alone.  Rows that repeat
    an id are packed each for itself; a NULL ``doc_id`` stays NULL.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 33
        rests: list[tuple] = []

        def flush() -> Iterator[list[tuple]]:
            nonlocal next_id, rests
            for sequence in arrange(np.array([len(r[2]) for r in rests], np.int64), window):
                offset, rows = 0, []
                for rest, start, end in sequence:
                    doc, at, ids, total = rests[rest]
                    rows.append((doc, at + start, end - start, ids[start:end].tobytes(), total, next_id, offset))
                    offset += end - start
                next_id += 1
                yield rows
            rests = []

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            return out.astype({"doc_id": "Int64"})

        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = token_ids(text, tokenizer_dir)
                whole = len(ids) // window * window
                for at in range(0, whole, window):
                    rows.append((doc, at, window, ids[at : at + window].tobytes(), len(ids), next_id, 0))
                    next_id += 1
                    if len(rows) == 4096:
                        yield frame(rows)
                        rows = []
                if whole < len(ids):
                    rests.append((doc, whole, ids[whole:].copy(), len(ids)))
            yield frame(rows)
            if len(rests) >= RESTS_AT_ONCE:
                sequences = flush()
                while some := list(islice(sequences, 2048)):
                    yield frame([row for sequence in some for row in sequence])
        if rests:
            sequences = flush()
            while some := list(islice(sequences, 2048)):
                yield frame([row for sequence in some for row in sequence])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(packed, SCHEMA)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document, with a checksum of its ids.  ``TOKENIZER_DIR`` names the vocabulary's folder."""
    pieces = pack(read(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
