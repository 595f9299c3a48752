"""From raw documents to packed training sequences, stage by stage.

Every stage takes all rows that the one before it kept; its result is written
to the shared folder and read back, so a failed stage starts from files.

    quality         drops documents that fail the quality rules
    line_dedup      deletes later copies of repeated passages
    near_dedup      keeps one document of each group of near duplicates
    mixing          draws documents so that sources, languages and topics meet their target weights
    packing         cuts the documents into tokens and fills training sequences
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.lines import drop_repeats
from orderlens.llm.mixing import draw_mix
from orderlens.llm.near_duplicates import drop_near_duplicates
from orderlens.llm.packing import pack
from orderlens.llm.quality import keep_good
from orderlens.llm.text import read
from orderlens.session import store


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_repeats(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return draw_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row per piece, with its token ids; ``TOKENIZER_DIR`` names the vocabulary's folder."""
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name)
    return docs
