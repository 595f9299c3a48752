"""Inbox folder listing and document decoding.

``scan_documents`` keeps the files a processing run would pick up: those
lying directly in the inbox folder whose name ends in ``.pdf`` in any case.
``decode_documents`` turns their bytes into text.  Decoding is pluggable:
the built-in decoder reads UTF-8 text whose pages are separated by form
feeds and runs entirely in the JVM; any other decoder (for instance a PDF
text extractor) is a Python callable applied in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

DEFAULT_INBOX = "file:/srv/orders/inbox"

PageDecoder = Callable[[bytes], "list[str] | None"]


def _last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def _percent_decode(s: Column) -> Column:
    """Decode ``%XX`` escapes only (a ``+`` stays a plus sign)."""
    decoded = F.try_url_decode(F.replace(s, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, s)


def scan_documents(files: DataFrame, folder: str = DEFAULT_INBOX) -> DataFrame:
    """Files directly inside ``folder`` whose name ends in ``.pdf`` (any case).

    ``files`` has the binary-file columns ``path``, ``modification_time``,
    ``length`` and ``content`` (plus any id).  ``file_name`` is the last path
    segment, percent-decoded.  Files in subfolders and other endings
    (``.pdf.part``, ``.xlsx``) are left out; an empty result is valid.
    """
    folder = folder.rstrip("/")
    path = F.col("path")
    directory = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    name = _percent_decode(_last_segment(path))
    return files.where((directory == folder) & F.lower(_last_segment(path)).endswith(".pdf")).withColumn(
        "file_name", name
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as the file reader reports it (scheme included, no trailing slash)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def read_inbox_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a real folder with the binary-file reader (fixed schema).

    Returns ``path``, ``modification_time``, ``length`` and ``content``.
    Spark's file listing skips names starting with ``_`` or ``.``, and empty
    folders raise no error.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[pP][dD][fF]")
        .load(folder)
    )
    return raw.select(
        "path",
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def utf8_pages_text(content: Column) -> Column:
    """Built-in decoder: strict UTF-8, pages split by form feed, empty pages skipped.

    Returns the kept pages joined with ``\\n``, or NULL when the bytes are not
    valid UTF-8 or no page is kept.
    """
    s = content.cast("string")
    # Dropping empty pages = trimming form feeds at both ends and joining
    # runs of them into one line break.
    trimmed = F.regexp_replace(s, "^\u000c+|\u000c+\\z", "")
    text = F.regexp_replace(trimmed, "\u000c+", "\n")
    return F.when(F.is_valid_utf8(s) & (text != ""), text)


def _python_decoder_column(content: Column, decoder: PageDecoder) -> Column:
    @pandas_udf("array<string>")
    def decode(batch: pd.Series) -> pd.Series:
        out = []
        for body in batch:
            try:
                pages = decoder(bytes(body)) if body is not None else None
            except (ImportError, MemoryError):  # the file is not to blame
                raise
            except Exception:
                pages = None
            out.append(None if pages is None else [p for p in pages if p])
        return pd.Series(out)

    pages = decode(content)
    return F.when(F.size(pages) > 0, F.array_join(pages, "\n"))


def decode_documents(files: DataFrame, decoder: PageDecoder | None = None) -> DataFrame:
    """Add ``text`` and ``undecodable`` to a table with a binary ``content``.

    A decoding error marks only its own row; the run always finishes.
    ``decoder`` maps a file's bytes to its page texts (or None); when omitted
    the built-in UTF-8 form-feed decoder is used.
    """
    content = F.col("content")
    text = utf8_pages_text(content) if decoder is None else _python_decoder_column(content, decoder)
    return files.withColumn("text", text).withColumn("undecodable", F.col("text").isNull())
