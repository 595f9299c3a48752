"""Part-request sheets: the first column, one part number per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import split_items


def load_part_requests(sheets: DataFrame) -> DataFrame:
    """Split request cells at ``,``/``;`` into trimmed, non-empty part numbers.

    NULL cells are dropped; values are kept as typed (case, inner spaces,
    ``12345.0``, a repeated header) and repeats stay.  Output: ``row_id,
    run_id, item_pos, part_number`` with ``item_pos`` from 1 per cell.
    """
    return (
        sheets.where(F.col("cell").isNotNull())
        .select("row_id", "run_id", F.posexplode(split_items(F.col("cell"))).alias("item_pos", "part_number"))
        .withColumn("item_pos", (F.col("item_pos") + 1).cast("int"))
    )


def cells_without_parts(sheets: DataFrame) -> DataFrame:
    """Cells that yield no part number: NULL (``null``) or only separators (``blank``)."""
    reason = F.when(F.col("cell").isNull(), F.lit("null")).when(
        F.size(split_items(F.col("cell"))) == 0, F.lit("blank")
    )
    return sheets.select("row_id", "run_id", "row_no", "cell", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
