"""How far each listed order got on its way from the portal to the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import strip_ws, success_name
from orderlens.operators.archive import DONE
from orderlens.operators.common import is_2xx
from orderlens.operators.downloads import last_pdf_link, listed_orders

ORDER = ["part_number", "order_label"]


def _steps(df: DataFrame, key, **steps) -> DataFrame:
    """Rows of one table as counts of the steps they prove."""
    names = ("listed", "linked", "attempts", "fetched", "documents", "records", "archived")
    return df.select(*key, *[F.coalesce(steps.get(n, F.lit(False)), F.lit(False)).cast("long").alias(n) for n in names])


def _added_up(tables: list[DataFrame], key: list[str]) -> DataFrame:
    together = tables[0]
    for table in tables[1:]:
        together = together.unionByName(table)
    return together.groupBy(*key).agg(*[F.sum(c).alias(c) for c in together.columns if c not in key])


def trace_orders(listing: DataFrame, order_links: DataFrame, fetches: DataFrame, outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per listed order with what is known of it and the furthest ``stage`` it reached.

    Rows of all tables are counted by order, or by the file name under which an
    order's document is kept, in one aggregation each; so repeated rows never
    repeat an order.  ``outcomes`` has the ``change_type`` of every document.
    """
    yes = F.lit(True)
    part = strip_ws(F.col("part_number")).alias("part_number")
    on_portal = _added_up(
        [
            _steps(listed_orders(listing), ORDER, listed=yes),
            _steps(last_pdf_link(order_links), ORDER, linked=yes),
            _steps(fetches, [part, "order_label"], attempts=yes, fetched=is_2xx("status_code")),
        ],
        ORDER,
    ).where("listed > 0")
    on_disk = _added_up(
        [
            _steps(outcomes, ["file_name"], documents=yes, records=F.col("change_type").isNotNull()),
            _steps(ledger.where(F.col("status") == DONE), ["file_name"], archived=yes),
        ],
        ["file_name"],
    )
    orders = on_portal.select(*ORDER, "linked", "attempts", "fetched", success_name(F.col("part_number"), F.col("order_label")).alias("file_name"))
    joined = orders.join(on_disk.select("file_name", "documents", "records", "archived"), "file_name", "left")
    stage = F.lit("listed")
    for name, column in (("linked", "linked"), ("fetched", "fetched"), ("delivered", "documents"), ("extracted", "records"), ("archived", "archived")):
        stage = F.when(F.col(column) > 0, F.lit(name)).otherwise(stage)
    return joined.select(
        *ORDER,
        (F.col("linked") > 0).alias("linked"),
        "attempts",
        (F.col("fetched") > 0).alias("fetched"),
        "file_name",
        F.coalesce("documents", F.lit(0)).alias("documents"),
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce(F.col("archived") > 0, F.lit(False)).alias("archived"),
        stage.alias("stage"),
    )
