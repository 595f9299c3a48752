"""Analytics over order records: order state, price history, mixes and skew.

All of these are aggregations (combined map-side before the shuffle) or
joins on keys; none collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.documents import (
    AMENDMENT_TYPES,
    CANCELLATION,
    CLOSED_ORDER,
    NEW_ORDER,
    PAYMENT_TERMS,
    PRICE_CHANGE,
    where_derived,
)
from orderlens.operators.ordering import number_within_groups


def _latest(value, order):
    """Latest non-NULL value: ``max_by`` skips rows whose ordering is NULL."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def current_order_state(records: DataFrame) -> DataFrame:
    """Fold each order's records, in arrival order, into its current state.

    ``records`` needs ``received_at``.  A NULL never overwrites a value.
    """
    recs = records_with_code(records)
    order = F.struct("received_at", "doc_id")
    price = (
        F.when(F.col("change_type").isin(NEW_ORDER, CLOSED_ORDER), F.col("unit_price"))
        .when(F.col("change_type").isin(PRICE_CHANGE, PAYMENT_TERMS), F.col("new_price"))
    )
    return recs.groupBy("order_code").agg(
        F.count(F.lit(1)).alias("documents"),
        F.max_by("doc_id", order).alias("last_doc_id"),
        F.max_by("change_type", order).alias("last_change_type"),
        _latest(price, order).alias("unit_price"),
        _latest(F.col("new_term_days"), order).alias("term_days"),
        _latest(F.col("new_end_date"), order).alias("valid_until"),
        F.max(F.col("change_type") == CANCELLATION).alias("cancelled"),
    )


def records_with_code(records: DataFrame) -> DataFrame:
    return where_derived(records, F.col("change_type").isNotNull() & F.col("order_code").isNotNull())


def price_change_history(records: DataFrame) -> DataFrame:
    """Each order's price changes in arrival order, with the relative change."""
    changes = where_derived(
        records, (F.col("change_type") == PRICE_CHANGE) & F.col("order_code").isNotNull()
    )
    old = F.col("old_price").cast("double")
    new = F.col("new_price").cast("double")
    pct = F.when(F.col("old_price") != 0, (new - old) / old * 100.0)
    base = changes.select(
        "doc_id", "order_code", "received_at", "old_price", "new_price", pct.alias("change_pct")
    )
    numbered = number_within_groups(base, ["order_code"], ["received_at", "doc_id"], "seq")
    return numbered.select("doc_id", "order_code", "received_at", "seq", "old_price", "new_price", "change_pct")


def outcome():
    return F.coalesce(F.col("change_type"), F.col("reject_reason"))


def document_type_counts(records: DataFrame) -> DataFrame:
    """Documents per arrival month, site and outcome."""
    return records.groupBy(
        F.date_format("received_at", "yyyy-MM").alias("arrival_month"),
        "site",
        outcome().alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("documents"))


def repeated_file_names(docs: DataFrame) -> DataFrame:
    """File names delivered more than once.

    Distinct texts are counted by SHA-256 digest, so whole texts never cross
    the shuffle.
    """
    return (
        docs.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("run_id").alias("runs"),
            F.count_distinct(F.sha2("text", 256)).alias("texts"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("documents") >= 2)
    )


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Groups of documents with exactly the same text, however named.

    Texts are grouped by (SHA-256 digest, length): the digest stands for the
    text in the shuffle, which keeps the exchanged rows small.
    """
    return (
        docs.where(F.col("text").isNotNull())
        .groupBy(F.sha2("text", 256).alias("_digest"), F.length("text").alias("_len"))
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.count(F.lit(1)).alias("documents"),
            F.count_distinct("file_name").alias("file_names"),
            F.count_distinct("run_id").alias("runs"),
        )
        .where(F.col("documents") >= 2)
        .drop("_digest", "_len")
    )


def validity_extensions(dated: DataFrame) -> DataFrame:
    """Days each amendment moves the validity end (negative when shortened)."""
    both = F.col("old_end_date_parsed").isNotNull() & F.col("new_end_date_parsed").isNotNull()
    return where_derived(dated, both).select(
        "doc_id",
        "order_code",
        "change_type",
        F.col("old_end_date_parsed").alias("old_end"),
        F.col("new_end_date_parsed").alias("new_end"),
        F.datediff("new_end_date_parsed", "old_end_date_parsed").cast("int").alias("extension_days"),
    )


def payment_term_shifts(terms: DataFrame) -> DataFrame:
    """Payment-terms amendments per (old, new) term; NULL is its own value."""
    return terms.groupBy("old_term_days", "new_term_days").agg(F.count(F.lit(1)).alias("documents"))


def approx_distinct_parts_by_site(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct parts per site by HyperLogLog++ (relative error ``rsd``), exact counts."""
    return (
        where_derived(records, F.col("change_type").isNotNull())
        .groupBy("site")
        .agg(
            F.approx_count_distinct("part_code", rsd).alias("parts"),
            F.count(F.lit(1)).alias("documents"),
        )
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_change_pct_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and upper quantiles of price changes (rank error about 1/accuracy)."""
    values = history.where(F.col("change_pct").isNotNull())
    agg = values.agg(
        F.percentile_approx("change_pct", QUANTILES, accuracy).alias("_qs"),
        F.count(F.lit(1)).alias("n"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.where(F.col("n") > 0).select(
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_qs").alias("v"))).alias("_i", "_p"),
        "n",
    ).select(F.col("_p.q").alias("q"), F.col("_p.v").alias("q_value"), "n")


def part_activity(records: DataFrame) -> DataFrame:
    """Per part: documents, distinct orders, price changes, rejections, last arrival."""
    return records.groupBy("part_code").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("order_code").alias("orders"),
        F.count_if(F.col("change_type") == PRICE_CHANGE).cast("bigint").alias("price_changes"),
        F.count_if(F.col("reject_reason").isNotNull()).cast("bigint").alias("rejected"),
        F.max("received_at").alias("last_received_at"),
    )


def top_parts_by_documents(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` parts with most documents (ties by part code), ranked from 1.

    Counting is a map-side-combined aggregation; the top ``k`` is taken with
    a bounded per-partition top-k, so no partition holds more than ``k`` rows.
    """
    counts = records.groupBy("part_code").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("order_code").alias("orders"),
    )
    top = counts.orderBy(F.col("documents").desc(), F.col("part_code").asc()).limit(k)
    ranked = top.withColumn(
        "part_rank",
        F.row_number().over(
            Window.orderBy(F.col("documents").desc(), F.col("part_code").asc())
        ).cast("int"),
    )
    return ranked.select("part_code", "documents", "orders", "part_rank")


def unresolved_sites(parsed: DataFrame) -> DataFrame:
    """Documents naming no site, which therefore default to the second site."""
    return where_derived(parsed, F.col("text").isNotNull() & ~F.col("site_named")).select(
        "doc_id", "run_id", "file_name", "change_type", "reject_reason"
    )


def order_code_anomalies(parsed: DataFrame) -> DataFrame:
    """Documents whose order code is missing, came from the fallback pattern,
    or differs from the order named in the file name."""
    name = F.col("file_name")
    rest = F.when(name.contains("_"), F.regexp_extract(name, r"(?s)^[^_]*_(.*)$", 1))
    file_order = F.when(rest.contains("."), F.regexp_extract(rest, r"(?s)^(.*)\.[^.]*$", 1)).otherwise(rest)
    issue = (
        F.when(F.col("order_code").isNull(), F.lit("missing"))
        .when(~F.col("by_anchor"), F.lit("fallback"))
        .when(F.col("_file_order").isNotNull() & (F.col("_file_order") != F.col("order_code")), F.lit("differs"))
    )
    return (
        parsed.where(F.col("text").isNotNull())
        .withColumn("_file_order", file_order)
        .select("doc_id", F.col("_file_order").alias("file_order"), "order_code", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


def order_lifecycle(records: DataFrame) -> DataFrame:
    """Per order code: how its documents unfold over time.

    ``first_change_type``/``last_change_type`` are the types of the earliest
    and latest records (by arrival, then doc id); ``amendments`` counts the
    four amendment types; ``span_days`` is the whole days from first to last
    arrival; ``amended_after_close`` tells whether an amendment arrived after
    the order's first closing or cancellation document.  Only aggregations,
    so a very busy order is combined map-side like any other.
    """
    recs = records_with_code(records)
    order = F.struct("received_at", "doc_id")
    ct = F.col("change_type")
    amendment = ct.isin(*AMENDMENT_TYPES)
    closing = ct.isin(CLOSED_ORDER, CANCELLATION)
    agg = recs.groupBy("order_code").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min_by("change_type", order).alias("first_change_type"),
        F.max_by("change_type", order).alias("last_change_type"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_if(amendment).cast("bigint").alias("amendments"),
        F.min(F.when(closing, F.col("received_at"))).alias("_first_close"),
        F.max(F.when(amendment, F.col("received_at"))).alias("_last_amendment"),
    )
    span = F.floor(
        F.expr("timestampdiff(MICROSECOND, first_received_at, last_received_at)") / 86_400_000_000
    ).cast("int")
    return agg.select(
        "order_code",
        "documents",
        "first_change_type",
        "last_change_type",
        "first_received_at",
        "last_received_at",
        span.alias("span_days"),
        "amendments",
        F.coalesce(F.col("_last_amendment") > F.col("_first_close"), F.lit(False)).alias("amended_after_close"),
    )
