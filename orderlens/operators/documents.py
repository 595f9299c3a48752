"""Order documents → markers, codes, type and typed fields.

``parse_documents`` adds every derived column to a table of decoded
documents (``text`` plus ``file_name``; NULL text means undecodable).  The
work is a chain of narrow projections with no shuffle: the rules run as
regular expressions over the whole text, and the costlier line searches
are guarded by the document type so that each document only pays for the
rules of its own type.

Classification precedence (first match wins):

====  ==========================================  ==========================
 #    condition                                   result
====  ==========================================  ==========================
 0    no text                                     reject ``undecodable``
 1    a line has CANCELLATION in any case         ``CANCELLATION``
 2    order code starts with P or F               ``CLOSED_ORDER``
 3    Amendment and LOGISTIC COSTS                ``LOGISTIC_COST``
 4    Amendment and TERMS OF PAYMENT              ``PAYMENT_TERMS``
 5    Amendment and PRICE CHANGE/ADJUSTMENT       ``PRICE_CHANGE``
 6    Amendment and END-DATE                      ``VALIDITY_CHANGE``
 7    Amendment                                   reject ``unknown_amendment``
 8    a line with OPEN and BRL or an amount       ``NEW_ORDER``
 9    anything else                               reject ``no_open_line``
====  ==========================================  ==========================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import (
    COMMA_AMOUNT_PATTERN,
    DECIMAL_PATTERN,
    MONEY,
    WS,
    amount,
    date_tokens,
    first_line,
    first_line_with,
    has,
    has_any,
    line_at,
    line_no_of,
    line_where,
    parse_day_month_year,
    piece_count,
    position_of,
    price_unit,
    term_days,
)
from orderlens.rules import DEFAULT_RULES, Rules

# Document types, in report order.
NEW_ORDER = "NEW_ORDER"
PRICE_CHANGE = "PRICE_CHANGE"
LOGISTIC_COST = "LOGISTIC_COST"
PAYMENT_TERMS = "PAYMENT_TERMS"
VALIDITY_CHANGE = "VALIDITY_CHANGE"
CANCELLATION = "CANCELLATION"
CLOSED_ORDER = "CLOSED_ORDER"
TYPE_ORDER = [
    NEW_ORDER,
    PRICE_CHANGE,
    LOGISTIC_COST,
    PAYMENT_TERMS,
    VALIDITY_CHANGE,
    CANCELLATION,
    CLOSED_ORDER,
]
AMENDMENT_TYPES = [PRICE_CHANGE, LOGISTIC_COST, PAYMENT_TERMS, VALIDITY_CHANGE]

# Rejection reasons.
UNDECODABLE = "undecodable"
UNKNOWN_AMENDMENT = "unknown_amendment"
NO_OPEN_LINE = "no_open_line"

# Plant sites named in documents; a document naming neither goes to the
# second one.
SITE_A, SITE_B = DEFAULT_RULES.sites

# Order code: the code on the line after "Order No." (white space, even line
# breaks, may sit inside it), else any letter + 2 digits + 6 digits.
ORDER_PATTERN = rf"Order No\.{WS}*\n{WS}*([A-Z]{WS}*[0-9]+{WS}*[0-9]+)"
ORDER_ANY_PATTERN = rf"([A-Z]{WS}*[0-9]{{2}}{WS}*[0-9]{{6}})"

# Line conditions (regex fragments for ``first_line``).
COMMA_AMOUNT = f"(?:{COMMA_AMOUNT_PATTERN})"
DAYS_ANY_CASE = "(?iu:DAYS)"


def _priced(rules: Rules) -> str:
    return has_any(rules.currency, rules.masked)


def _keyword(keyword: str, rules: Rules) -> str:
    """Pattern of a keyword that decides the document type."""
    return f"(?i:{has(keyword)})" if rules.any_case else has(keyword)


def _names(text: Column, keyword: str, rules: Rules) -> Column:
    """Whether ``text`` has a keyword that decides the document type."""
    return text.rlike(_keyword(keyword, rules)) if rules.any_case else text.contains(keyword)


def _open_line(text: Column, rules: Rules) -> Column:
    """First line that opens an order: it names a currency or an amount as well."""
    return first_line(text, _keyword(rules.open, rules), f"(?:{_keyword(rules.currency, rules)}|{DECIMAL_PATTERN})")


def _masked_or_decimal(rules: Rules) -> str:
    return f"(?:{has(rules.masked)}|{DECIMAL_PATTERN})"


def _price_update(text: Column, rules: Rules) -> Column:
    cond = F.lit(False)
    for keyword in rules.price_updates:
        cond = cond | _names(text, keyword, rules)
    return cond


def document_lines(docs: DataFrame, keep=("doc_id",)) -> DataFrame:
    """One row per line (split at ``\\n`` only), ``line_no`` from 1.

    Blank lines, padding and a trailing ``\\r`` are kept; an empty text is
    one empty line.  Documents without text have no lines.
    """
    return docs.where(F.col("text").isNotNull()).select(
        *keep,
        F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"),
    ).withColumn("line_no", (F.col("line_no") + 1).cast("int"))


def marker_columns(text: Column, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Keyword flags that decide the document type (case-sensitive unless noted)."""
    return {
        "amendment": _names(text, rules.amendment, rules),
        "price_update": _price_update(text, rules),
        "cancellation": F.upper(text).contains(rules.cancellation.upper()),
        "logistics": _names(text, rules.logistics, rules),
        "terms": _names(text, rules.terms, rules),
        "end_date": _names(text, rules.end_date, rules),
        "open_line": _open_line(text, rules).isNotNull(),
    }


def closed_order(order_code: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Whether an order code is that of a closed (call-off) order."""
    closed = F.lit(False)
    for prefix in rules.closed_prefixes:
        closed = closed | order_code.startswith(prefix)
    return F.coalesce(closed, F.lit(False))


def change_type_of(text: Column, closed: Column, markers: dict[str, Column]) -> Column:
    """Document type by the precedence above; NULL for a rejected document."""
    amendment = markers["amendment"]
    return (
        F.when(text.isNull(), F.lit(None))
        .when(markers["cancellation"], F.lit(CANCELLATION))
        .when(closed, F.lit(CLOSED_ORDER))
        .when(amendment & markers["logistics"], F.lit(LOGISTIC_COST))
        .when(amendment & markers["terms"], F.lit(PAYMENT_TERMS))
        .when(amendment & markers["price_update"], F.lit(PRICE_CHANGE))
        .when(amendment & markers["end_date"], F.lit(VALIDITY_CHANGE))
        .when(amendment, F.lit(None))
        .when(markers["open_line"], F.lit(NEW_ORDER))
        .otherwise(F.lit(None))
        .cast("string")
    )


def reject_reason_of(text: Column, change_type: Column, amendment: Column) -> Column:
    """Why a document has no type; NULL if it has one."""
    return (
        F.when(text.isNull(), F.lit(UNDECODABLE))
        .when(change_type.isNotNull(), F.lit(None))
        .when(amendment, F.lit(UNKNOWN_AMENDMENT))
        .otherwise(F.lit(NO_OPEN_LINE))
        .cast("string")
    )


def site_columns(text: Column, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Site from the first line naming a site; ``named`` tells if one was found.

    The first line naming either site is the line of the earliest of the two
    names, found with plain substring searches.
    """
    site_a, site_b = rules.sites
    pos_a = F.instr(text, site_a)
    pos_b = F.instr(text, site_b)
    first = F.when(pos_a == 0, pos_b).when(pos_b == 0, pos_a).otherwise(F.least(pos_a, pos_b))
    line = line_at(text, first)
    site = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(F.coalesce(line.contains(site_a), F.lit(False)), F.lit(site_a))
        .otherwise(F.lit(site_b))
    )
    return {"site": site, "site_named": first > 0}


def order_code_columns(text: Column) -> dict[str, Column]:
    """Order code under ``Order No.``, else the fallback pattern; spaces removed."""
    anchored = F.regexp_extract(text, ORDER_PATTERN, 1)
    fallback = F.regexp_extract(text, ORDER_ANY_PATTERN, 1)
    raw = F.when(anchored != "", anchored).when(fallback != "", fallback)
    return {
        "order_code": F.regexp_replace(raw, WS, ""),
        "by_anchor": F.when(text.isNotNull(), anchored != ""),
    }


def part_code_columns(file_name: Column) -> dict[str, Column]:
    """Part code = file name up to the first ``_``; compact form has no spaces."""
    part = F.substring_index(file_name, "_", 1)
    return {"part_code": part, "part_code_compact": F.replace(part, F.lit(" "), F.lit(""))}


def _line_no_at(text: Column, pos: Column) -> Column:
    """1-based line number of the character at ``pos``."""
    before = text.substr(F.lit(1), pos - 1)
    return (F.length(before) - F.length(F.replace(before, F.lit("\n"), F.lit(""))) + 1).cast("int")


def _new_line_after(text: Column, old_pos: Column, rules: Rules) -> tuple[Column, Column]:
    """Text and line offset of the first priced NEW line among the next lines.

    ``old_pos`` is the 1-based character position where the old line starts.
    Returns the new line (NULL if none within reach) and the number of lines
    between the old and the new line (1 = the next line).
    """
    rest = text.substr(old_pos, F.length(text))
    pattern = (
        rf"\A[^\n]*((?:\n[^\n]*){{0,{rules.new_line_reach - 1}}}?)\n"
        rf"(?=[^\n]*{has(rules.new)})(?=[^\n]*{_priced(rules)})([^\n]*)"
    )
    line = F.regexp_extract(rest, pattern, 2)
    skipped = F.regexp_extract(rest, pattern, 1)
    gap = F.length(skipped) - F.length(F.replace(skipped, F.lit("\n"), F.lit(""))) + 1
    found = (old_pos > 0) & (line != "")
    return F.when(found, line), F.when(found, gap)


def parse_documents(docs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add markers, site, codes, type, rejection and typed fields to documents.

    Input needs ``text`` and ``file_name``; every other column is carried.
    Helper columns start with ``_``.  ``rules`` names the keywords.
    """
    text = F.col("text")
    has_text = text.isNotNull()
    markers = marker_columns(text, rules)

    stage1 = docs.select(
        "*",
        *[c.alias(n) for n, c in site_columns(text, rules).items()],
        *[c.alias(n) for n, c in order_code_columns(text).items()],
        *[c.alias(n) for n, c in part_code_columns(F.col("file_name")).items()],
        markers["amendment"].alias("_amendment"),
        markers["cancellation"].alias("_cancellation"),
    )

    closed = closed_order(F.col("order_code"), rules)
    amendment = F.col("_amendment")
    stage2 = stage1.withColumn(
        "_open_line",
        F.when(has_text & ~F.col("_cancellation") & ~closed & ~amendment, _open_line(text, rules)),
    )

    known = {
        "cancellation": F.col("_cancellation"),
        "amendment": amendment,
        "open_line": F.col("_open_line").isNotNull(),
    }
    change_type = change_type_of(text, closed, markers | known)
    reject = reject_reason_of(text, F.col("change_type"), amendment)
    stage3 = stage2.withColumn("change_type", change_type).withColumn("reject_reason", reject)

    ct = F.col("change_type")
    is_amendment_type = ct.isin(*AMENDMENT_TYPES)
    priced_old = line_where(has(rules.old), _priced(rules))
    old_pos = F.when(is_amendment_type, position_of(text, priced_old))
    stage4 = stage3.select(
        "*",
        F.when(ct == CLOSED_ORDER, first_line(text, has(rules.pieces), _masked_or_decimal(rules))).alias(
            "_pcs_line"
        ),
        F.when(is_amendment_type, first_line_with(text, rules.end_date)).alias("_end_line"),
        old_pos.alias("_old_pos"),
    )

    old_pos = F.col("_old_pos")
    near_line, near_gap = _new_line_after(text, old_pos, rules)
    priced_old_line = F.when(
        old_pos > 0, F.regexp_extract(text.substr(old_pos, F.length(text)), r"\A([^\n]*)", 1)
    )
    priced_old_no = F.when(old_pos > 0, _line_no_at(text, old_pos))
    stage5 = stage4.select(
        "*",
        priced_old_line.alias("_priced_old"),
        priced_old_no.alias("_priced_old_no"),
        near_line.alias("_near_new"),
        near_gap.alias("_near_gap"),
    )

    fallback_ok = is_amendment_type
    old_kw, new_kw = has(rules.old), has(rules.new)
    old_fb = F.when(fallback_ok & F.col("_priced_old").isNull(), first_line(text, old_kw, COMMA_AMOUNT))
    old_fb_no = F.when(fallback_ok & F.col("_priced_old").isNull(), line_no_of(text, old_kw, COMMA_AMOUNT))
    new_fb = F.when(fallback_ok & F.col("_near_new").isNull(), first_line(text, new_kw, COMMA_AMOUNT))
    new_fb_no = F.when(fallback_ok & F.col("_near_new").isNull(), line_no_of(text, new_kw, COMMA_AMOUNT))
    tokens = date_tokens(F.col("_end_line"))
    terms = ct == PAYMENT_TERMS
    logistic = ct == LOGISTIC_COST
    stage6 = stage5.select(
        "*",
        F.coalesce(F.col("_priced_old"), old_fb).alias("_old_line"),
        F.coalesce(F.col("_priced_old_no"), old_fb_no).alias("old_line_no"),
        F.coalesce(F.col("_near_new"), new_fb).alias("_new_line"),
        F.coalesce(F.col("_priced_old_no") + F.col("_near_gap"), new_fb_no).cast("int").alias("new_line_no"),
        tokens.alias("_tokens"),
        F.when(terms, first_line(text, old_kw, DAYS_ANY_CASE)).alias("_old_days_line"),
        F.when(terms, first_line(text, new_kw, DAYS_ANY_CASE)).alias("_new_days_line"),
        F.when(logistic, first_line_with(text, rules.transport)).alias("_transport_line"),
        F.when(logistic, first_line_with(text, rules.packaging)).alias("_packaging_line"),
        F.when(logistic, first_line_with(text, rules.total)).alias("_total_line"),
    )

    pcs = F.col("_pcs_line")
    open_line = F.col("_open_line")
    old_line = F.col("_old_line")
    new_line = F.col("_new_line")
    total_line = F.col("_total_line")
    price_types = ct.isin(PRICE_CHANGE, PAYMENT_TERMS)
    # Amounts of the anchor lines, each computed once and reused below.
    amounts = stage6.select(
        "*",
        F.when(logistic, amount(F.col("_transport_line"))).alias("_transport_amt"),
        F.when(logistic, amount(F.col("_packaging_line"))).alias("_packaging_amt"),
        F.when(logistic, amount(total_line)).alias("_stated_amt"),
        F.when(logistic | price_types, amount(old_line)).alias("_old_amt"),
        F.when(logistic | price_types, amount(new_line)).alias("_new_amt"),
    )
    transport = F.col("_transport_amt")
    packaging = F.col("_packaging_amt")
    stated = F.col("_stated_amt")
    derived_base = (stated - transport - packaging).try_cast(MONEY)
    use_lines = _price_update(text, rules)
    use_lines = use_lines & old_line.isNotNull() & new_line.isNotNull()

    stage7 = amounts.select(
        "*",
        F.when((ct == CLOSED_ORDER) & pcs.isNotNull(), piece_count(pcs)).alias("quantity"),
        F.when((ct == CLOSED_ORDER) & pcs.isNotNull(), amount(pcs))
        .when(ct == NEW_ORDER, amount(open_line))
        .alias("unit_price"),
        F.when((ct == CLOSED_ORDER) & pcs.isNotNull(), price_unit(pcs))
        .when(ct == NEW_ORDER, price_unit(open_line))
        .when(logistic, price_unit(F.coalesce(total_line, old_line)))
        .when(price_types, price_unit(old_line))
        .alias("price_unit"),
        F.get(F.col("_tokens"), 0).alias("change_date"),
        F.get(F.col("_tokens"), 1).alias("old_end_date"),
        F.get(F.col("_tokens"), 2).alias("new_end_date"),
        F.when(price_types, F.col("_old_amt")).alias("old_price"),
        F.when(price_types, F.col("_new_amt")).alias("new_price"),
        F.when(terms, term_days(F.col("_old_days_line"))).alias("old_term_days"),
        F.when(terms, term_days(F.col("_new_days_line"))).alias("new_term_days"),
        F.when(logistic, F.when(use_lines, F.col("_old_amt")).otherwise(derived_base)).alias("old_base"),
        F.when(logistic, F.when(use_lines, F.col("_new_amt")).otherwise(derived_base)).alias("new_base"),
        F.when(logistic, transport).alias("transport"),
        F.when(logistic, packaging).alias("packaging"),
        F.when(logistic, stated).alias("stated_total"),
    )
    computed = (F.col("new_base") + F.col("transport") + F.col("packaging")).try_cast(MONEY)
    return stage7.withColumn("computed_total", computed).withColumn(
        "totals_match", F.col("computed_total") == F.col("stated_total")
    )


RECORD_COLUMNS = [
    "doc_id",
    "run_id",
    "file_name",
    "site",
    "order_code",
    "part_code",
    "part_code_compact",
    "change_type",
    "reject_reason",
    "quantity",
    "unit_price",
    "price_unit",
    "change_date",
    "old_end_date",
    "new_end_date",
    "old_price",
    "new_price",
    "old_term_days",
    "new_term_days",
    "old_base",
    "new_base",
    "transport",
    "packaging",
    "stated_total",
    "computed_total",
    "totals_match",
]


def order_records(parsed: DataFrame, key_columns=("doc_id", "run_id")) -> DataFrame:
    """The wide order record: one row per document, record or rejection."""
    cols = list(key_columns) + [c for c in RECORD_COLUMNS if c not in ("doc_id", "run_id")]
    return parsed.select(*cols)


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Add ``<name>_parsed`` DATE columns beside the three date strings."""
    return df.select(
        "*",
        *[parse_day_month_year(c).alias(f"{c}_parsed") for c in ("change_date", "old_end_date", "new_end_date")],
    )


def route_columns() -> dict[str, Column]:
    """Archive folder and status of a parsed document from its outcome."""
    folder = F.when(F.col("text").isNull(), F.lit("Falha_Extracao")).otherwise(F.col("site"))
    status = F.when(F.col("change_type").isNotNull(), F.lit("Processados")).otherwise(
        F.lit("Nao Processados")
    )
    return {"folder": folder, "status": status}


def where_derived(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter parsed documents on derived columns without re-deriving them.

    Catalyst normally pushes a filter below the projections that define its
    columns and substitutes their definitions, so a test on ``change_type``
    or ``totals_match`` would run the whole rule tree a second time (and can
    outgrow the JVM's method size in generated code).  A projection holding
    a nondeterministic column is never crossed by predicate push-down, so
    the filter below tests the values already computed.  The extra column
    is a constant-true test and is dropped right after.
    """
    fenced = parsed.withColumn("_fence", F.rand(0))
    return fenced.where(condition & (F.col("_fence") >= 0)).drop("_fence")


def rule_change_impact(docs: DataFrame, changed: Rules, current: Rules = DEFAULT_RULES) -> DataFrame:
    """Documents whose type or rejection differs under ``changed`` rules.

    Both sets of rules read a text in the same pass, and no value is extracted.
    ``old_outcome`` and ``new_outcome`` are the document type, or else the
    reason of rejection.  Rows that repeat a document are each listed.
    """
    text = F.col("text")
    coded = docs.select("doc_id", "text", order_code_columns(text)["order_code"].alias("order_code"))

    def flags(name: str, rules: Rules) -> Column:
        marked = marker_columns(text, rules) | {"closed": closed_order(F.col("order_code"), rules)}
        return F.struct(*[c.alias(n) for n, c in marked.items()]).alias(name)

    def outcome(name: str) -> Column:
        found = {n: F.col(f"{name}.{n}") for n in marker_columns(text)}
        change_type = change_type_of(text, F.col(f"{name}.closed"), found)
        return F.coalesce(change_type, reject_reason_of(text, F.lit(None), found["amendment"]))

    marked = coded.select("doc_id", "text", flags("current", current), flags("changed", changed))
    judged = marked.select("doc_id", outcome("current").alias("old_outcome"), outcome("changed").alias("new_outcome"))
    return where_derived(judged, F.col("old_outcome") != F.col("new_outcome"))
