"""Scalar column functions for order-document text.

All functions return native Spark ``Column`` expressions (regular
expressions, string and decimal functions), so they run inside whole-stage
code generation and never leave the JVM.

Regex dialect notes.  Order documents were historically parsed with
Python's ``re`` where ``\\s`` means any Unicode white space, while Java's
``\\s`` is ASCII only.  ``WS`` spells out Python's white-space set so that
no-break spaces and friends count as spaces.  Digits stay ASCII (``[0-9]``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters for which Python's str.isspace() is true: tab, line feed,
# vertical tab, form feed, carriage return, the four information
# separators, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WS = (
    "[\t\n\u000b\u000c\r\u001c-\u001f \u0085\u00a0\u1680"
    "\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)
NOT_WS = "[^" + WS[1:]

MONEY = DecimalType(18, 2)

# Leftmost money amount: up to four digits, optional groups of three after
# a space or dot, then a comma or dot and two decimals.
AMOUNT_PATTERN = r"([0-9]{1,4}(?:[ .][0-9]{3})*[,.][0-9]{2})"
# Any number with two decimals.
DECIMAL_PATTERN = r"[0-9]+[,.][0-9]{2}"
# Amount with dot thousands and comma decimals (fallback old/new lines).
COMMA_AMOUNT_PATTERN = r"[0-9]{1,3}(?:\.[0-9]{3})*,[0-9]{2}"
# Date token dd.mm.yy to dd.mm.yyyy (not validated).
DATE_PATTERN = r"[0-9]{2}\.[0-9]{2}\.[0-9]{2,4}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim Unicode white space at both ends (Python ``str.strip()``)."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def amount(c) -> Column:
    """Money amount of a string by the leftmost-amount rule.

    The leftmost match of ``AMOUNT_PATTERN`` is read with its last two digits
    as cents; separators are dropped.  No boundaries are required, so
    ``12345,67`` reads 2345.67 and ``1,234.56`` reads 1.23; signs are ignored.
    NULL, no match or more than 16 integer digits give 0.00.
    """
    digits = F.regexp_replace(F.regexp_extract(_col(c), AMOUNT_PATTERN, 1), "[^0-9]", "")
    text = F.regexp_replace(digits, "^([0-9]*)([0-9]{2})$", "$1.$2")
    return F.coalesce(text.try_cast(MONEY), F.lit(0).cast(MONEY))


def _first_number(c: Column, pattern: str) -> Column:
    return F.regexp_extract(c, pattern, 1)


def piece_count(c) -> Column:
    """Number before the first ``PCS`` (any case); 0 when absent or too big."""
    num = _first_number(_col(c), rf"(?i)([0-9]+){WS}*PCS")
    return F.coalesce(num.try_cast("bigint"), F.lit(0).cast("bigint"))


# Pricing-unit rules in order of precedence, as one anchored pattern whose
# alternatives are tried in order: the first that applies captures the unit.
_PER_RULE = rf"(?=.*?(?i:per){WS}*([0-9]+))"
_AFTER_PRICE_RULE = rf"(?=.*?[0-9][,.][0-9]{{2}}{WS}+([0-9]+)(?!{NOT_WS}))"
_BEFORE_BRL_RULE = rf"(?=.*?(?i:([0-9]+){WS}*BRL))"
PRICE_UNIT_PATTERN = rf"(?s)^(?:{_PER_RULE}|{_AFTER_PRICE_RULE}|{_BEFORE_BRL_RULE})?.*$"


def price_unit(c) -> Column:
    """Pieces a price applies to, by ordered rules.

    1. the number after the first ``per`` (any case, also inside words);
    2. the first white-space token ending in a two-decimal number whose next
       token is all digits: that next token;
    3. the number before the first ``BRL`` (any case);
    4. 1.
    """
    unit = F.regexp_replace(_col(c), PRICE_UNIT_PATTERN, "$1$2$3")
    return F.coalesce(unit.try_cast("bigint"), F.lit(1).cast("bigint"))


def term_days(c) -> Column:
    """Number before the first ``DAYS`` (any case); NULL when absent or too big."""
    return _first_number(_col(c), rf"(?i)([0-9]+){WS}*DAYS").try_cast("int")


_TOKEN_SEPARATOR = "\u0001"


def date_tokens(c) -> Column:
    """Every ``dd.mm.yy[yy]`` token, left to right, with dots turned into slashes.

    Written without lambda functions (join, translate, split) so that it is
    compiled with the rest of the stage.
    """
    found = F.regexp_extract_all(_col(c), F.lit(DATE_PATTERN), 0)
    slashed = F.split(F.translate(F.array_join(found, _TOKEN_SEPARATOR), ".", "/"), _TOKEN_SEPARATOR, -1)
    return F.when(F.size(found) > 0, slashed).when(found.isNotNull(), F.array().cast("array<string>"))


def parse_day_month_year(c) -> Column:
    """Parse a ``dd/mm/yyyy`` or ``dd/mm/yy`` (meaning 20yy) token to a date.

    Impossible dates and other year lengths give NULL.
    """
    s = _col(c)
    full = F.when(F.length(s) == 10, s).when(
        F.length(s) == 8, F.concat(F.substring(s, 1, 6), F.lit("20"), F.substring(s, 7, 2))
    )
    return F.try_to_date(full, "dd/MM/yyyy")


def order_label(c) -> Column:
    """Listing link text up to the first ``" de "`` (whole text if absent)."""
    return F.substring_index(_col(c), " de ", 1)


def success_name(part, order) -> Column:
    """File name a successful download is saved under.

    ``_``, ``/`` and ``.`` in the part become spaces; the order loses its
    ``_``: part ``12.345/6_B`` and order ``A45_1`` give ``12 345 6 B_A451.pdf``.
    """
    return F.concat(
        F.translate(_col(part), "_/.", "   "),
        F.lit("_"),
        F.replace(_col(order), F.lit("_"), F.lit("")),
        F.lit(".pdf"),
    )


def failure_name(part, order) -> Column:
    """Name a failed download is reported under: spaces in the part become ``_``."""
    return F.concat(
        F.replace(_col(part), F.lit(" "), F.lit("_")),
        F.lit("_"),
        _col(order),
        F.lit(".pdf (FALHA)"),
    )


def split_items(c) -> Column:
    """Split a cell at ``,`` and ``;``, trim each item, drop empty items.

    One pattern finds every trimmed, non-empty item: it starts and ends with
    a character that is neither a separator nor white space.
    """
    edge = "[^,;" + WS[1:]
    return F.regexp_extract_all(_col(c), F.lit(f"{edge}(?:[^,;]*{edge})?"), 0)


# ---------------------------------------------------------------------------
# Line rules evaluated on the whole text.
#
# A document is a list of lines split at "\n" only.  "The first line that
# satisfies a predicate" is found with one regular expression over the text:
# a line start (start of text or after "\n"), one look-ahead per condition
# restricted to the same line, then the line itself.  This keeps the rules
# inside code generation instead of exploding or looping over line arrays.
# ---------------------------------------------------------------------------

LINE_START = r"(?<![^\n])"


def has(literal: str) -> str:
    """Condition: the line contains ``literal`` (case-sensitive)."""
    return _quote(literal)


def has_any(*literals: str) -> str:
    """Condition: the line contains one of the literals."""
    return "(?:" + "|".join(_quote(x) for x in literals) + ")"


def _quote(literal: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in literal)


def line_where(*conditions: str) -> str:
    """Regex matching a whole line for which every condition holds."""
    looks = "".join(f"(?=[^\n]*{cond})" for cond in conditions)
    return f"{LINE_START}{looks}[^\n]*"


def first_line(text, *conditions: str) -> Column:
    """First line of ``text`` satisfying all conditions, else NULL."""
    line = F.regexp_extract(_col(text), f"({line_where(*conditions)})", 1)
    return F.when(line != "", line)


def line_at(text, pos) -> Column:
    """The whole line holding the character at 1-based ``pos`` (NULL if pos is 0)."""
    t = _col(text)
    head = F.substring_index(t.substr(F.lit(1), pos - 1), "\n", -1)
    tail = F.substring_index(t.substr(pos, F.length(t)), "\n", 1)
    return F.when(pos > 0, F.concat(head, tail))


def first_line_with(text, literal: str) -> Column:
    """First line containing ``literal``: the line of its first occurrence.

    A plain substring search (no regular expression), since a literal
    without line breaks is in the first line that contains it.
    """
    t = _col(text)
    return line_at(t, F.instr(t, literal))


def position_of(text, pattern: str) -> Column:
    """1-based character position of the first match of ``pattern``, 0 if none.

    ``regexp_instr`` counts characters beyond U+FFFF twice, unlike ``substr``
    and ``length``; each is replaced by a single sign before the search.
    """
    return F.regexp_instr(F.regexp_replace(_col(text), r"[\x{10000}-\x{10FFFF}]", "?"), F.lit(pattern))


def line_no_of(text, *conditions: str) -> Column:
    """1-based number of the first line satisfying all conditions, else NULL."""
    t = _col(text)
    pos = position_of(t, line_where(*conditions))
    before = t.substr(F.lit(1), pos - 1)
    newlines = F.length(before) - F.length(F.replace(before, F.lit("\n"), F.lit("")))
    return F.when(pos > 0, (newlines + 1).cast("int"))


# White-space characters of ``WS`` without the brackets, for SQL engines
# that take a character class (expected-result SQL in the plans).
WS_CHARS = WS[1:-1]
