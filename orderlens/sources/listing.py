"""Portal result pages (stored HTML) → one row per listed order.

Rows are the ``tr`` elements of the ``table-results`` table that hold a
link inside a ``td``; header rows and rows without a link are skipped.
The third cell's link text up to `` de `` is the order label and the
fourth cell is the part number.  Parsing is done with regular expressions
in the JVM (XPath functions reject ordinary HTML), so each page is parsed
where it is read, without a shuffle.
"""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import order_label, strip_ws

TABLE_PATTERN = (
    r"(?is)<table\b[^>]*\bclass\s*=\s*[\"'][^\"']*table-results[^\"']*[\"'][^>]*>(.*?)</table>"
)
# A row that holds a link inside one of its cells.
LINKED_ROW_PATTERN = (
    r"(?is)<tr\b[^>]*>((?:(?!</tr>).)*?<td\b[^>]*>(?:(?!</td>|</tr>).)*?<a\b(?:(?!</tr>).)*?)</tr>"
)
CELL_PATTERN = r"(?is)<td\b[^>]*>(.*?)</td>"
LINK_PATTERN = r"(?is)<a\b[^>]*>(.*?)</a>"

# Character references in cell text: named, decimal or hexadecimal.
REFERENCE_START = r"&(?=(?:[A-Za-z][A-Za-z0-9]*|#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6});)"
NAMED_CHARACTERS = {name[:-1]: char for name, char in html5.items() if name.endswith(";")}
# Numbers that stand for another character than their own, by the HTML standard.
REPLACED_NUMBERS = {str(n): unescape(f"&#{n};") for n in [0, *range(0x80, 0xA0)]}


def _as_map(characters: dict[str, str]) -> Column:
    return F.from_json(F.lit(json.dumps(characters)), "map<string,string>")


def _referenced(part: Column) -> Column:
    """The text after an ``&`` that starts a reference, with the reference decoded; unknown names stay."""
    name = F.substring_index(part, ";", 1)
    rest = part.substr(F.length(name) + 2, F.length(part))
    hexadecimal = F.lower(name).startswith("#x")
    number = F.when(hexadecimal, F.conv(F.substring(name, 3, 8), 16, 10)).when(name.startswith("#"), F.conv(F.substring(name, 2, 8), 10, 10))
    code = number.cast("int")
    valid = (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    own = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).when(code.isNotNull(), F.lit("\ufffd"))
    char = F.coalesce(_as_map(NAMED_CHARACTERS)[name], _as_map(REPLACED_NUMBERS)[number], own)
    return F.coalesce(F.concat(char, rest), F.concat(F.lit("&"), part))


def decode_references(text: Column) -> Column:
    """``text`` with its HTML character references decoded, each once."""
    parts = F.split(text, REFERENCE_START)
    decoded = F.concat(F.get(parts, 0), F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), _referenced), ""))
    return F.when(text.contains("&"), decoded).otherwise(text)


def cell_text(cell: Column) -> Column:
    """Cell content with inner tags removed, character references decoded, white space trimmed."""
    return strip_ws(decode_references(F.regexp_replace(cell, r"<[^>]*>", "")))


def parse_listing(pages: DataFrame) -> DataFrame:
    """One row per listed order of each stored result page.

    Output: ``search_id, run_id, search_term, page_no, row_pos, order_label,
    part_number``.  A page read twice (same search, page number and HTML)
    counts once.
    """
    table = F.regexp_extract("html", TABLE_PATTERN, 1)
    rows = F.regexp_extract_all(table, F.lit(LINKED_ROW_PATTERN), 1)
    exploded = pages.select(
        "search_id",
        "run_id",
        "search_term",
        "page_no",
        F.posexplode(rows).alias("row_pos", "row"),
    )
    cells = F.regexp_extract_all(F.col("row"), F.lit(CELL_PATTERN), 1)
    third = F.get(cells, 2)
    link = F.regexp_extract(third, LINK_PATTERN, 1)
    label_source = F.when(third.rlike(r"(?is)<a\b"), link).otherwise(third)
    return exploded.select(
        "search_id",
        "run_id",
        "search_term",
        "page_no",
        (F.col("row_pos") + 1).cast("int").alias("row_pos"),
        order_label(cell_text(label_source)).alias("order_label"),
        F.coalesce(cell_text(F.get(cells, 3)), F.lit("")).alias("part_number"),
    ).dropDuplicates()
