"""The regex listing parser agrees with Python's html.parser on every stored page."""

import os
from html.parser import HTMLParser

import pytest

from orderlens.sources.listing import parse_listing


class _Rows(HTMLParser):
    """Collect rows of the table-results table as lists of (text, has_link) cells."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.rows, self.row, self.cell, self.link_text = [], None, None, None

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "table" and "table-results" in (attrs.get("class") or ""):
            self.depth += 1
        elif self.depth and tag == "tr":
            self.row = []
        elif self.depth and tag == "td" and self.row is not None:
            self.cell = {"text": "", "link": None}
        elif self.depth and tag == "a" and self.cell is not None:
            self.cell["link"] = ""
            self.link_text = True

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
        elif tag == "a":
            self.link_text = None
        elif tag == "td" and self.cell is not None:
            self.row.append(self.cell)
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell["text"] += data
            if self.link_text:
                self.cell["link"] += data


def expected_rows(html):
    parser = _Rows()
    parser.feed(html)
    out = []
    for cells in parser.rows:
        if not any(c["link"] is not None for c in cells):
            continue
        third = cells[2] if len(cells) > 2 else {"text": None, "link": None}
        label = third["link"] if third["link"] is not None else third["text"]
        label = label.strip().split(" de ")[0] if label is not None else None
        part = cells[3]["text"].strip() if len(cells) > 3 else ""
        out.append((len(out) + 1, label, part))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listing_matches_html_parser(spark, data_root, folder):
    pages = spark.read.parquet(os.path.join(data_root, folder, "listing_pages.parquet"))
    got = {(r.search_id, r.page_no, r.row_pos): (r.order_label, r.part_number) for r in parse_listing(pages).collect()}
    want = {}
    for p in pages.collect():
        for pos, label, part in expected_rows(p.html):
            want[(p.search_id, p.page_no, pos)] = (label, part)
    assert got == want
