"""Keywords and parameters of the document rules.

Issuers write their documents with fixed keywords; a ``Rules`` value names
them, so a layout with other words can be read without code changes.  The
defaults are the keywords of the supplier portal's order documents.  The
patterns that read values (amounts, piece counts, units, days, dates) are
fixed and live in ``orderlens.functions.text``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Plant sites: the first wins when its line names it; the second is the default.
    sites: tuple[str, str] = ("LocationA", "LocationB")
    # Amendment marker (case-sensitive) and the keywords deciding its kind.
    amendment: str = "Amendment"
    logistics: str = "LOGISTIC COSTS"
    terms: str = "TERMS OF PAYMENT"
    price_updates: tuple[str, ...] = ("PRICE CHANGE", "PRICE ADJUSTMENT")
    end_date: str = "END-DATE"
    # Cancellation keyword, matched in any case.
    cancellation: str = "CANCELLATION"
    # Order codes starting with these letters are closed (call-off) orders.
    closed_prefixes: tuple[str, ...] = ("P", "F")
    # Line keywords.
    old: str = "OLD"
    new: str = "NEW"
    transport: str = "Transport"
    packaging: str = "Packaging"
    total: str = "TOTAL"
    open: str = "OPEN"
    pieces: str = "PCS"
    currency: str = "BRL"
    masked: str = "****"
    # Whether the keywords that decide a document's type match in any case of
    # their ASCII letters; the lines that values are read from keep exact case.
    any_case: bool = False
    # How many lines after the old-value line may hold the new-value line.
    new_line_reach: int = 4


DEFAULT_RULES = Rules()
