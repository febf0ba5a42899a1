"""Search terms of texts, and small tables of test items or queries.

A term is a run of letters A-Z, digits and characters outside ASCII, with A-Z written as
a-z. A null text has none. Texts are handled as UTF-8 bytes: every separator is a single
byte, so one byte table folds a whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(_FOLDED).split() if text else []


def term_spans(text: bytes) -> list[tuple[int, int]]:
    """Where each term begins and ends in the text, in code points, end exclusive."""
    return [m.span() for m in _TERM.finditer(text.decode())]


def item_groups(items: DataFrame, item_id: str, text: str, max_bytes: int) -> Iterator[list[Row]]:
    """Distinct (id, text) rows of a table of items, in groups of about ``max_bytes`` of
    text, chosen by a hash of the id. There is one group, perhaps empty, unless the table is larger.
    Each group fits the driver and every task."""
    rows = items.select(F.col(item_id).alias("id"), F.col(text).cast("binary").alias("text")).distinct()
    groups = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // max_bytes
    for k in range(groups):
        yield rows.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == k).collect()
