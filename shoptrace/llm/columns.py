"""Column expressions shared by the text operators. All run inside the JVM.

A word is a run of characters other than the ASCII white space U+0009-U+000D and
U+0020. Lengths and offsets count code points. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it.

    Lambda bodies run once per element; an expression written inside one would be
    computed again for each of them."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span struct, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
