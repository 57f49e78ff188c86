"""Words and small expression helpers shared by the text operators.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return, everywhere in this package.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Java regular expressions: white space between words, and one word.
SPACE = r"[ \t-\r]"
WORD = r"[^ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def text_digest(*columns: Column) -> Column:
    """A 64-bit digest that tells apart rows which share an id."""
    return F.xxhash64(*columns)


def whole_row(docs: DataFrame, name: str = "doc") -> DataFrame:
    """All columns packed into one struct, so that added columns can't clash with them."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias(name))
