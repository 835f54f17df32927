"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: the blank and the ASCII controls from tab to carriage return.
BREAKS = "\t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text in order; an empty array for null.

    Rare breaks become blanks first, because splitting at one fixed character needs no regex.
    """
    blanks = F.coalesce(text, F.lit(""))
    for c in BREAKS:
        blanks = F.replace(blanks, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(blanks, " "), "")


def count_characters(text: Column, characters: str) -> Column:
    """How often any of some ASCII characters occurs in a text."""
    rest = text
    for c in characters:
        rest = F.replace(rest, F.lit(c))
    return F.octet_length(text) - F.octet_length(rest)
