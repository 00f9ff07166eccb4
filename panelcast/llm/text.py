"""Column expressions for lines and words, evaluated in the JVM.

Words are runs of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return); case
folding concerns A-Z only, so results do not depend on a locale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
_GAP = "[\\x20\\x09-\\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole(text: Column | str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lines(text: Column) -> Column:
    """The text split at line feeds; an empty text is one empty line."""
    return F.split(text, "\n", -1)


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """All words of the text in order; an empty array for none."""
    return let(trimmed(text), lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, _GAP, -1)))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # lower() is the faster of the two and equal to translate() on pure ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)) \
            .otherwise(F.translate(text, upper, upper.lower()))


def digest(value: Column, name: str) -> list[Column]:
    """Two independent 64-bit hashes of ``value``, as columns ``name_a`` and ``name_b``.

    Together they make a fixed-width 128-bit key: no two different values of a
    corpus are expected to share it, and it sorts and shuffles as two longs.
    """
    return [F.xxhash64(value).alias(f"{name}_a"), F.xxhash64(F.lit(1), value).alias(f"{name}_b")]
