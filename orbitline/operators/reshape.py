"""Reshaping operators: delimited slots, attribute lookup, presence marks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import as_col

SLOT_SEPARATOR = r"\|"


def split_slots(text, n: int, separator: str,
                key: Callable[[Column], Column] = lambda c: c,
                value: Callable[[Column], Column] = lambda c: c) -> Column:
    """Pipe-separated ``key<sep>value`` text as ``array<struct<slot,key,value>>``.

    Only the first ``n`` slots are read.  Each slot is split on ``separator``
    and only the first two pieces are kept, so a value ends at a second
    separator.  A slot without the separator has a null value.  ``key`` and
    ``value`` post-process the pieces (trimming, blank handling).
    """
    slots = F.slice(F.split(as_col(text), SLOT_SEPARATOR, -1), 1, n)

    def one(slot: Column, i: Column) -> Column:
        pieces = F.split(slot, separator, -1)
        return F.struct((i + 1).alias("slot"), key(F.get(pieces, 0)).alias("key"),
                        value(F.get(pieces, 1)).alias("value"))

    return F.transform(slots, one)


def slot_value(slots, key: str) -> Column:
    """Value of the first slot whose key equals ``key`` exactly, else null."""
    return F.get(F.filter(as_col(slots), lambda s: s["key"] == F.lit(key)), 0)["value"]


def split_list(value, separator: str = "; ") -> Column:
    """Non-empty pieces of a ``; ``-separated list (``A;B`` stays one piece)."""
    return F.filter(F.split(as_col(value), separator, -1), lambda p: p != F.lit(""))


def presence_marks(tags, labels: Sequence[str], names: Sequence[str], mark: str = "X") -> list[Column]:
    """One column per listed tag: ``mark`` when ``tags`` contains it, else null."""
    t = as_col(tags)
    return [F.when(F.array_contains(t, F.lit(label)), F.lit(mark)).alias(name)
            for label, name in zip(labels, names)]


def year_cells(years, value, first_year: int, last_year: int, prefix: str = "y") -> list[Column]:
    """Year columns ``y<first>..y<last>`` holding ``value`` where ``years`` has the year.

    Replaces a pivot: each row already carries its covered years as an array,
    so the wide layout needs no shuffle and always spans the whole window.
    """
    ys, v = as_col(years), as_col(value)
    return [F.when(F.array_contains(ys, F.lit(y)), v).alias(f"{prefix}{y}")
            for y in range(first_year, last_year + 1)]


def explode_years(df: DataFrame, years_col: str, year_name: str = "year") -> DataFrame:
    """One row per element of an array of covered years."""
    return df.withColumn(year_name, F.explode(years_col)).drop(years_col)
