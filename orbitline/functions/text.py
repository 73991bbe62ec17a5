"""Text helpers for the catalog's free-text and literal-encoded fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "NA"
SENTINELS = ["", "NA", "NONE", "TBD"]


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_text(c) -> Column:
    """The value, or ``NA`` when null (how report labels print unknowns)."""
    return F.coalesce(as_col(c), F.lit(NA))


def strip_name_suffix(name, suffix: str = " - Spacecraft") -> Column:
    """Remove the first occurrence of ``suffix`` wherever it stands."""
    c = as_col(name)
    pos = F.instr(c, suffix)
    return F.when(
        pos > 0,
        F.concat(F.substring(c, F.lit(1), pos - 1), F.substr(c, pos + len(suffix))),
    ).otherwise(c)


def section_after_last(text, marker: str) -> Column:
    """Text after the last ``marker`` (line breaks included); all of it if absent."""
    c = as_col(text)
    return F.when(F.instr(c, marker) > 0, F.substring_index(c, marker, -1)).otherwise(c)


def section_before_first(text, marker: str) -> Column:
    """Text before the first ``marker``; all of it if absent."""
    c = as_col(text)
    return F.when(F.instr(c, marker) > 0, F.substring_index(c, marker, 1)).otherwise(c)


def trim_left(c) -> Column:
    """Remove leading blanks, tabs, carriage returns and line breaks."""
    return F.regexp_replace(as_col(c), r"^[ \t\r\n]+", "")


def literal_inner_text(literal) -> Column:
    """Characters between the first ``{`` and the next ``}``; null without ``{``.

    A ``{`` with no closing brace keeps the rest of the text.
    """
    c = as_col(literal)
    open_pos = F.instr(c, "{")
    rest = F.substr(c, open_pos + 1)
    return F.when(open_pos > 0, F.substring_index(rest, "}", 1)).otherwise(F.lit(None).cast("string"))


def literal_display(literal) -> Column:
    """Array literal ``{A,"B C"}`` as display text ``A, B C``; empty gives null."""
    inner = F.replace(literal_inner_text(literal), F.lit('"'), F.lit(""))
    shown = F.replace(inner, F.lit(","), F.lit(", "))
    return F.nullif(shown, F.lit(""))


def literal_unquoted(literal) -> Column:
    """Inner text of an array literal with double quotes removed, as stored."""
    return F.replace(literal_inner_text(literal), F.lit('"'), F.lit(""))


def literal_items(literal) -> Column:
    """Array of the non-empty, trimmed, unquoted items of an array literal."""
    inner = F.replace(literal_inner_text(literal), F.lit('"'), F.lit(""))
    pieces = F.transform(F.split(inner, ","), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != F.lit(""))
