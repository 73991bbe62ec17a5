"""Display labels for organisations and instruments.

Unknown parts print as ``NA`` where the reports print them that way; each
builder guards nulls explicitly because Spark's ``concat`` would otherwise
turn the whole label null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col, na_text

SPACE_AGENCY_AT_LEVEL_2 = "NASA"
OPERATOR = "PLATFORM OPERATOR"
PLATFORM_OWNER = "PLATFORM OWNER"
SYSTEM_OWNER = "OBSERVING SYSTEM OWNER"
ELEMENT_SUPPLIER = "SENSING ELEMENT SUPPLIER"


def name_with_acronym(name, acronym) -> Column:
    """``Name (ACR)`` with both parts printed ``NA`` when null."""
    return F.concat(na_text(name), F.lit(" ("), na_text(acronym), F.lit(")"))


def owner_label(level_2_name="level_2_name", level_2_short="level_2_short_name",
                level_3_name="level_3_name", level_3_short="level_3_short_name") -> Column:
    """Owner label of a platform organisation row.

    A space agency filed at ministry level (short name ``NASA`` at level 2) is
    lifted to agency level; otherwise level 3 names the owner.  A null level-2
    short name gives ``NA (NA)``; the placeholder ``NONE (NA)`` becomes null.
    """
    l2s = as_col(level_2_short)
    label = (F.when(l2s.isNull(), F.lit("NA (NA)"))
             .when(l2s == SPACE_AGENCY_AT_LEVEL_2, name_with_acronym(level_2_name, l2s))
             .otherwise(name_with_acronym(level_3_name, level_3_short)))
    return F.nullif(label, F.lit("NONE (NA)"))


def is_owner_affiliation(affiliation="poh_affiliation_type") -> Column:
    """Non-null affiliation other than exactly ``PLATFORM OPERATOR``."""
    a = as_col(affiliation)
    return a.isNotNull() & (a != OPERATOR)


def level_label(name, short) -> Column:
    """``Name (short)``, or the bare name when the short name is null.

    A level name of ``NONE`` counts as unknown.  It prints ``NA`` beside a
    short name; with neither, the label is null.
    """
    n = F.nullif(as_col(name), F.lit("NONE"))
    s = as_col(short)
    return F.when(s.isNull(), n).otherwise(F.concat(na_text(n), F.lit(" ("), s, F.lit(")")))


def org_long_path(l3_name="level_3_name", l3_short="level_3_short_name",
                  l4_name="level_4_name", l4_short="level_4_short_name") -> Column:
    """Level-3 label, plus ``, `` and the level-4 label when level 4 is named."""
    l4n = F.nullif(as_col(l4_name), F.lit("NONE"))
    l3 = level_label(l3_name, l3_short)
    return F.when(l4n.isNull(), l3).otherwise(
        F.concat(na_text(l3), F.lit(", "), level_label(l4_name, l4_short)))


def org_short_path(l3_short="level_3_short_name", l4_short="level_4_short_name") -> Column:
    """``AGENCY - OFFICE`` from short names; null without a level-3 short name."""
    s3, s4 = as_col(l3_short), as_col(l4_short)
    return F.when(s4.isNull(), s3).otherwise(F.concat(s3, F.lit(" - "), s4))


def instrument_label(name="sensing_element_name", acronym="sensing_element_acronym",
                     kind="sensing_element_type") -> Column:
    """``Name (ACR) - type``; acronym and type appear only when non-null."""
    a, k = as_col(acronym), as_col(kind)
    return F.concat(
        na_text(name),
        F.when(a.isNull(), F.lit("")).otherwise(F.concat(F.lit(" ("), a, F.lit(")"))),
        F.when(k.isNull(), F.lit("")).otherwise(F.concat(F.lit(" - "), k)),
    )
