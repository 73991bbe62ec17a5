"""Orbit classification: chart-cell codes, descriptions and coarse classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_col, na_text

SUN_SYNCHRONOUS = "Sun-synchronous"
GEOSTATIONARY = "Geostationary"
DRIFTING = "Drifting"
# Orbit types the chart palettes know, spelled exactly.
CLASSIFIED_ORBIT_TYPES = ["Sun-synchronous", "Geostationary", "Drifting", "L1"]

# Equator-crossing hour buckets of sun-synchronous orbits.
EARLY_AM, MID_AM, PM = "SS Early AM", "SS Mid AM", "SS PM"
SS_UNKNOWN = "SS NA"
DRIFT_LOW, DRIFT_HIGH = "SS Drift Low Incl", "SS Drifting"
TBD = "TBD"
LOW_INCLINATION_LIMIT = 30


def number(c) -> Column:
    """Numeric text as DOUBLE; anything else (``TBD``, ``""``, ``x``) null."""
    return as_col(c).try_cast("double")


def shortest_number(d) -> Column:
    """A double written shortest: ``-75.2``, ``140`` (never ``140.0``), ``0``."""
    d = as_col(d)
    text = F.when(d == 0, F.lit("0")).otherwise(d.cast("string"))
    return F.regexp_replace(text, r"\.0$", "")


def crossing_hour(c) -> Column:
    """Hour of an ``H:MM`` / ``HH:MM`` crossing time; trailing text ignored."""
    m = F.regexp_extract(as_col(c), r"^([01]?[0-9]|2[0-3]):[0-5][0-9]", 1)
    return F.nullif(m, F.lit("")).try_cast("int")


def hour_bucket(hour) -> Column:
    h = as_col(hour)
    return (F.when(h.isNull(), F.lit(SS_UNKNOWN))
            .when(h < 9, F.lit(EARLY_AM))
            .when(h < 12, F.lit(MID_AM))
            .otherwise(F.lit(PM)))


def orbit_longitude(orbit_type, longitude_text) -> Column:
    """Signed longitude, set only for geostationary platforms."""
    return F.when(as_col(orbit_type) == GEOSTATIONARY, number(longitude_text))


def orbit_code(orbit_type, crossing_time, longitude_text, inclination_text,
               bucket_sun_synchronous: bool = True) -> Column:
    """Code that fills a coverage-chart cell.

    Geostationary: the longitude written shortest (``TBD`` if unknown).
    Sun-synchronous: the crossing-hour bucket, or one ``Sun-synchronous`` class
    when ``bucket_sun_synchronous`` is off.  Drifting: low or high inclination
    around 30 degrees (``TBD`` if unknown).  Null type: ``TBD``.  Any other
    type is its own code.
    """
    t = as_col(orbit_type)
    lon = number(longitude_text)
    incl = number(inclination_text)
    ss = hour_bucket(crossing_hour(crossing_time)) if bucket_sun_synchronous else F.lit(SUN_SYNCHRONOUS)
    return (F.when(t.isNull(), F.lit(TBD))
            .when(t == GEOSTATIONARY, F.coalesce(shortest_number(lon), F.lit(TBD)))
            .when(t == SUN_SYNCHRONOUS, ss)
            .when(t == DRIFTING,
                  F.when(incl.isNull(), F.lit(TBD))
                  .when(incl < LOW_INCLINATION_LIMIT, F.lit(DRIFT_LOW))
                  .otherwise(F.lit(DRIFT_HIGH)))
            .otherwise(t))


def longitude_position(longitude_text) -> Column:
    """``75.2 W``, ``140 E`` or ``0``; null for non-numeric text."""
    x = number(longitude_text)
    return (F.when(x < 0, F.concat(shortest_number(F.abs(x)), F.lit(" W")))
            .when(x > 0, F.concat(shortest_number(x), F.lit(" E")))
            .when(x == 0, F.lit("0")))


def orbit_description(orbit_type, crossing_time, crossing_mode, longitude_text,
                      inclination_text) -> Column:
    """Orbit in words for the capability table, details in brackets."""
    t = as_col(orbit_type)
    ct, mode, incl = as_col(crossing_time), as_col(crossing_mode), as_col(inclination_text)
    pos = longitude_position(longitude_text)
    return (F.when(t == SUN_SYNCHRONOUS,
                   F.when(ct.isNull() & mode.isNull(), F.lit(SUN_SYNCHRONOUS))
                   .otherwise(F.concat(F.lit("Sun-synchronous ("), na_text(ct), F.lit(" "),
                                       na_text(mode), F.lit(")"))))
            .when(t == GEOSTATIONARY,
                  F.when(pos.isNull(), F.lit(GEOSTATIONARY))
                  .otherwise(F.concat(F.lit("Geostationary ("), pos, F.lit(")"))))
            .when(t == DRIFTING, F.concat(F.lit("Drifting ("), na_text(incl), F.lit(")")))
            .otherwise(t))


def coarse_orbit_class(orbit_type) -> Column:
    """``SS``, ``Geo`` or ``Drift`` for any other known type; null stays null."""
    t = as_col(orbit_type)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t == SUN_SYNCHRONOUS, F.lit("SS"))
            .when(t == GEOSTATIONARY, F.lit("Geo"))
            .otherwise(F.lit("Drift")))
