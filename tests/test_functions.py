"""Column functions on hand-worked rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orbitline.functions import dates, labels, orbit, text
from orbitline.functions.palettes import PALETTES, rules_color


def one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_key_date_parsing(spark):
    rows = [("06-08-2008",), ("6-8-2008",), ("06-08-2008 est",), ("TBD",), ("02-30-2020",),
            (None,), ("02-29-2020",), ("02-29-2021",), ("comment 06-08-2008",)]
    got = one(spark, dates.parse_key_date("d"), "d string", rows)
    d = dt.date(2008, 6, 8)
    assert got == [d, d, d, None, None, None, dt.date(2020, 2, 29), None, None]


@pytest.mark.parametrize("launch,eol,years", [
    ("2020-11-15", "2025-03-01", [2022, 2023, 2024]),
    ("2020-11-15", "2025-11-15", [2022, 2023, 2024, 2025]),
    ("2020-02-29", "2023-02-28", [2022]),
    ("2020-02-29", "2023-03-01", [2022, 2023]),
    ("2031-06-01", "2040-01-01", [2031, 2032]),
    ("2010-09-01", "2022-06-30", []),
    ("2025-01-01", "2023-01-01", []),
    (None, "2023-01-01", []),
])
def test_covered_years_by_anniversary(spark, launch, eol, years):
    df = spark.createDataFrame([(launch, eol)], "l string, e string").select(
        F.to_date("l").alias("l"), F.to_date("e").alias("e"))
    assert df.select(dates.covered_years("l", "e", 2022, 2032)).first()[0] == years


def test_covered_years_match_enumeration(spark):
    """Closed form equals stepping anniversaries one year at a time."""
    import random
    rnd = random.Random(7)
    pairs = []
    for _ in range(400):
        a = dt.date(2015, 1, 1) + dt.timedelta(days=rnd.randrange(0, 9000))
        b = a + dt.timedelta(days=rnd.randrange(-400, 6000))
        pairs.append((a, b))
    pairs += [(dt.date(2020, 2, 29), dt.date(2024, 2, 29)), (dt.date(2024, 2, 29), dt.date(2025, 2, 28))]
    df = spark.createDataFrame(pairs, "l date, e date")
    got = [r[0] for r in df.select(dates.covered_years("l", "e", 2022, 2040)).collect()]

    def anniversary(d, y):
        try:
            return d.replace(year=y)
        except ValueError:
            return dt.date(y, 3, 1)

    want = [[y for y in range(2022, 2041) if l.year <= y and anniversary(l, y) <= e] for l, e in pairs]
    assert got == want


def test_orbit_codes(spark):
    rows = [("Geostationary", None, "-75.2", None), ("Geostationary", None, "140.0", None),
            ("Geostationary", None, "0", None), ("Geostationary", None, "x", None),
            ("Sun-synchronous", "08:59", None, None), ("Sun-synchronous", "9:00", None, None),
            ("Sun-synchronous", "11:59", None, None), ("Sun-synchronous", "12:00", None, None),
            ("Sun-synchronous", "TBD", None, None), ("Drifting", None, None, "24"),
            ("Drifting", None, None, "30"), ("Drifting", None, None, None), (None, None, None, None),
            ("L1", None, None, None), ("sun-synchronous", "10:00", None, None)]
    got = one(spark, orbit.orbit_code("t", "c", "lon", "inc"), "t string, c string, lon string, inc string", rows)
    assert got == ["-75.2", "140", "0", "TBD", "SS Early AM", "SS Mid AM", "SS Mid AM", "SS PM", "SS NA",
                   "SS Drift Low Incl", "SS Drifting", "TBD", "TBD", "L1", "sun-synchronous"]


def test_orbit_descriptions_and_classes(spark):
    rows = [("Sun-synchronous", None, None, None, None), ("Geostationary", None, None, "-75.2", None),
            ("Geostationary", None, None, "x", None), ("Drifting", None, None, None, None),
            ("Sun-synchronous", "10:30", None, None, None)]
    got = one(spark, orbit.orbit_description("t", "c", "m", "lon", "inc"),
              "t string, c string, m string, lon string, inc string", rows)
    assert got == ["Sun-synchronous", "Geostationary (75.2 W)", "Geostationary", "Drifting (NA)",
                   "Sun-synchronous (10:30 NA)"]
    got = one(spark, orbit.coarse_orbit_class("t"), "t string", [("L1",), (None,), ("Geostationary",)])
    assert got == ["Drift", None, "Geo"]


def test_literals_and_suffix(spark):
    rows = [('{France,"United States"}',), ("{}",), ("France",), (None,), ('{"São Tirel",,Avalor}',)]
    got = one(spark, text.literal_display("c"), "c string", rows)
    assert got == ["France, United States", None, None, None, "São Tirel, , Avalor"]
    got = one(spark, text.literal_items("c"), "c string", rows)
    assert got == [["France", "United States"], [], None, None, ["São Tirel", "Avalor"]]
    got = one(spark, text.strip_name_suffix("n"), "n string",
              [("Sat - Spacecraft",), ("A - Spacecraft - Spacecraft",), (" x - spacecraft",), (None,)])
    assert got == ["Sat", "A - Spacecraft", " x - spacecraft", None]


def test_owner_labels(spark):
    rows = [("Ministry", "NASA", "Agency", "AG"), ("Ministry", "MIN", "NONE", None),
            ("Ministry", None, "Agency", "AG"), ("Ministry", "MIN", "Agency", ""), ("M", "MIN", None, None)]
    got = one(spark, labels.owner_label("a", "b", "c", "d"), "a string, b string, c string, d string", rows)
    assert got == ["Ministry (NASA)", None, "NA (NA)", "Agency ()", "NA (NA)"]


def test_palette_first_rule_wins(spark):
    rules = PALETTES["colormatrix4"]
    rows = [("-137.2", -137.2), ("74", 74.0), ("TBD", None), ("0", 0.0), (None, None), ("L1", None), ("140.7", 140.7)]
    got = one(spark, rules_color(rules, F.col("c"), F.col("x")), "c string, x double", rows)
    assert got == ["#980043", "#ff83fa", "#49006A", "#49006A", None, "#FDAE61", "#49006A"]
    got = one(spark, rules_color(PALETTES["colormatrix2"], F.col("c"), F.col("x")), "c string, x double",
              [("SS PM", None), ("128.2", 128.2), ("45.5", 45.5), ("HEO", None)])
    assert got == ["#084594", "#C994C7", "#D6604D", "white"]
