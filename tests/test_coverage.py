"""Coverage gaps, revisions, audits and totals on small rows made up for these tests, against slow versions."""

import datetime as dt
import random
import threading
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from orbitline import config
from orbitline.jobs import JOBS
from orbitline.operators import skew
from orbitline.plans import capability, changes, coverage, inventory, register, spelling, timeline
from orbitline.sources.catalog import Catalog

LIFE = "sensor string, platform string, orbit_code string, longitude double, launch_date date, eol_date date"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def year_of(year):
    return dt.date(year, 1, 1)


def test_ring_gaps_match_every_pair_of_positions(spark):
    chance = random.Random(4)
    made = [(f"S{i % 7}", f"P{i}", "x", chance.choice([-180.0, 180.0, 540.0, -0.5, 0.0, 90.0, 89.9999999, 359.5, 12.25]),
             year_of(chance.randrange(2018, 2030)), year_of(chance.randrange(2022, 2036))) for i in range(60)]
    made += [("alone", "A", "x", 75.0, year_of(2022), year_of(2022)), ("alone", "B", "x", 75.0, year_of(2022), year_of(2022)),
             ("tied", "A", "x", 0.0, year_of(2022), year_of(2022)), ("tied", "B", "x", -180.0, year_of(2022), year_of(2022)),
             ("none", "A", "x", None, year_of(2022), year_of(2022)), ("none", "B", "x", float("nan"), year_of(2022), year_of(2022))]
    want = set()
    for sensor, year in product({m[0] for m in made}, range(2022, 2033)):
        held = [lon if -180 <= lon < 180 else (lon + 180) % 360 - 180 for s, _, _, lon, a, b in made
                if s == sensor and lon is not None and lon == lon and a.year <= year <= b.year and a <= b]
        if held:
            gaps = {p: min(((q - p) % 360 or 360, q) for q in held) for p in held}
            widest = max(g for g, _ in gaps.values())
            west = min(p for p, (g, _) in gaps.items() if g >= widest - 1e-6)
            want.add((sensor, year, len(held), len(set(held)), round(widest, 9), west, gaps[west][1]))
    got = coverage.ring_gaps(spark.createDataFrame(made, LIFE)).collect()
    assert {(r[0], r[1], r[2], r[3], round(r[4], 9), r[5], r[6]) for r in got} == want and len(got) == len(want)
    assert ("alone", 2022, 2, 1, 360.0, 75.0, 75.0) in want and ("tied", 2022, 2, 2, 180.0, -180.0, 0.0) in want


def test_gap_runs_match_a_walk_through_the_years(spark):
    chance = random.Random(5)
    made = [(f"S{i % 9}", f"P{i}", chance.choice("ab"), None, year_of(a := chance.randrange(2015, 2036)),
             year_of(a + chance.randrange(-1, 4))) for i in range(40)]
    charts = spark.createDataFrame([("S0",), ("never flown",)], "sensor string")
    groups = {(s, None) for s in ("never flown", "S0")} | {(m[0], None) for m in made} | {(m[0], m[2]) for m in made}
    want = Counter()
    for sensor, code in groups:
        flown = {y for s, _, c, _, a, b in made if s == sensor and code in (None, c) for y in range(a.year, b.year + 1)}
        runs = [(a, b) for a in range(2022, 2033) for b in range(a, 2033)
                if not flown & set(range(a, b + 1)) and (a == 2022 or a - 1 in flown) and (b == 2032 or b + 1 in flown)]
        want.update((sensor, code, a, b, b - a + 1, b - a == max(d - c for c, d in runs)) for a, b in runs)
    assert rows(coverage.gap_runs(spark.createDataFrame(made, LIFE), charts)) == want


def test_revisions_gain_and_lose_cells(spark):
    carried = spark.createDataFrame([(1, "A", "S"), (2, "B", "S"), (3, "C", "S")], "platform_id long, platform_acronym string, sensor string")
    launch, eol = "Date Launched", "Date End of Life (EOL)"
    dates = spark.createDataFrame([
        (1, 1, launch, "01-01-2024"), (2, 1, eol, "06-01-2025"), (3, 1, launch, "02-01-2025"), (4, 1, eol, "06-01-2026"), (5, 1, eol, "TBD"),
        (6, 2, launch, "01-01-2023"), (7, 2, eol, "TBD"), (8, 2, eol, "12-31-2023"), (8, 2, eol, "12-31-2023"),
        (9, 3, launch, "01-01-2022"), (10, 3, eol, "01-01-2030")], "platform_date_id long, platform_id long, date_type string, date string")
    got = {(r.platform, r.year, r.change) for r in coverage.revision_impact(carried, dates).collect()}
    assert got == {("A", 2024, "lost"), ("A", 2026, "gained"), ("B", 2023, "gained")}


def test_identity_audit_tells_split_from_merged(spark):
    made = [(1, "Polar-1", "P1"), (2, "polar 1 ", "P1"), (3, "Geo 2 - Spacecraft", "G2"), (4, "Geo 2", "G2b"), (5, "Lone", None),
            (6, None, "X"), (7, None, "Y"), (8, "Same", None), (9, "Same", "S")]
    platforms = spark.createDataFrame([(*m, "L1", None, None, None) for m in made], "platform_id long, platform_name string, platform_acronym "
                                      "string, orbit_type string, orbit_crossing_time string, satellite_longitude_deg string, "
                                      "orbit_inclination_deg string")
    assert rows(capability.identity_audit(platforms)) == Counter([
        ("polar 1", 2, 2, 1, 1, True, False), ("geo 2", 2, 1, 2, 1, False, True), ("same", 2, 1, 1, 1, False, False)])


def test_date_conflicts_return_the_rows_that_prove_them(spark):
    entities = spark.createDataFrame([(1, "A"), (2, None), (3, "C")], "entity_id long, acronym string")
    dates = spark.createDataFrame([
        (1, 1, None, "01-02-2020"), (2, 1, "Date Launched", "1-2-2020 est"), (3, 1, "Date Launched", "03-04-2021"), (3, 1, "Date Launched", "03-04-2021"),
        (4, 1, "OSC Comment", "05-05-2005"), (5, 2, "Date Launched", "TBD"), (6, 2, "Date Launched", "01-01-2001"), (7, 2, "Date Launched", "01-01-2002"),
        (8, 3, "Date Launched", "01-01-2001"), (9, 3, "Date Launched", "1-1-2001"), (10, 4, "Date Launched", "01-01-2001"),
        (11, 4, "Date Launched", "01-01-2002")], "date_id long, entity_id long, date_type string, date string")
    got = {(r.entity_id, r.date_text, r.rows, r.in_use) for r in inventory.date_conflicts(entities, dates, "date_id", "x").collect()}
    assert got == {(1, "01-02-2020", 1, True), (1, "1-2-2020 est", 1, False), (1, "03-04-2021", 1, False),
                   (2, "01-01-2001", 1, False), (2, "01-01-2002", 1, False)}


def test_date_conflicts_are_dealt_to_more_tasks_as_dates_grow(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    entities = spark.range(500).select(F.col("id").alias("entity_id"), F.lit("A").alias("acronym"))
    dates = spark.range(1000).select(F.col("id").alias("date_id"), (F.col("id") % 500).alias("entity_id"), F.lit("Date Launched").alias("date_type"),
                                     F.when(F.col("id") < 500, "01-01-2001").otherwise("01-01-2002").alias("date"))
    sizes = [r["count"] for r in inventory.date_conflicts(entities, dates, "date_id", "x").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 250


def test_change_log_of_made_up_snapshots(spark):
    schema = "id long, a string, b string"
    old = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (3, None, ""), (4, "x", "y")], schema)
    new = spark.createDataFrame([(4, "x", "y"), (3, "", None), (2, "x", "Y"), (5, None, None)], schema)
    assert rows(changes.table_changes(old, new, "id", "t")) == Counter([
        ("t", 1, "removed", None, None, None), ("t", 2, "changed", "b", "y", "Y"), ("t", 3, "changed", "a", None, ""),
        ("t", 3, "changed", "b", "", None), ("t", 5, "added", None, None, None)])
    assert changes.table_changes(old, old, "id", "t").isEmpty()


def test_misspelt_classes_get_the_nearest_listed_one(spark):
    typed = ["Microwave  Souder", "SCATTEROMETER;magnetmeter; ", "Something else", "Microwave Imager", " ; "]
    classes = spark.createDataFrame([(i, c) for i, c in enumerate(typed)] + [(9, typed[0])], "platform_id long, sensor string")
    corrections = spelling.class_corrections(classes)
    assert rows(corrections) == Counter([
        (typed[0], 1, typed[0], "Microwave Sounder", 1, 2), (typed[1], 1, "SCATTEROMETER", "Scatterometer", 0, 1),
        (typed[1], 2, "magnetmeter", "Magnetometer", 1, 1), (typed[2], 1, typed[2], None, None, 1)])
    assert rows(spelling.corrected_classes(classes, corrections)) == Counter([
        (0, "Microwave Sounder"), (9, "Microwave Sounder"), (1, "Scatterometer"), (1, "Magnetometer"), (2, typed[2]), (3, typed[3]), (4, typed[4])])


def test_dashboard_draws_each_chart_as_its_own_timeline(spark, sf001):
    cells = JOBS["dashboard_timelines"](spark, sf001).cache()
    charts = {r.chart: r.chart_rank for r in cells.select("chart", "chart_rank").distinct().collect()}
    assert {name: rank for name, rank in charts.items() if rank > 22}.items() <= {
        "Energetic Particle Sensor": 23, "Magnetometer": 24, "Plasma Analyzer": 25}.items()
    cat = Catalog(spark, sf001)
    colors = {(r.sensor, r.platform, r.year): r.color for r in JOBS["timeline_cell_colors"](spark, sf001).collect()}
    merged = timeline.carriers(cat).filter(F.col("sensor").startswith(config.PARTICLE_CHART)).withColumn("sensor", F.lit(config.PARTICLE_CHART))
    lifetimes = timeline.lifetimes_by_sensor(cat).unionByName(timeline.merged_lifetimes(merged.distinct(), cat.platform_dates))
    for name, variant in [("Energetic Particle Sensor", config.BY_ORBIT), ("Microwave Imager", config.BY_ORBIT), ("Radio Occultation", config.UNBUCKETED)]:
        one = timeline.sensor_timeline(lifetimes, name, variant).collect()
        want = {(r.row_rank, r.platform, y, r[f"y{y}"]) for r in one for y in range(2022, 2033) if r[f"y{y}"] is not None}
        got = cells.filter(F.col("chart") == name).collect()
        assert want and {(r.row_rank, r.platform, r.year, r.orbit_code) for r in got} == want and len(got) == len(want)
        assert all(r.color == colors.get((name, r.platform, r.year)) for r in got)


def test_withdrawal_takes_shared_platforms_along(spark):
    life = spark.createDataFrame([("S", name, code, None, year_of(2024), year_of(2024)) for name, code in
                                  [("P1", "a"), ("P2", "a"), ("P3", "b")]] + [("T", "P1", "a", None, year_of(2024), year_of(2024))], LIFE)
    owners = spark.createDataFrame([("S", "P1", "X"), ("S", "P2", "X"), ("S", "P2", "Y"), ("S", "P3", "Y"), ("T", "P1", "X")],
                                   "sensor string, platform string, owner_name string")
    assert rows(coverage.withdrawal_impact(life, owners)) == Counter([
        ("S", 2024, "X", 3, 2, 2, 1, False), ("S", 2024, "Y", 3, 2, 2, 1, False), ("T", 2024, "X", 1, 1, 1, 1, True)])


def test_lifetimes_are_joined_by_more_tasks_as_dates_grow(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    carried = spark.range(500).select(F.col("id").alias("platform_id"), F.concat(F.lit("P"), "id").alias("platform_acronym"), F.lit("a").alias("orbit_code"),
                                      F.lit("a").alias("sun_sync_code"), F.lit(None).cast("double").alias("longitude"), F.lit("S").alias("sensor"))
    kinds = F.when(F.col("id") < 500, "Date Launched").otherwise("Date End of Life (EOL)")
    dates = spark.range(1000).select(F.col("id").alias("platform_date_id"), (F.col("id") % 500).alias("platform_id"), kinds.alias("date_type"),
                                     F.when(F.col("id") < 500, "01-01-2024").otherwise("02-01-2024").alias("date"))
    lives = timeline.merged_lifetimes(carried, dates)
    assert lives.count() == 500
    assert lives._jdf.queryExecution().executedPlan().toString().count(", 11), REPARTITION_BY_NUM") >= 2


def test_register_entry_launched_closest_is_taken(spark):
    day = dt.date(2020, 3, 1)
    missions = spark.createDataFrame([(1, "Polar-1", day), (2, "POLAR 1", None), (3, "Étoile 2", day), (4, "--", day), (5, None, day)],
                                     "platform_id long, name string, launch date")
    entries = spark.createDataFrame([(9, "polar 1", day - dt.timedelta(31)), (8, "Polar/1", day + dt.timedelta(31)), (7, "polar1", None),
                                     (6, "étoile2", day + dt.timedelta(30)), (5, "etoile 2", day), (4, "?", day)],
                                    "entry_id long, title string, launch date")
    assert rows(register.check_register(missions, entries).drop("name", "launch")) == Counter([
        (1, 3, 8, 31, False), (2, 3, None, None, False), (3, 1, 6, 30, True), (4, 0, None, None, False), (5, 0, None, None, False)])


def test_register_work_grows_with_rows_not_pairs_of_one_name(spark):
    days = spark.range(30_000).select("id", F.lit("GEO").alias("name"), F.date_add(F.lit("2000-01-01").cast("date"), (F.col("id") % 9000).cast("int")).alias("launch"))
    missions = days.withColumnRenamed("id", "platform_id")
    entries = days.select(F.col("id").alias("entry_id"), F.col("name").alias("title"), F.date_add("launch", 1).alias("launch"))
    limit = threading.Timer(45, spark.sparkContext.cancelAllJobs)  # all 900 million pairs take far longer
    limit.start()
    try:
        found = register.check_register(missions, entries).groupBy("candidates", "days", "verified").count().collect()
    finally:
        limit.cancel()
    assert Counter(map(tuple, found)) == Counter([(30_000, 0, True, 29_996), (30_000, 1, True, 4)])
