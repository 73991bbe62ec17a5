"""Report properties that hold whatever the data, plus plan-shape checks."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orbitline import config
from orbitline.jobs import JOBS
from orbitline.functions import palettes
from orbitline.plans import capability, catalog, inventory, platforms, timeline
from orbitline.sources.catalog import Catalog
from orbitline.plans.oracles import oracle_sql

from .compare import duck_rows


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_all_sensor_cells_equal_each_chart(spark, sf001):
    cells = JOBS["timeline_all_sensors"](spark, sf001).cache()
    lifetimes = timeline.lifetimes_by_sensor(Catalog(spark, sf001))
    for chart in (config.CHARTS[0], config.CHARTS[2], config.CHARTS[3], config.CHARTS[5], config.CHARTS[13]):
        wide = timeline.sensor_timeline(lifetimes, chart.sensor, chart.variant)
        long = wide.select("row_rank", "platform", F.explode(F.array(*[
            F.struct(F.lit(y).alias("year"), F.col(f"y{y}").alias("code")) for y in range(2022, 2033)])).alias("c")) \
            .filter(F.col("c.code").isNotNull()).select("row_rank", "platform", "c.year", "c.code")
        mine = cells.filter(F.col("sensor") == chart.sensor).select("row_rank", "platform", "year", "orbit_code")
        assert rows(mine) == rows(long), chart.sensor
        assert cells.filter(F.col("sensor") == chart.sensor).select("sensor_rank").distinct().first()[0] == chart.rank
    cells.unpersist()


def test_timeline_ranks_are_gap_free(spark, odd):
    df = JOBS["timeline_by_launch"](spark, odd)
    ranks = sorted(r.row_rank for r in df.collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_colors_cover_every_cell(spark, sf001):
    df = JOBS["timeline_cell_colors"](spark, sf001)
    assert df.filter(F.col("color").isNull()).count() == 0
    assert df.count() == JOBS["timeline_all_sensors"](spark, sf001).count()


def _first_rule_color(palette, code, x):
    """Row-at-a-time statement of the palette rules: first match wins."""
    if code is None:
        return None
    for rule in palettes.PALETTES.get(palette, []):
        kind, args = rule[0], rule[1:-1]
        if kind == "code":
            hit = code == args[0]
        elif kind == "any":
            hit = True
        elif x is None:
            hit = False
        elif kind == "in":
            hit = x in [float(v) for v in args[0]]
        elif kind == "gt_lt":
            hit = args[0] < x < args[1]
        elif kind == "ge_lt":
            hit = args[0] <= x < args[1]
        else:
            v = args[0]
            hit = {"lt": x < v, "le": x <= v, "gt": x > v, "ge": x >= v, "eq": x == v, "ne": x != v}[kind]
        if hit:
            return rule[-1]
    return palettes.UNMATCHED


def test_cell_colors_follow_first_matching_rule(spark, sf001):
    cat = Catalog(spark, sf001)
    cells = timeline.all_sensor_cells(timeline.lifetimes_by_sensor(cat), timeline.chart_list(spark))
    colored = JOBS["timeline_cell_colors"](spark, sf001)
    joined = colored.join(cells.select("sensor", "row_rank", "year", "longitude"),
                          ["sensor", "row_rank", "year"])
    got = joined.collect()
    assert len(got) == colored.count() > 0
    for r in got:
        assert r.color == _first_rule_color(r.palette, r.orbit_code, r.longitude), r


def test_palette_edges(spark):
    cases = [
        ("colormatrix4", "TBD", None), ("colormatrix4", "86.5", 86.5), ("colormatrix4", "-50", -50.0),
        ("colormatrix4", "74", 74.0), ("colormatrix4", "170", 170.0), ("colormatrix4", "100", 100.0),
        ("colormatrix4", "L1", None), ("colormatrix3", "-137.2", -137.2), ("colormatrix3", "-20", -20.0),
        ("colormatrix3", "0", 0.0), ("colormatrix2", "86.5", 86.5), ("colormatrix2", "SS Drift Low Incl", None),
        ("colormatrix_xray", "SS PM", None), ("colormatrix", None, None), ("no such palette", "SS PM", None),
        ("colormatrix_energetic_particle_GEO_high", "128.2", 128.2), ("country", "Geo", None),
    ]
    df = spark.createDataFrame(cases, "palette string, code string, lon double")
    got = [r.c for r in df.select(palettes.palette_color("palette", "code", "lon").alias("c")).collect()]
    assert got == [_first_rule_color(*c) for c in cases]
    assert got[:7] == [palettes.PURPLE, palettes.LILAC, palettes.LIGHTPINK, palettes.ORCHID,
                       palettes.CORAL, palettes.PURPLE, palettes.ORANGE]
    assert got[7:] == [palettes.WINE, palettes.CORAL, palettes.PURPLE, palettes.LILAC, palettes.MEDIUMBLUE,
                       palettes.UNMATCHED, None, palettes.UNMATCHED, palettes.PURPLE, palettes.WINE]


def test_sensor_by_rank_picks_index_row(spark, sf001):
    index = {r.row_rank: (r.sensor, r.sensor_rank) for r in JOBS["sensor_index"](spark, sf001).collect()}
    for i in (1, 3, len(index), len(index) + 1):
        got = [tuple(r) for r in timeline.sensor_by_rank(spark, sf001, i).collect()]
        assert got == ([index[i]] if i in index else [])


def test_capability_matrix_marks_follow_classes(spark, sf001):
    m = capability.capability_matrix(spark, sf001)
    assert m.count() == m.select("satellite").distinct().count()
    assert len(m.columns) == 11 + len(config.SENSOR_CLASSES)
    summary = capability.capability_summary(spark, sf001)
    assert summary.count() == m.count()
    assert summary.filter(F.col("satellite").isNull()).count() == 0


def test_mission_inventory_shape(spark, odd):
    df = inventory.mission_inventory(spark, odd)
    assert df.columns == ["network_acronym"] + inventory.MISSION_COLUMNS
    assert {r[0] for r in df.select("network_acronym").distinct().collect()} <= set(config.PARTNER_NETWORKS)


def test_overrides_keep_every_platform(spark, odd):
    cat = Catalog(spark, odd)
    some = [r[0] for r in cat.elements.filter(F.col("sensing_element_acronym").isNotNull())
            .select("sensing_element_acronym").limit(30).collect()]
    got = inventory.overrides(cat.platforms, cat.platform_elements, cat.elements, some)
    assert got.select("platform_id").distinct().count() == cat.platforms.count()
    listed = got.filter(F.col("sensing_element_id").isNotNull())
    assert listed.count() == listed.select("platform_id", "sensing_element_id").distinct().count()


def _lazy_wide(spark, d):
    return catalog.wide_table(Catalog(spark, d))


def _lazy_cells(spark, d):
    return timeline.all_sensor_cells(timeline.lifetimes_by_sensor(Catalog(spark, d)), timeline.chart_list(spark))


def _lazy_profile(spark, d):
    cat = Catalog(spark, d)
    return platforms.profile(cat.platforms, cat.platform_dates, cat.platform_orgs)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = JOBS["key_dates_first"](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "date_comment" not in plan


def test_whole_chart_list_writes_one_folder_per_class(spark, sf001, tmp_path):
    out = str(tmp_path / "charts")
    got = timeline.write_sensor_timelines(spark, sf001, out).cache()
    published = Path(out)
    folders = {p.name for p in published.iterdir() if p.name.startswith("sensor=")}
    classes = {r.sensor for r in got.select("sensor").distinct().collect()}
    assert len(folders) == len(classes) > 0
    assert classes <= {c.sensor for c in config.CHARTS}
    lifetimes = timeline.lifetimes_by_sensor(Catalog(spark, sf001))
    for sensor in sorted(classes)[:4]:
        one = timeline.sensor_timeline(lifetimes, sensor, config.BY_LAUNCH)
        assert rows(got.filter(F.col("sensor") == sensor).drop("sensor")) == rows(one), sensor
    got.unpersist()


def test_all_sensor_cells_written_per_class(spark, sf0001, tmp_path):
    out = str(tmp_path / "cells")
    got = JOBS["timeline_all_sensors"](spark, sf0001, out)
    published = Path(out)
    folders = {p.name for p in published.iterdir() if p.name.startswith("sensor=")}
    assert len(folders) == got.select("sensor").distinct().count()
    assert got.columns == ["sensor", "sensor_rank", "row_rank", "platform", "year", "orbit_code"]


def test_instrument_records_fan_out_and_first_key_wins(spark):
    # Made-up instruments; acronyms are passed as the listed ones.
    elements = spark.createDataFrame([
        (1, "Irradiance Monitor", "TSI-X", "Radiometer", "d1", "Operational",
         "Agreement Status: Signed|NESDIS Status: Live: since 2024|Data Available to NESDIS: Yes"
         "|IA Evaluation of data availability: Good", '{"Avalor",Borealia}'),
        (2, "Imaging Spectrometer", "SPEC-Y", None, None, None,
         " NESDIS Status: padded|Agreement Status: First|Agreement Status: Second", "{}"),
        (3, "Unlisted", "OTHER", None, None, None, "Agreement Status: x", None),
        (4, None, "LIDAR-Z", None, None, None, None, None),
    ], "sensing_element_id long, sensing_element_name string, sensing_element_acronym string, "
       "sensing_element_type string, sensing_element_description string, "
       "sensing_element_life_cycle_phase string, sensing_element_deployment_plans string, country_names string")
    plans = elements.filter("sensing_element_id < 3").select("sensing_element_id", "sensing_element_deployment_plans")
    elements = elements.withColumn("sensing_element_deployment_plans", F.lit("Agreement Status: not the partner's"))
    orgs = spark.createDataFrame([
        (10, 1, 100, "SENSING ELEMENT SUPPLIER", "Avalor Space Office", "ASO", None, None),
        (11, 1, 101, "SENSING ELEMENT SUPPLIER", "NONE", None, "Optics Lab", "OL"),
        (12, 1, 102, "PLATFORM OWNER", "Owner", "OWN", None, None),
        (13, 2, 103, "SENSING ELEMENT SUPPLIER", "Borealia Agency", None, "NONE", "X"),
    ], "sensing_element_poh_id long, sensing_element_id long, poh_master_id long, "
       "poh_affiliation_type string, level_3_name string, level_3_short_name string, "
       "level_4_name string, level_4_short_name string")
    bridge = spark.createDataFrame([(20, 7, 1), (21, 8, 1), (22, 9, 2), (23, 9, 2)],
                                   "platform_sensing_element_id long, platform_id long, sensing_element_id long")
    got = rows(inventory.instrument_records(elements, plans, orgs, bridge, ["TSI-X", "SPEC-Y", "LIDAR-Z"]))
    one = (1, "Irradiance Monitor", "TSI-X", "Radiometer", "d1", "Operational", "Avalor,Borealia",
           "Signed", "Live", "Yes", None)
    two = (2, "Imaging Spectrometer", "SPEC-Y", None, None, None, "", "First", None, None, None,
           "Borealia Agency")
    assert got == Counter({
        one + ("Avalor Space Office (ASO)", 7): 1, one + ("Avalor Space Office (ASO)", 8): 1,
        one + ("NA, Optics Lab (OL)", 7): 1, one + ("NA, Optics Lab (OL)", 8): 1,
        two + (9,): 2,
        (4, None, "LIDAR-Z", None, None, None, None, None, None, None, None, None, None): 1,
    })
    with_status = inventory.instrument_records(elements, plans, orgs, bridge)
    assert {r.sensing_element_id for r in with_status.collect()} == {1, 2}


def _write_catalog(folder, tables):
    """Write made-up catalog tables as Parquet; unnamed columns are null."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from orbitline.sources.catalog import PARTNER_TABLE_COLUMNS, TABLE_COLUMNS
    for name, cols in (TABLE_COLUMNS | PARTNER_TABLE_COLUMNS).items():
        given = tables.get(name, [])
        data = {c: [row.get(c) for row in given] for c in cols}
        schema = pa.schema([(c, pa.int64() if c.endswith("_id") else pa.string()) for c in cols])
        pq.write_table(pa.table(data, schema=schema), f"{folder}/{name}.parquet")


def _partner_catalog(folder):
    """A made-up partner catalog: one partner system with six platforms."""
    owner = "OBSERVING SYSTEM OWNER"
    _write_catalog(folder, {
        "networks": [dict(network_id=1, network_acronym="IIAD-Interagency"),
                     dict(network_id=2, network_acronym="CGMS")],
        "network_systems": [dict(network_id=1, system_id=10), dict(network_id=2, system_id=11)],
        "systems": [dict(system_id=10, system_name="Sys Ten", system_acronym="S10", system_type="Satellite",
                         system_description="system desc", system_life_cycle_phase="Operational",
                         country_names="{Avalor}"),
                    dict(system_id=11, system_name="Sys Eleven", system_acronym="S11")],
        "system_dates": [dict(system_date_id=100, system_id=10, date_type="Date Launched", date="01-01-2010"),
                         dict(system_date_id=101, system_id=10, date_type="Date End of Life (EOL)", date="TBD"),
                         dict(system_date_id=102, system_id=10, date_type="Date End of Life (EOL)",
                              date="12-31-2030")],
        "system_orgs": [dict(system_poh_id=200, system_id=10, poh_affiliation_type=owner,
                             level_3_name="Avalor Agency", level_3_short_name="AA"),
                        dict(system_poh_id=201, system_id=10, poh_affiliation_type=owner, level_3_name="NONE"),
                        dict(system_poh_id=202, system_id=10, poh_affiliation_type="OTHER", level_3_name="X")],
        "system_platforms": [dict(system_platform_id=300 + i, system_id=10, platform_id=p)
                             for i, p in enumerate([1000, 1001, 1002, 1003, 1005, 1006])]
                            + [dict(system_platform_id=399, system_id=11, platform_id=1004)],
        "platforms": [
            dict(platform_id=1000, platform_name="Plat A", platform_acronym="PL-A", country_names="{}",
                 platform_deployment_plans="IIAD Information - Agreement Status: Signed"
                                           "|NESDIS Status: Live: now|CGMS Information - Sensors: X"),
            dict(platform_id=1001, platform_name="Plat B", platform_acronym="PL-B", platform_description="own",
                 platform_life_cycle_phase="Operational", country_names='{"Gallovia"}',
                 platform_deployment_plans="IIAD Information - Data Available to NESDIS: Yes"),
            dict(platform_id=1002, platform_name="Plat C", platform_acronym="Landsat-7"),
            dict(platform_id=1003, platform_name="Plat D", platform_acronym="PL-D", platform_life_cycle_phase="Retired"),
            dict(platform_id=1004, platform_name="Plat G", platform_acronym="PL-G"),
            dict(platform_id=1005, platform_name="Plat E"),
            dict(platform_id=1006, platform_acronym="PL-F"),
        ],
        "platform_dates": [
            dict(platform_date_id=400, platform_id=1000, date_type="Date Full Operating Capability (FOC)",
                 date="02-02-2012"),
            dict(platform_date_id=401, platform_id=1001, date_type="Date Launched", date="03-01-2020"),
            dict(platform_date_id=402, platform_id=1001, date_type="Date Launched", date="04-01-2021 est"),
            dict(platform_date_id=403, platform_id=1001, date_type="OSC Comment", date="01-01-1999"),
            dict(platform_date_id=404, platform_id=1001, date_type="Date End of Life (EOL)", date="12-31-2030"),
        ],
        "platform_orgs": [dict(platform_poh_id=500, platform_id=1000, poh_affiliation_type="PLATFORM OWNER",
                               level_3_name="Plat Owner", level_3_short_name="PO")],
        "elements": [dict(sensing_element_id=50, sensing_element_name="Inst One", sensing_element_acronym="INST-1",
                          sensing_element_type="Imager", sensing_element_life_cycle_phase="Planned",
                          country_names="{Borealia}"),
                     dict(sensing_element_id=51, sensing_element_name="Other", sensing_element_acronym="OTHER")],
        "element_partner_plans": [dict(sensing_element_id=50, sensing_element_deployment_plans="NESDIS Status: Inst live")],
        "system_docs": [dict(system_document_id=800, system_id=10, document_type="Observing System Webpage",
                             document_url="https://ten.example/"),
                        dict(system_document_id=801, system_id=10, document_type="Brochure", document_url="https://x.example/")],
        "platform_docs": [dict(platform_document_id=i, platform_id=p, document_type=kind, document_url=url) for i, p, kind, url in [
            (812, 1001, "Platform Webpage", "https://b.example/2"), (811, 1001, "Platform Webpage", "https://b.example/1"),
            (813, 1000, "Platform Webpage", ""), (814, 1000, "Platform Webpage ", "https://a.example/"),
            (815, 1005, "Platform Webpage", None)]],
        "platform_elements": [dict(platform_sensing_element_id=700, platform_id=1001, sensing_element_id=50),
                              dict(platform_sensing_element_id=701, platform_id=1001, sensing_element_id=51)],
        "element_orgs": [dict(sensing_element_poh_id=600, sensing_element_id=50,
                              poh_affiliation_type="SENSING ELEMENT SUPPLIER",
                              level_3_name="Inst Maker", level_3_short_name="IM")],
    })
    return str(folder)


def test_partner_platforms_override_then_fall_back(spark, tmp_path):
    _partner_catalog(tmp_path)
    df = inventory.partner_platforms(Catalog(spark, str(tmp_path)), [], [("PL-B", "03-01-2020")], ["INST-1"])
    system = ("IIAD-Interagency", "Sys Ten (S10)", "01-01-2010", None)
    # Columns after the system ones: agreement, nesdis, data available, IA evaluation, platform id,
    # mission, country, organizations, mission status, launch, end of life, uses, web page.
    assert rows(df) == Counter({
        system + ("Signed", "Live", None, None, 1000, "Plat A (PL-A)", "Avalor", "Plat Owner (PO)",
                  "Operational", "02-02-2012", None, "system desc", "https://ten.example/"): 1,
        system + (None, "Inst live", None, None, 1001, "Inst One (INST-1)", "Borealia", "Inst Maker (IM)",
                  "Planned", "04-01-2021 est", "12-31-2030", "system desc", "https://b.example/1, https://b.example/2"): 1,
        system + (None, None, None, None, 1005, "Plat E", None, "Avalor Agency (AA), NA",
                  "Operational", None, None, "system desc", "https://ten.example/"): 1,
    })


def test_capability_summary_blanks_and_marks(spark, sf001):
    summary = JOBS["capability_summary"](spark, sf001)
    desc_cols = summary.columns[:9]
    assert summary.columns[9:] == ["classes"]
    # The matrix statement read with four slots; its final projection swapped
    # for the summary's descriptive columns or for (satellite, class) pairs.
    head = oracle_sql("capability_matrix").replace("[1:5]", "[1:4]").split("\nSELECT g.satellite,")[0]
    lists = ", ".join(f"coalesce((SELECT listed FROM lists l WHERE l.satellite IS NOT DISTINCT FROM g.satellite "
                      f"AND l.col = '{c}'), '')" for c in desc_cols[2:])
    _, want_desc = duck_rows(head + f"\nSELECT coalesce(g.satellite, ''), coalesce(g.platform_acronym, ''), {lists} "
                             "FROM grouped g", sf001)
    _, want_pairs = duck_rows(head + "\nSELECT DISTINCT coalesce(b.satellite, ''), c.sensor FROM classes c JOIN base b "
                              "USING (platform_id)", sf001)
    got = summary.collect()
    assert Counter(tuple(r[:9]) for r in got) == Counter(want_desc)
    assert {(r[0], c) for r in got for c in r.classes} == set(want_pairs)


@pytest.mark.parametrize("report", ["capability_matrix", "capability_summary"])
def test_capability_reports_can_be_written(spark, sf001, odd, report, tmp_path):
    for name, folder in (("regular", sf001), ("odd", odd)):
        df = JOBS[report](spark, folder)
        df.write.parquet(str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).count() == df.count()


def test_mission_inventory_on_made_up_catalog(spark, tmp_path):
    # Platform B takes the values of its instrument, which has a partner
    # status of its own, but keeps its dates.
    df = inventory.mission_inventory(spark, _partner_catalog(tmp_path))
    assert df.columns == ["network_acronym", *inventory.MISSION_COLUMNS]
    blank = (None,) * 4
    system = ("Sys Ten (S10)", "01-01-2010", None)
    assert rows(df) == Counter({
        ("IIAD-Interagency",) + blank + system + ("Live", "Signed", None, None, "Plat A (PL-A)", "Avalor",
                                                  "Plat Owner (PO)", "Operational", "02-02-2012", None,
                                                  "system desc", "https://ten.example/", None): 1,
        ("IIAD-Interagency",) + blank + system + ("Inst live", None, None, None, "Inst One (INST-1)", "Borealia",
                                                  "Inst Maker (IM)", "Planned", "03-01-2020",
                                                  "12-31-2030", "system desc", "https://b.example/1, https://b.example/2",
                                                  "Inst One (INST-1) - Imager; Other (OTHER)"): 1,
        ("IIAD-Interagency",) + blank + system + (None, None, None, None, "Plat E", None,
                                                  "Avalor Agency (AA), NA", "Operational", None, None,
                                                  "system desc", "https://ten.example/", None): 1,
    })


def test_capability_lists_skip_platforms_without_rows(spark, tmp_path):
    # Made-up coordination-group satellite flown as two platforms; only the
    # first has key dates and only the second names an instrument type.
    plans = "CGMS Information - Sensors: Microwave Sounder|Instrument Types: {}|Is data currently usable: Yes"
    _write_catalog(tmp_path, {
        "networks": [dict(network_id=1, network_acronym="CGMS")],
        "network_systems": [dict(network_id=1, system_id=10)],
        "systems": [dict(system_id=10, system_name="Sys", system_type="Satellite")],
        "system_platforms": [dict(system_platform_id=30, system_id=10, platform_id=p) for p in (100, 101)],
        "platforms": [
            dict(platform_id=100, platform_name="Sat X - Spacecraft", platform_acronym="SX-A",
                 platform_deployment_plans=plans.format("")),
            dict(platform_id=101, platform_name="Sat X", platform_acronym="SX-B",
                 platform_deployment_plans=plans.format("Radiometer")),
        ],
        "platform_dates": [dict(platform_date_id=1, platform_id=100, date_type="Date Launched", date="5-6-2020"),
                           dict(platform_date_id=2, platform_id=100, date_type="Date Launched", date="TBD")],
        "platform_orgs": [dict(platform_poh_id=5 + i, platform_id=p, poh_affiliation_type="PLATFORM OWNER",
                               level_2_short_name="AG", level_3_name="Agency", level_3_short_name="AG")
                          for i, p in enumerate((100, 101))],
        "elements": [dict(sensing_element_id=i, sensing_element_acronym=a, sensing_element_type=t)
                     for i, a, t in ((1, "IMG", None), (2, "OLD", "Degraded"), (3, "NA", "Imager"), (4, "SND", "Sounder"))],
        "platform_elements": [dict(platform_sensing_element_id=i, platform_id=p, sensing_element_id=e)
                              for i, p, e in ((1, 101, 1), (2, 100, 4), (3, 100, 2), (4, 101, 4), (5, 101, 3))],
    })
    got = capability.capability_matrix(spark, str(tmp_path)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.satellite, r.platform_acronym, r.agencies, r.launch_dates, r.end_of_life) == \
        ("Sat X", "SX-A", "Agency (AG)", "2020-05-06", None)
    assert (r.sensors, r.instrument_types, r.usable, r.s01) == ("SND, IMG", "Radiometer", "Yes", "X")


def test_handovers_gap_overlap_and_ties(spark):
    import datetime as dt
    d = dt.date
    # Made-up lifetimes: one sun-synchronous slot with four platforms, one geostationary slot with one.
    lifetimes = spark.createDataFrame([
        ("S", "SS PM", "P-B", d(2020, 1, 1), d(2025, 6, 30)),
        ("S", "SS PM", "P-A", d(2020, 1, 1), d(2023, 1, 1)),
        ("S", "SS PM", "P-C", d(2024, 1, 1), d(2030, 1, 1)),
        ("S", "SS PM", "P-D", d(2031, 1, 1), d(2036, 1, 1)),
        ("S", "140", "G-1", d(2019, 5, 1), d(2029, 5, 1)),
    ], "sensor string, orbit_code string, platform string, launch_date date, eol_date date")
    got = {r.platform: (r.next_platform, r.handover_days) for r in timeline.handovers(lifetimes).collect()}
    assert got == {
        "P-A": ("P-B", (d(2020, 1, 1) - d(2023, 1, 1)).days),
        "P-B": ("P-C", (d(2024, 1, 1) - d(2025, 6, 30)).days),
        "P-C": ("P-D", 365),
        "P-D": (None, None),
        "G-1": (None, None),
    }


def test_single_platform_years_on_made_up_lifetimes(spark):
    import datetime as dt
    d = dt.date
    # Made-up lifetimes: X alone in 2022-2023, joined by Y in 2024, Y alone from 2025 until its
    # end of life on 2 March 2027, before the 2027 launch anniversary of 3 March.
    lifetimes = spark.createDataFrame([
        ("S", "SS PM", "X", d(2021, 1, 1), d(2024, 6, 1)),
        ("S", "SS AM", "Y", d(2024, 3, 3), d(2027, 3, 2)),
        ("T", "TBD", "Z", d(2035, 1, 1), d(2040, 1, 1)),
    ], "sensor string, orbit_code string, platform string, launch_date date, eol_date date")
    got = sorted(tuple(r) for r in timeline.single_platform_cover(lifetimes).collect())
    assert got == [("S", 2022, "X", "SS PM"), ("S", 2023, "X", "SS PM"),
                   ("S", 2025, "Y", "SS AM"), ("S", 2026, "Y", "SS AM")]


def test_affiliation_spellings_on_made_up_rows(spark):
    # Made-up organisation rows with case, blank and unknown spellings.
    orgs = spark.createDataFrame([
        (1, "PLATFORM OWNER"), (1, "Platform Owner"), (2, "Platform Owner"), (2, "PLATFORM OWNER "),
        (3, None), (3, None), (4, "Sponsor"), (5, "PLATFORM OPERATOR"),
    ], "platform_id long, poh_affiliation_type string")
    got = sorted(catalog.affiliation_spellings(orgs, "platform_orgs", "platform_id").collect(),
                 key=lambda r: str(r.affiliation))
    assert [tuple(r) for r in got] == [
        ("platform_orgs", None, None, 2, 1),
        ("platform_orgs", "PLATFORM OWNER ", "PLATFORM OWNER", 1, 1),
        ("platform_orgs", "Platform Owner", "PLATFORM OWNER", 2, 2),
        ("platform_orgs", "Sponsor", None, 1, 1),
    ]
