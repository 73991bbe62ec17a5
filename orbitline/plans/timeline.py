"""Coverage timelines: which platforms carry a sensor class in which years.

``lifetimes_by_sensor`` is the common input: one row per sensor class and
platform acronym of the coordination group, with orbit code, launch and end
of life.  It is computed by semi-joins and per-platform aggregates instead of
the fanned-out wide table, so no platform's organisations, dates and
instruments are ever multiplied together.

A chart is that input filtered to one class, its covered years turned into
year columns (no pivot shuffle: each row already knows its years) and a
gap-free ``row_rank`` in the chart's order, computed by the distributed
``rank_rows`` so that a very large class is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.collation import code_keys, name_keys
from ..functions.dates import covered_years
from ..functions.palettes import palette_color
from ..operators.ranking import rank_rows
from ..operators.reshape import year_cells
from ..operators.skew import tasks_for
from ..session import scratch_path
from ..sources.sinks import write_partitioned
from ..sources.catalog import Catalog
from .catalog import not_in_keep_null, satellite_systems
from .key_dates import lifetimes
from ..functions import orbit as orb
from .platforms import sensor_class_array
from ..functions.labels import is_owner_affiliation


def coordination_ids(cat: Catalog, network: str = config.COORDINATION_GROUP, require_acronym: bool = False) -> DataFrame:
    """Ids of the platforms that ``coordination_platforms`` returns."""
    nets = cat.networks.filter(F.col("network_acronym") == network).select("network_id")
    systems = (cat.network_systems.join(nets, "network_id", "left_semi").select("system_id")
               .join(satellite_systems(cat).select("system_id"), "system_id", "left_semi"))
    linked = cat.system_platforms.join(systems, "system_id", "left_semi").select("platform_id")
    # Merged, as the few bytes that ids take in files would have them all sent to every task.
    owned = cat.platform_orgs.filter(is_owner_affiliation()).select("platform_id").hint("merge")
    element_state = (cat.platform_elements.select("platform_id", "sensing_element_id")
                     .join(cat.elements.select("sensing_element_id", "sensing_element_type"),
                           "sensing_element_id", "left")
                     .groupBy("platform_id")
                     .agg(F.max(not_in_keep_null("sensing_element_type",
                                                 config.FAILED_ELEMENT_TYPES).cast("int")).alias("k")))
    all_failed = element_state.filter(F.col("k") == 0).select("platform_id")
    return (named_platforms(cat, network, require_acronym).select("platform_id")
            .join(linked, "platform_id", "left_semi")
            .join(owned, "platform_id", "left_semi")
            .join(all_failed, "platform_id", "left_anti"))


def named_platforms(cat: Catalog, network: str, require_acronym: bool) -> DataFrame:
    """Platforms whose plan text names the network."""
    platforms = cat.platforms.filter(F.col("platform_deployment_plans").contains(network))
    return platforms.filter(F.col("platform_acronym").isNotNull()) if require_acronym else platforms


def coordination_platforms(cat: Catalog, network: str = config.COORDINATION_GROUP,
                           require_acronym: bool = True, ids: DataFrame | None = None) -> DataFrame:
    """Platforms the coverage charts may show.

    A platform qualifies when it has an acronym, belongs to a satellite
    system of the coordination group, has an owner (any affiliation but
    operator), has no instruments or at least one not failed or degraded
    (an unknown instrument counts as kept), and its plan text names the group.
    This is settled on ids alone; the rows with their long texts are joined
    last, by more tasks as the catalog grows.  ``ids`` gives the
    ``coordination_ids`` where a run has them already.
    """
    platforms = named_platforms(cat, network, require_acronym)
    kept = coordination_ids(cat, network, require_acronym) if ids is None else ids
    tasks = tasks_for(cat.platforms)
    return platforms.repartition(tasks, "platform_id").join(kept.repartition(tasks, "platform_id"), "platform_id", "left_semi")


def carriers(cat: Catalog, network: str = config.COORDINATION_GROUP, ids: DataFrame | None = None) -> DataFrame:
    """One row per in-scope platform and sensor class that it names, with its orbit codes."""
    platforms = coordination_platforms(cat, network, ids=ids)
    args = ("orbit_type", "orbit_crossing_time", "satellite_longitude_deg", "orbit_inclination_deg")
    return platforms.select(
        "platform_id", "platform_acronym",
        orb.orbit_code(*args).alias("orbit_code"),
        orb.orbit_code(*args, bucket_sun_synchronous=False).alias("sun_sync_code"),
        orb.orbit_longitude("orbit_type", "satellite_longitude_deg").alias("longitude"),
        F.explode(sensor_class_array(F.col("platform_deployment_plans"))).alias("sensor"))


def merged_lifetimes(carriers_df: DataFrame, dates: DataFrame, life: DataFrame | None = None) -> DataFrame:
    """One row per sensor class and platform acronym with orbit and lifetime.

    Platforms sharing an acronym are one: the lowest platform_id gives the
    orbit fields, the lowest key-date id of each type gives the dates.  Rows
    without both a launch and an end-of-life date are dropped.  ``life`` gives
    the ``lifetimes`` of ``dates`` where a run has them already.
    """
    # Aggregated before joining: the key-date scan is needed anyway, and the
    # join then meets one row per platform instead of every key-date row.  A
    # platform has a row per sensor class, so the join is dealt to more tasks
    # as the catalog grows.
    tasks = tasks_for(dates)
    life = lifetimes(dates) if life is None else life
    rows = carriers_df.repartition(tasks, "platform_id").join(life.repartition(tasks, "platform_id"), "platform_id", "left")
    grouped = rows.groupBy("sensor", F.col("platform_acronym").alias("platform")).agg(
        F.min(F.struct("platform_id", "orbit_code", "sun_sync_code", "longitude")).alias("o"),
        F.min(F.when(F.col("launch_id").isNotNull(),
                     F.struct("launch_id", "launch_date"))).alias("l"),
        F.min(F.when(F.col("eol_id").isNotNull(), F.struct("eol_id", "eol_date"))).alias("e"))
    return (grouped.select("sensor", "platform", "o.orbit_code", "o.sun_sync_code", "o.longitude",
                           F.col("l.launch_date").alias("launch_date"),
                           F.col("e.eol_date").alias("eol_date"))
            .filter(F.col("launch_date").isNotNull() & F.col("eol_date").isNotNull()))


def lifetimes_by_sensor(cat: Catalog, network: str = config.COORDINATION_GROUP, ids: DataFrame | None = None,
                        life: DataFrame | None = None) -> DataFrame:
    """The common input of all coverage charts: every class's platforms with orbit and lifetime."""
    return merged_lifetimes(carriers(cat, network, ids), cat.platform_dates, life)


def sensor_platform_lifetimes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per sensor class, the coordination-group platforms carrying it, with lifetimes."""
    return lifetimes_by_sensor(Catalog(spark, catalog_dir))


def variant_keys(variant: str, code: Column, longitude: Column) -> list[Column]:
    """Ascending sort keys of a timeline variant."""
    c = code_keys(code, longitude)
    p = name_keys(F.col("platform"))
    launch, eol = [F.col("launch_date")], [F.col("eol_date")]
    orders = {
        config.BY_ORBIT: c + p + eol,
        config.BY_LAUNCH: c + launch + p,
        config.BY_ORBIT_NAME: c + p + launch,
        config.BY_NAME: p + c + launch,
        config.UNBUCKETED: c + p + launch,
    }
    return orders[variant]


def chart_code(variant: str) -> Column:
    return F.col("sun_sync_code") if variant == config.UNBUCKETED else F.col("orbit_code")


def sensor_timelines(lifetimes_df: DataFrame, variant: str,
                     window: tuple[int, int] = config.SENSOR_WINDOW) -> DataFrame:
    """Wide coverage charts of every class in ``lifetimes_df``, each ranked
    by itself in the given variant's order, with a ``sensor`` column."""
    first, last = window
    code = chart_code(variant)
    rows = (lifetimes_df
            .select("sensor", "platform", code.alias("orbit_code"), "longitude", "launch_date", "eol_date",
                    covered_years("launch_date", "eol_date", first, last).alias("years"))
            .filter(F.size("years") > 0))
    ranked = rank_rows(rows, variant_keys(variant, F.col("orbit_code"), F.col("longitude")), group=["sensor"])
    return ranked.select("sensor", "row_rank", "platform", "orbit_code", "launch_date", "eol_date",
                         *year_cells(F.col("years"), F.col("orbit_code"), first, last))


def sensor_timeline(lifetimes_df: DataFrame, sensor: str, variant: str,
                    window: tuple[int, int] = config.SENSOR_WINDOW) -> DataFrame:
    """Wide coverage chart of one sensor class in the given variant's order."""
    return sensor_timelines(lifetimes_df.filter(F.col("sensor") == sensor), variant, window).drop("sensor")


def write_sensor_timelines(spark: SparkSession, catalog_dir: str, out_dir: str,
                           variant: str = config.BY_LAUNCH,
                           charts: list[config.Chart] = config.CHARTS) -> DataFrame:
    """Draw one variant's chart for every class of the chart list in a single
    pass and write one output folder per class; return the charts read back.

    The lifetimes are computed once for all classes and each class is ranked
    inside its own group, so the run costs one scan of the catalog however
    long the list is.
    """
    listed = chart_list(spark, charts).select("sensor")
    lifetimes_df = lifetimes_by_sensor(Catalog(spark, catalog_dir)).join(F.broadcast(listed), "sensor", "left_semi")
    charts_df = sensor_timelines(lifetimes_df, variant)
    return write_partitioned(charts_df, out_dir, "sensor", sort_within=["row_rank"])


def timeline_by_orbit(spark: SparkSession, catalog_dir: str,
                      sensor: str = "Multi-viewing, Multi-channel, Multi-polarisation imager") -> DataFrame:
    """Coverage chart ordered by orbit code, platform, end of life."""
    return sensor_timeline(lifetimes_by_sensor(Catalog(spark, catalog_dir)), sensor, config.BY_ORBIT)


def timeline_by_launch(spark: SparkSession, catalog_dir: str,
                       sensor: str = "Microwave Sounder") -> DataFrame:
    """Flagship coverage chart ordered by orbit code, launch date, platform."""
    return sensor_timeline(lifetimes_by_sensor(Catalog(spark, catalog_dir)), sensor, config.BY_LAUNCH)


def timeline_by_orbit_name(spark: SparkSession, catalog_dir: str,
                           sensor: str = "Narrow Band Visible & Near Infrared Imager") -> DataFrame:
    """Coverage chart ordered by orbit code, platform, launch date."""
    return sensor_timeline(lifetimes_by_sensor(Catalog(spark, catalog_dir)), sensor,
                           config.BY_ORBIT_NAME)


def timeline_by_name(spark: SparkSession, catalog_dir: str,
                     sensor: str = "Multi-purpose Meteorological Imager GEO") -> DataFrame:
    """Coverage chart ordered by platform, orbit code, launch date."""
    return sensor_timeline(lifetimes_by_sensor(Catalog(spark, catalog_dir)), sensor, config.BY_NAME)


def timeline_unbucketed(spark: SparkSession, catalog_dir: str,
                        sensor: str = "Radio Occultation") -> DataFrame:
    """Coverage chart with all sun-synchronous platforms in one orbit class."""
    return sensor_timeline(lifetimes_by_sensor(Catalog(spark, catalog_dir)), sensor,
                           config.UNBUCKETED)


def chart_list(spark: SparkSession, charts: list[config.Chart] = config.CHARTS) -> DataFrame:
    """The chart list as a small DataFrame (its size is the configured list's)."""
    return spark.createDataFrame(
        [(c.sensor, c.rank, c.variant, c.palette) for c in charts],
        "sensor string, sensor_rank int, variant string, palette string")


def _unified_keys(variant: Column) -> list[Column]:
    """Per-row sort keys that follow each row's own chart variant.

    Every key is a struct of the same shape, so one sort serves all charts;
    within a chart all rows share the variant and compare like with like.
    """
    code = F.col("orbit_code")
    lon = F.col("longitude")
    shape = "struct<a:boolean,b:double,c:string,d:string,e:date>"

    def k_code():
        return F.struct(lon.isNull().alias("a"), lon.alias("b"), name_keys(code)[0].alias("c"),
                        code.alias("d"), F.lit(None).cast("date").alias("e")).cast(shape)

    def k_name():
        p = F.col("platform")
        return F.struct(F.lit(False).alias("a"), F.lit(None).cast("double").alias("b"),
                        name_keys(p)[0].alias("c"), p.alias("d"),
                        F.lit(None).cast("date").alias("e")).cast(shape)

    def k_date(col: str):
        return F.struct(F.lit(False).alias("a"), F.lit(None).cast("double").alias("b"),
                        F.lit(None).cast("string").alias("c"), F.lit(None).cast("string").alias("d"),
                        F.col(col).alias("e")).cast(shape)

    table = {
        config.BY_ORBIT: [k_code(), k_name(), k_date("eol_date")],
        config.BY_LAUNCH: [k_code(), k_date("launch_date"), k_name()],
        config.BY_ORBIT_NAME: [k_code(), k_name(), k_date("launch_date")],
        config.BY_NAME: [k_name(), k_code(), k_date("launch_date")],
        config.UNBUCKETED: [k_code(), k_name(), k_date("launch_date")],
    }
    keys = []
    for i in range(3):
        expr = None
        for v, ks in table.items():
            expr = F.when(variant == v, ks[i]) if expr is None else expr.when(variant == v, ks[i])
        keys.append(expr)
    return keys


def all_sensor_cells(lifetimes_df: DataFrame, charts: DataFrame,
                     window: tuple[int, int] = config.SENSOR_WINDOW) -> DataFrame:
    """Long cells of every coverage chart, each ranked in its own chart order.

    The chart list is broadcast (its size is that of the configured list);
    platforms are ranked per class before their years are exploded.
    """
    first, last = window
    rows = (lifetimes_df.join(F.broadcast(charts), "sensor", "left")
            .withColumn("variant", F.coalesce("variant", F.lit(config.BY_ORBIT)))
            .withColumn("orbit_code", F.when(F.col("variant") == config.UNBUCKETED,
                                             F.col("sun_sync_code")).otherwise(F.col("orbit_code")))
            .withColumn("years", covered_years("launch_date", "eol_date", first, last))
            .filter(F.size("years") > 0))
    ranked = rank_rows(rows, _unified_keys(F.col("variant")), group=["sensor"])
    return ranked.select("sensor", "sensor_rank", "row_rank", "platform",
                         F.explode("years").alias("year"), "orbit_code", "longitude", "palette")


def timeline_all_sensors(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """All coverage charts in one pass, as long cells in each chart's own order.

    The cells are written to the new folder ``out_dir`` (default: one in the
    checkpoint folder), one folder per sensor class, and returned read back.
    """
    cat = Catalog(spark, catalog_dir)
    columns = ["sensor", "sensor_rank", "row_rank", "platform", "year", "orbit_code"]
    cells = all_sensor_cells(lifetimes_by_sensor(cat), chart_list(spark)).select(*columns)
    out = out_dir or scratch_path(spark, "timelines")
    return write_partitioned(cells, out, "sensor", sort_within=["row_rank", "year"])


def timeline_cell_colors(spark: SparkSession, catalog_dir: str, ids: DataFrame | None = None,
                         life: DataFrame | None = None) -> DataFrame:
    """Every timeline cell with its chart colour (first matching palette rule).

    ``ids`` and ``life`` give the platforms' ``coordination_ids`` and
    ``lifetimes`` where a run has them already.
    """
    cat = Catalog(spark, catalog_dir)
    cells = all_sensor_cells(lifetimes_by_sensor(cat, ids=ids, life=life), chart_list(spark))
    return cells.select("sensor", "sensor_rank", "row_rank", "platform", "year", "orbit_code",
                        "palette", palette_color("palette", "orbit_code", "longitude").alias("color"))


def dashboard_charts() -> dict[str, config.Chart]:
    """The dashboard's chart of every sensor class that it draws."""
    drawn: dict[str, config.Chart] = {}
    of_class = {}
    for chart in config.CHARTS:
        name = config.PARTICLE_CHART if chart.sensor.startswith(config.PARTICLE_CHART) else chart.sensor
        if name not in drawn:
            variant = config.BY_ORBIT if name in config.DASHBOARD_BY_ORBIT else chart.variant
            drawn[name] = config.Chart(len(drawn) + 1, name, variant, "" if name == config.PARTICLE_CHART else chart.palette)
        of_class[chart.sensor] = drawn[name]
    return of_class | {config.PARTICLE_CHART: drawn[config.PARTICLE_CHART]}


def dashboard_cells(cat: Catalog) -> DataFrame:
    """Coloured cells of the dashboard's charts.

    Classes are renamed to their chart before platforms are merged, so one
    that carries several classes of a chart appears in it once.
    """
    of_class = dashboard_charts()
    names = cat.spark.createDataFrame([(name, chart.sensor) for name, chart in of_class.items()], "sensor string, chart string")
    carried = (carriers(cat).join(F.broadcast(names), "sensor").drop("sensor")
               .withColumnRenamed("chart", "sensor").distinct())
    charts = chart_list(cat.spark, list({chart.rank: chart for chart in of_class.values()}.values()))
    cells = all_sensor_cells(merged_lifetimes(carried, cat.platform_dates), charts)
    return cells.select(F.col("sensor_rank").alias("chart_rank"), F.col("sensor").alias("chart"), "row_rank", "platform",
                        "year", "orbit_code", F.when(F.col("palette") != "", palette_color("palette", "orbit_code", "longitude"))
                        .alias("color"))


def dashboard_timelines(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all 25 coverage charts of the dashboard as coloured cells, one folder per chart; return them read back."""
    return write_partitioned(dashboard_cells(Catalog(spark, catalog_dir)), out_dir or scratch_path(spark, "dashboard"),
                             "chart", sort_within=["row_rank", "year"])


def index_of_sensors(lifetimes_df: DataFrame, charts: DataFrame) -> DataFrame:
    classes = lifetimes_df.select("sensor").filter(F.col("sensor") != "").distinct()
    listed = classes.join(F.broadcast(charts.select("sensor", "sensor_rank")), "sensor", "left")
    return rank_rows(listed, [F.col("sensor_rank").isNull(), F.col("sensor_rank"), F.col("sensor")]) \
        .select("row_rank", "sensor", "sensor_rank")


def sensor_index(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Sensor classes the coordination group carries, in chart-list order."""
    cat = Catalog(spark, catalog_dir)
    return index_of_sensors(lifetimes_by_sensor(cat), chart_list(spark))


def sensor_by_rank(spark: SparkSession, catalog_dir: str, i: int = 1) -> DataFrame:
    """The i-th class of the sensor index: the class a chart is drawn for."""
    return sensor_index(spark, catalog_dir).filter(F.col("row_rank") == i).select("sensor", "sensor_rank")


def year_counts(lifetimes_df: DataFrame, window: tuple[int, int] = config.SENSOR_WINDOW) -> DataFrame:
    first, last = window
    cells = lifetimes_df.select("sensor", "platform", "orbit_code",
                                F.explode(covered_years("launch_date", "eol_date", first, last)).alias("year"))
    return (cells.groupBy("sensor", "year", "orbit_code")
            .agg(F.count_distinct("platform").alias("platforms")))


def sensor_year_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Platforms covering each sensor class per year and orbit code."""
    return year_counts(lifetimes_by_sensor(Catalog(spark, catalog_dir)))


def single_platform_cover(lifetimes_df: DataFrame,
                          window: tuple[int, int] = config.SENSOR_WINDOW) -> DataFrame:
    """Sensor class and years that rest on one platform, with that platform and its orbit code."""
    first, last = window
    cells = lifetimes_df.select("sensor", "platform", "orbit_code",
                                F.explode(covered_years("launch_date", "eol_date", first, last)).alias("year"))
    per_year = cells.groupBy("sensor", "year").agg(
        F.count_distinct("platform").alias("platforms"),
        F.min(F.struct("platform", "orbit_code")).alias("only"))
    return per_year.filter(F.col("platforms") == 1).select(
        "sensor", "year", F.col("only.platform").alias("platform"), F.col("only.orbit_code").alias("orbit_code"))


def single_platform_years(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Years in which a sensor class is flown by a single platform: no redundancy, a loss is a gap.

    The coordination group's risk assessment asks for at least two platforms
    per capability; these are the class-years that fall short of it while
    still being covered.
    """
    return single_platform_cover(lifetimes_by_sensor(Catalog(spark, catalog_dir)))


def handovers(lifetimes_df: DataFrame) -> DataFrame:
    """Each platform's successor in its sensor class and orbit slot, by launch date.

    The successor is the next platform launched into the same class and
    orbit code; ``handover_days`` runs from this platform's end of life to
    that launch (positive: a gap, negative: an overlap).  Ranks come from
    ``rank_rows`` and the successor from a join on the next rank, so no class
    is ever sorted in one task as a window ``lead`` would.
    """
    group = ["sensor", "orbit_code"]
    ranked = rank_rows(lifetimes_df.select("sensor", "orbit_code", "platform", "launch_date", "eol_date"),
                       [F.col("launch_date"), F.col("platform")], group=group, rank_col="_rank")
    following = ranked.select(*[F.col(c).alias(f"_n_{c}") for c in group],
                              (F.col("_rank") - 1).alias("_n_rank"),
                              F.col("platform").alias("next_platform"), F.col("launch_date").alias("next_launch"))
    same = (ranked["sensor"].eqNullSafe(following["_n_sensor"])
            & ranked["orbit_code"].eqNullSafe(following["_n_orbit_code"])
            & (ranked["_rank"] == following["_n_rank"]))
    return ranked.join(following, same, "left").select(
        "sensor", "orbit_code", "platform", "launch_date", "eol_date", "next_platform", "next_launch",
        F.datediff("next_launch", "eol_date").alias("handover_days"))


def successor_handovers(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per sensor class and orbit slot, each platform's successor and the gap or overlap at handover."""
    return handovers(lifetimes_by_sensor(Catalog(spark, catalog_dir)))


def plane_gaps(lifetimes_df: DataFrame, charts: DataFrame,
               window: tuple[int, int] = config.SENSOR_WINDOW) -> DataFrame:
    from ..functions.orbit import EARLY_AM, MID_AM, PM
    first, last = window
    counts = year_counts(lifetimes_df, window).filter(F.col("orbit_code").isin(EARLY_AM, MID_AM, PM))
    wide = counts.groupBy("sensor", "year").agg(*[
        F.sum(F.when(F.col("orbit_code") == code, F.col("platforms"))).alias(name)
        for name, code in (("early_am", EARLY_AM), ("mid_am", MID_AM), ("pm", PM))])
    grid = charts.select("sensor", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    out = grid.join(wide, ["sensor", "year"], "left").select(
        "sensor", "year", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("early_am", "mid_am", "pm")])
    return out.withColumn("gap", (F.col("early_am") == 0) | (F.col("mid_am") == 0) | (F.col("pm") == 0))


def sun_synchronous_plane_gaps(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per listed class and year, which sun-synchronous planes no platform covers."""
    cat = Catalog(spark, catalog_dir)
    return plane_gaps(lifetimes_by_sensor(cat), chart_list(spark))
