"""Where coverage is missing, and how it would change.

All reports here start from the lifetimes behind the coverage charts and
look at them from the other side: the years, and the stretches of the
geostationary ring, in which no platform carries a sensor class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import covered_years
from ..functions.labels import is_owner_affiliation, owner_label
from ..operators.skew import tasks_for
from ..sources.catalog import Catalog
from .key_dates import latest_lifetimes, lifetimes
from .timeline import carriers, chart_list, lifetimes_by_sensor, merged_lifetimes

#: Gaps in the ring that differ by less than this are equally wide.
DEGREES_APART = 0.000001


def on_circle(longitude: Column) -> Column:
    """A longitude moved by whole turns into ``-180 <= x < 180``; null if it is not a finite number."""
    moved = longitude - 360 * F.floor((longitude + 180) / 360)
    finite = ~F.isnan(longitude) & (F.abs(longitude) < float("inf"))
    return F.when(finite, F.when(moved >= 180, moved - 360).otherwise(moved))


def ring_gaps(lifetimes_df: DataFrame, window: tuple[int, int] = config.SENSOR_WINDOW) -> DataFrame:
    """Per sensor class and year, the widest eastward stretch between neighbouring satellites.

    Satellites are first reduced to the positions they hold, so each class
    and year sorts at most as many rows as there are distinct longitudes.
    The last position's neighbour is the first one, a turn further east; a
    lone position is its own neighbour, 360 degrees away.
    """
    held = (lifetimes_df.select("sensor", on_circle(F.col("longitude")).alias("position"),
                                F.explode(covered_years("launch_date", "eol_date", *window)).alias("year"))
            .filter(F.col("position").isNotNull())
            .groupBy("sensor", "year", "position").agg(F.count(F.lit(1)).alias("_held")))
    ring = Window.partitionBy("sensor", "year")
    eastward = ring.orderBy("position")
    gaps = (held.withColumn("_next", F.lead("position").over(eastward))
            .withColumn("_first", F.min("position").over(ring))
            .withColumn("_gap", F.coalesce("_next", F.col("_first") + 360) - F.col("position"))
            .withColumn("_widest", F.max("_gap").over(ring)))
    widest = F.when(F.col("_gap") >= F.col("_widest") - DEGREES_APART,
                    F.struct(F.col("position").alias("west"), F.coalesce("_next", "_first").alias("east")))
    return (gaps.groupBy("sensor", "year")
            .agg(F.sum("_held").alias("platforms"), F.count(F.lit(1)).alias("positions"),
                 F.max("_gap").alias("widest_gap_deg"), F.min(widest).alias("_at"))
            .select("sensor", "year", "platforms", "positions", "widest_gap_deg",
                    F.col("_at.west").alias("gap_from"), F.col("_at.east").alias("gap_to")))


def geostationary_ring_gaps(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """For each sensor class and year, the widest stretch of the geostationary ring without a satellite."""
    return ring_gaps(lifetimes_by_sensor(Catalog(spark, catalog_dir)))


def revision_impact(carriers_df: DataFrame, dates: DataFrame,
                    window: tuple[int, int] = config.SENSOR_WINDOW) -> DataFrame:
    """Chart cells that only the first or only the latest key dates cover.

    Charts keep the first launch and end of life reported for a platform; the
    latest are those of the last row of each type that holds a date.
    """
    def dated(kind: str) -> Column:
        return F.struct(F.col(f"{kind}_id").alias("id"), F.col(f"{kind}_date").alias("date"))

    rows = (carriers_df.join(lifetimes(dates), "platform_id", "left")
            .join(latest_lifetimes(dates), "platform_id", "left")
            .groupBy("sensor", F.col("platform_acronym").alias("platform"))
            .agg(*[F.min(F.when(F.col(f"{kind}_id").isNotNull(), dated(kind)))["date"].alias(f"first_{kind}")
                   for kind in ("launch", "eol")],
                 *[F.max(f"latest_{kind}")["date"].alias(f"latest_{kind}") for kind in ("launch", "eol")]))
    first, latest = (covered_years(f"{of}_launch", f"{of}_eol", *window) for of in ("first", "latest"))
    changes = [F.transform(years, lambda year: F.struct(year.alias("year"), F.lit(change).alias("change")))
               for change, years in (("gained", F.array_except(latest, first)), ("lost", F.array_except(first, latest)))]
    return (rows.select("*", F.inline(F.concat(*changes)))
            .select("sensor", "platform", "year", "change", "first_launch", "first_eol", "latest_launch", "latest_eol"))


def timeline_revision_impact(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Coverage chart cells that late key date corrections would add or remove."""
    cat = Catalog(spark, catalog_dir)
    return revision_impact(carriers(cat), cat.platform_dates)


def withdrawal_impact(lifetimes_df: DataFrame, owners: DataFrame,
                      window: tuple[int, int] = config.SENSOR_WINDOW) -> DataFrame:
    """What each sensor class would lose per year if one owner withdrew all its platforms, shared ones too.

    ``owners`` has distinct ``sensor``, ``platform`` and ``owner_name``.
    Platforms are counted per orbit first; an orbit is lost where an owner
    holds as many platforms as there are.  Owners are joined to lifetimes, not
    to each of their years.
    """
    year = F.explode(covered_years("launch_date", "eol_date", *window)).alias("year")
    held = lifetimes_df.select("sensor", "orbit_code", year).groupBy("sensor", "year", "orbit_code").agg(F.count(F.lit(1)).alias("_held"))
    whole = held.groupBy("sensor", "year").agg(F.sum("_held").alias("platforms"), F.count(F.lit(1)).alias("orbits"))
    own = (lifetimes_df.join(owners, ["sensor", "platform"]).select("sensor", "owner_name", "orbit_code", year).groupBy("sensor", "year", "owner_name", "orbit_code")
           .agg(F.count(F.lit(1)).alias("_own")))
    return (own.join(held, ["sensor", "year", "orbit_code"]).groupBy("sensor", "year", "owner_name")
            .agg(F.sum("_own").alias("lost"), F.count_if(F.col("_own") == F.col("_held")).alias("orbits_lost"))
            .join(whole, ["sensor", "year"])
            .select("sensor", "year", "owner_name", "platforms", "lost", "orbits", "orbits_lost",
                    (F.col("lost") == F.col("platforms")).alias("uncovered")))


def owner_withdrawal_impact(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """For each owning agency, what every sensor class would lose in each year without its satellites."""
    cat = Catalog(spark, catalog_dir)
    carried = carriers(cat)
    tasks = tasks_for(cat.platform_orgs)
    labels = (cat.platform_orgs.filter(is_owner_affiliation()).select("platform_id", owner_label().alias("owner_name"))
              .filter(F.col("owner_name").isNotNull()))
    owners = (carried.select("sensor", "platform_id", F.col("platform_acronym").alias("platform")).repartition(tasks, "platform_id")
              .join(labels.repartition(tasks, "platform_id").hint("merge"), "platform_id")  # not broadcast: small in files only
              .select("sensor", "platform", "owner_name").distinct())
    return withdrawal_impact(merged_lifetimes(carried, cat.platform_dates), owners)


def runs_without(covered: Column, first_year: int, last_year: int) -> Column:
    """Unbroken runs of years of a window that are not in ``covered``, as ``(first_year, last_year)`` structs."""
    missing = F.array_except(F.sequence(F.lit(first_year), F.lit(last_year)), covered)
    starts = F.filter(missing, lambda year: ~F.array_contains(missing, year - 1))
    ends = F.filter(missing, lambda year: ~F.array_contains(missing, year + 1))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("first_year"), b.alias("last_year")))


def gap_runs(lifetimes_df: DataFrame, charts: DataFrame, window: tuple[int, int] = config.SENSOR_WINDOW) -> DataFrame:
    """Runs of uncovered years per sensor class, overall (null ``orbit_code``) and in each of its orbits.

    A group's covered years are collected as a set of at most the window's
    length, so a class of any size is reduced map-side.  Listed classes that
    nothing flies are one run over the whole window.
    """
    years = F.explode_outer(covered_years("launch_date", "eol_date", *window)).alias("year")
    per_orbit = (lifetimes_df.select("sensor", "orbit_code", years)
                 .groupBy("sensor", "orbit_code").agg(F.collect_set("year").alias("covered")))
    overall = (per_orbit.select("sensor", "covered")
               .unionByName(charts.select("sensor", F.array().cast("array<int>").alias("covered")))
               .select("sensor", F.explode_outer("covered").alias("year"))
               .groupBy("sensor").agg(F.collect_set("year").alias("covered"))
               .withColumn("orbit_code", F.lit(None).cast("string")))
    runs = F.transform(runs_without(F.col("covered"), *window), lambda run: F.struct(
        run["first_year"].alias("first_year"), run["last_year"].alias("last_year"),
        (run["last_year"] - run["first_year"] + 1).alias("years")))
    return (per_orbit.unionByName(overall).withColumn("runs", runs)
            .withColumn("most", F.array_max(F.transform("runs", lambda run: run["years"])))
            .select("sensor", "orbit_code", "most", F.inline("runs"))
            .select("sensor", "orbit_code", "first_year", "last_year", "years",
                    (F.col("years") == F.col("most")).alias("longest")))


def coverage_gap_runs(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Unbroken runs of years in which no satellite covers a sensor class, overall and in each orbit."""
    return gap_runs(lifetimes_by_sensor(Catalog(spark, catalog_dir)), chart_list(spark))
