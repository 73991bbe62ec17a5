"""Capability matrix: one row per coordination-group satellite with a mark per sensor class.

Rows are grouped by satellite name (platform name without its spacecraft
suffix).  Each child table is first reduced per platform (owner labels,
key dates) and only then combined per satellite, so no platform's owners,
dates and instruments are multiplied together on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import END_OF_LIFE, LAUNCH, parse_key_date
from ..functions.labels import is_owner_affiliation, owner_label
from ..functions.orbit import orbit_code, orbit_description
from ..functions.text import literal_display, na_text, strip_name_suffix
from ..operators.aggregate import first_seen_values
from ..operators.reshape import presence_marks, slot_value, split_list
from ..sources.catalog import Catalog
from .catalog import not_in_keep_null
from .platforms import coverage_slots, sensor_classes
from .timeline import coordination_platforms

MARK_COLUMNS = [f"s{i:02d}" for i in range(1, len(config.SENSOR_CLASSES) + 1)]


def _slot(slots: Column, key: str, blank_to_null: bool = True) -> Column:
    v = slot_value(slots, key)
    return F.nullif(v, F.lit("")) if blank_to_null else v


def _ordered_distinct(pairs: Column) -> Column:
    """Distinct non-null values of collected ``struct(order, values[])`` in order.

    A null value array (a platform with no rows of that kind) adds nothing;
    it must not null the whole list, as ``flatten`` alone would.
    """
    sorted_pairs = F.array_sort(pairs)
    vals = F.flatten(F.transform(sorted_pairs,
                                 lambda p: F.coalesce(p["v"], F.array().cast("array<string>"))))
    return F.array_distinct(F.filter(vals, lambda x: x.isNotNull()))


def _listed(values: Column) -> Column:
    """Values joined with ``, ``; null when there are none."""
    return F.nullif(F.array_join(values, ", "), F.lit(""))


def matrix_platforms(cat: Catalog, ids: DataFrame | None = None) -> DataFrame:
    """The platforms that the capability matrix describes; ``ids`` as in ``coordination_platforms``."""
    return (coordination_platforms(cat, require_acronym=False, ids=ids)
            .filter(not_in_keep_null("platform_life_cycle_phase", config.INACTIVE_PHASES)))


def satellite_rows(cat: Catalog, slots: int, ids: DataFrame | None = None) -> DataFrame:
    """Per in-scope platform: descriptive fields, parsed slots and sensor classes."""
    # A column of their own, as Spark would parse the text anew for each field taken from it.
    plats = matrix_platforms(cat, ids).withColumn("_slots", coverage_slots(F.col("platform_deployment_plans"), slots))
    s = F.col("_slots")
    base = plats.select(
        "platform_id", strip_name_suffix("platform_name").alias("satellite"), "platform_acronym",
        na_text(literal_display("country_names")).alias("countries"),
        orbit_description("orbit_type", "orbit_crossing_time", "sun_side_equatorial_crossing_mode",
                          "satellite_longitude_deg", "orbit_inclination_deg").alias("orbit"),
        _slot(s, config.INSTRUMENT_TYPES_KEY).alias("instrument_types"),
        _slot(s, config.USABLE_KEY).alias("usable"),
        _slot(s, config.USABLE_BY_KEY).alias("usable_by"),
        F.array_distinct(F.flatten(F.transform(
            F.filter(s, lambda x: x["key"] == F.lit(config.SENSORS_KEY)),
            lambda x: F.coalesce(split_list(x["value"]), F.array().cast("array<string>"))))).alias("classes"))
    # Only distinct owners and dates per platform matter downstream, so each
    # (platform, value) pair is reduced to its first position before the
    # lists are collected: a platform with thousands of revised end-of-life
    # rows collects only its distinct dates (bounded by the calendar).
    owners = first_seen_values(cat.platform_orgs.filter(is_owner_affiliation()), ["platform_id"],
                               "platform_poh_id", na_text(owner_label()), out="agencies")
    dates = (cat.platform_dates.filter(F.col("date_type").isin(LAUNCH, END_OF_LIFE))
             .groupBy("platform_id", "date_type",
                      F.date_format(parse_key_date("date"), "yyyy-MM-dd").alias("d"))
             .agg(F.min("platform_date_id").alias("first_id"))
             .groupBy("platform_id")
             .agg(F.array_sort(F.collect_list(F.struct("first_id", "date_type", "d"))).alias("ds")))
    dates = dates.select(
        "platform_id",
        F.transform(F.filter("ds", lambda x: x["date_type"] == LAUNCH), lambda x: x["d"]).alias("launch"),
        F.transform(F.filter("ds", lambda x: x["date_type"] == END_OF_LIFE), lambda x: x["d"]).alias("eol"))
    working = cat.elements.filter(not_in_keep_null("sensing_element_type", config.FAILED_ELEMENT_TYPES))
    instruments = first_seen_values(
        cat.platform_elements.join(working, "sensing_element_id"), ["platform_id"], "platform_sensing_element_id",
        F.nullif("sensing_element_acronym", F.lit("NA")), out="sensors")
    return (base.join(owners, "platform_id").join(dates, "platform_id", "left")
            .join(instruments, "platform_id", "left"))


def satellites(cat: Catalog, slots: int = 5, ids: DataFrame | None = None) -> DataFrame:
    """One row per satellite name, with the sensor classes of all its platforms in ``classes``.

    ``sensors`` lists the acronyms of its instruments that have neither failed
    nor degraded, in the order they are first seen.
    """
    rows = satellite_rows(cat, slots, ids)

    def collected(col: str) -> Column:
        return _ordered_distinct(F.collect_list(F.struct(F.col("platform_id").alias("o"),
                                                         F.array(F.col(col)).alias("v"))))

    def collected_array(col: str) -> Column:
        return _ordered_distinct(F.collect_list(F.struct(F.col("platform_id").alias("o"),
                                                         F.col(col).alias("v"))))

    return rows.groupBy("satellite").agg(
        F.min_by("platform_acronym", "platform_id").alias("platform_acronym"),
        _listed(collected("countries")).alias("countries"),
        _listed(collected_array("agencies")).alias("agencies"),
        _listed(collected_array("sensors")).alias("sensors"),
        _listed(collected("instrument_types")).alias("instrument_types"),
        _listed(collected("orbit")).alias("orbit"),
        _listed(collected_array("launch")).alias("launch_dates"),
        _listed(collected_array("eol")).alias("end_of_life"),
        F.min_by("usable", "platform_id").alias("usable"),
        F.min_by("usable_by", "platform_id").alias("usable_by"),
        F.array_distinct(F.flatten(F.collect_list("classes"))).alias("classes"))


def matrix(cat: Catalog, slots: int = 5, marks: list[str] = config.SENSOR_CLASSES, ids: DataFrame | None = None) -> DataFrame:
    return satellites(cat, slots, ids).select(
        "satellite", "platform_acronym", "countries", "agencies", "sensors", "instrument_types", "orbit", "launch_dates",
        "end_of_life", "usable", "usable_by", *presence_marks(F.col("classes"), marks, MARK_COLUMNS[:len(marks)]))


def identity_audit(platforms: DataFrame) -> DataFrame:
    """Satellites whose spellings the matrix keeps apart, or whose shared name hides different ones.

    The matrix groups platforms by exact name and takes the rest of a row as
    belonging to one satellite.  ``split`` marks names that differ in case,
    hyphens or outer blanks only; ``merged`` an exact name that stands for
    platforms with different acronyms.
    """
    args = ("orbit_type", "orbit_crossing_time", "satellite_longitude_deg", "orbit_inclination_deg")
    name = strip_name_suffix("platform_name")
    rows = platforms.select("platform_id", name.alias("name"), "platform_acronym", orbit_code(*args).alias("orbit_code"),
                            F.trim(F.translate(F.lower(name), "-", " ")).alias("name_key")).filter(F.col("name").isNotNull())
    merged = (rows.groupBy("name_key", "name")
              .agg((F.min("platform_acronym") != F.max("platform_acronym")).alias("differ"))
              .groupBy("name_key").agg(F.coalesce(F.max("differ"), F.lit(False)).alias("merged")))
    counts = rows.groupBy("name_key").agg(
        F.count_distinct("platform_id").alias("platforms"), F.count_distinct("name").alias("matrix_rows"),
        F.count_distinct("platform_acronym").alias("acronyms"), F.count_distinct("orbit_code").alias("orbit_codes"))
    return (counts.filter(F.col("platforms") > 1).join(merged, "name_key")
            .select("name_key", "platforms", "matrix_rows", "acronyms", "orbit_codes",
                    (F.col("matrix_rows") > 1).alias("split"), "merged"))


def satellite_identity_audit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Satellite names that the capability matrix spreads over several rows or merges into one."""
    return identity_audit(matrix_platforms(Catalog(spark, catalog_dir)))


def capability_matrix(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """One row per coordination-group satellite: owners, orbit, dates, usability, sensor marks."""
    return matrix(Catalog(spark, catalog_dir))


def capability_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Dashboard matrix: four slots, no usability, blanks for nulls, and the classes present.

    ``classes`` is a sorted array of the sensor classes a satellite carries,
    spelt as in the plans.  Spellings come from free text, so they are values
    here, not columns.
    """
    return (satellites(Catalog(spark, catalog_dir), slots=4)
            .select("satellite", "platform_acronym", "countries", "agencies", "sensors", "instrument_types", "orbit",
                    "launch_dates", "end_of_life", F.sort_array("classes").alias("classes"))
            .fillna(""))


def presence_matrix(platforms: DataFrame, slots: int = 5,
                    classes: list[str] = config.SENSOR_CLASSES) -> DataFrame:
    s = coverage_slots(F.col("platform_deployment_plans"), slots)
    found = F.flatten(F.transform(F.filter(s, lambda x: x["key"] == F.lit(config.SENSORS_KEY)),
                                  lambda x: F.coalesce(split_list(x["value"]), F.array().cast("array<string>"))))
    return platforms.select("platform_id", *presence_marks(F.coalesce(found, F.array().cast("array<string>")),
                                                            classes, MARK_COLUMNS[:len(classes)]))


def sensor_presence_matrix(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per platform, an X for each listed sensor class its plan text names."""
    return presence_matrix(Catalog(spark, catalog_dir).platforms)


def _normalised(c: Column) -> Column:
    return F.regexp_replace(F.lower(c), " +", " ")


def spelling_audit(platforms: DataFrame, classes: list[str] = config.SENSOR_CLASSES) -> DataFrame:
    spark = platforms.sparkSession
    listed = spark.createDataFrame([(c,) for c in classes], "nearest string")
    found = sensor_classes(platforms).filter(~F.col("sensor").isin(*classes))
    counts = found.groupBy("sensor").agg(F.count_distinct("platform_id").alias("platforms"))
    near = F.broadcast(listed.select("nearest", _normalised(F.col("nearest")).alias("k")))
    return (counts.join(near, _normalised(F.col("sensor")) == F.col("k"), "left")
            .select("sensor", "platforms", "nearest"))


def sensor_class_spelling_audit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Sensor class spellings in plan text that match no listed class, with the nearest one."""
    return spelling_audit(Catalog(spark, catalog_dir).platforms)
