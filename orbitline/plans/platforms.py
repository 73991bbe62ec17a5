"""Per-platform derivations: names, countries, orbits, plan text, owners.

Every builder here is a projection or a grouping by ``platform_id``; none
needs more than one shuffle, and most need none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import orbit as orb
from ..functions.labels import is_owner_affiliation, owner_label
from ..functions.text import (literal_display, literal_items, section_after_last,
                              section_before_first, strip_name_suffix, trim_left)
from ..operators.aggregate import first_seen_values, join_first_seen
from ..operators.reshape import slot_value, split_list, split_slots
from ..session import scratch_path
from ..sources.catalog import Catalog
from ..sources.sinks import write_report
from .key_dates import lifetimes


# -- names and countries ----------------------------------------------------

def clean_names(platforms: DataFrame) -> DataFrame:
    return platforms.select("platform_id", strip_name_suffix("platform_name").alias("satellite"))


def platform_clean_names(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Satellite name: the platform name without its ``' - Spacecraft'`` suffix."""
    return clean_names(Catalog(spark, catalog_dir).platforms)


def countries(platforms: DataFrame) -> DataFrame:
    items = literal_items("country_names")
    return (platforms.select("platform_id", literal_display("country_names").alias("countries"),
                             F.posexplode(items).alias("pos", "country"))
            .select("platform_id", (F.col("pos") + 1).cast("int").alias("position"),
                    "country", "countries"))


def platform_countries(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each platform's country list literal as display text and one row per country."""
    return countries(Catalog(spark, catalog_dir).platforms)


# -- organisations ----------------------------------------------------------

def owner_labels(orgs: DataFrame) -> DataFrame:
    return orgs.select("platform_poh_id", "platform_id", "poh_affiliation_type",
                       owner_label().alias("owner_name"))


def platform_owner_labels(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Owner label of every platform organisation row."""
    return owner_labels(Catalog(spark, catalog_dir).platform_orgs)


def distinct_agencies(orgs: DataFrame) -> DataFrame:
    owners = orgs.filter(is_owner_affiliation()).select(
        "platform_id", "platform_poh_id", owner_label().alias("owner_name"))
    firsts = first_seen_values(owners, ["platform_id"], "platform_poh_id", "owner_name")
    return firsts.select("platform_id", join_first_seen("values").alias("agencies"),
                         join_first_seen("values", skip_nulls=True).alias("agencies_known"))


def platform_distinct_agencies(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per platform, its distinct owner agencies in first-seen order."""
    return distinct_agencies(Catalog(spark, catalog_dir).platform_orgs)


def org_ranks(orgs: DataFrame, top: int = 3) -> DataFrame:
    """Row count per platform and the short names of its first ``top`` rows.

    The row-number filter is applied as a group limit before the shuffle, so
    only ``top`` rows per platform and task travel, however many it has.
    """
    counts = orgs.groupBy("platform_id").agg(F.count(F.lit(1)).alias("orgs"))
    n = F.row_number().over(Window.partitionBy("platform_id").orderBy("platform_poh_id"))
    firsts = (orgs.select("platform_id", "level_3_short_name", n.alias("n"))
              .filter(F.col("n") <= top).groupBy("platform_id")
              .agg(*[F.max(F.when(F.col("n") == i + 1, F.col("level_3_short_name"))).alias(f"agency_{i + 1}")
                     for i in range(top)]))
    return counts.join(firsts, "platform_id")


def platform_org_ranks(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Organisation rows per platform and the first three agencies, by arrival."""
    return org_ranks(Catalog(spark, catalog_dir).platform_orgs)


def without_owner(platforms: DataFrame, orgs: DataFrame) -> DataFrame:
    per_platform = orgs.groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("org_rows"),
        F.max(is_owner_affiliation().cast("int")).alias("has_owner"))
    return (platforms.select("platform_id", "platform_name", "platform_acronym")
            .join(per_platform, "platform_id", "left")
            .filter(F.coalesce(F.col("has_owner"), F.lit(0)) == 0)
            .select("platform_id", "platform_name", "platform_acronym",
                    F.coalesce("org_rows", F.lit(0)).cast("long").alias("org_rows")))


def platforms_without_owner(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Platforms the wide table drops because no affiliation other than operator exists."""
    cat = Catalog(spark, catalog_dir)
    return without_owner(cat.platforms, cat.platform_orgs)


# -- orbits -----------------------------------------------------------------

def orbit_codes(platforms: DataFrame) -> DataFrame:
    args = ("orbit_type", "orbit_crossing_time", "satellite_longitude_deg", "orbit_inclination_deg")
    return platforms.select(
        "platform_id",
        orb.orbit_code(*args).alias("orbit_code"),
        orb.orbit_code(*args, bucket_sun_synchronous=False).alias("sun_sync_code"),
        orb.orbit_longitude("orbit_type", "satellite_longitude_deg").alias("longitude"))


def platform_orbit_code(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Chart-cell orbit code of every platform."""
    return orbit_codes(Catalog(spark, catalog_dir).platforms)


def orbit_descriptions(platforms: DataFrame) -> DataFrame:
    return platforms.select("platform_id", orb.orbit_description(
        "orbit_type", "orbit_crossing_time", "sun_side_equatorial_crossing_mode",
        "satellite_longitude_deg", "orbit_inclination_deg").alias("orbit_description"))


def platform_orbit_description(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Orbit of every platform in words, for the capability table."""
    return orbit_descriptions(Catalog(spark, catalog_dir).platforms)


def orbit_type_counts(platforms: DataFrame) -> DataFrame:
    return (platforms.groupBy("orbit_type").agg(F.count(F.lit(1)).alias("platforms"))
            .withColumn("classified", F.coalesce(
                F.col("orbit_type").isin(*orb.CLASSIFIED_ORBIT_TYPES), F.lit(False))))


def orbit_type_values(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Distinct orbit type spellings with platform counts."""
    return orbit_type_counts(Catalog(spark, catalog_dir).platforms)


# -- plan text ----------------------------------------------------------------

def coverage_slots(plans, n: int):
    """Slots of the coverage section: key up to the first ``:``, value to the second."""
    section = section_after_last(plans, config.PLAN_SECTION_MARKER)
    return split_slots(section, n, ":", value=trim_left)


def sensor_class_array(plans, slots: int = 4):
    """Distinct sensor classes named in the ``Sensors`` slot, as an array (empty if none)."""
    s = coverage_slots(plans, slots)
    values = F.transform(F.filter(s, lambda x: x["key"] == F.lit(config.SENSORS_KEY)),
                         lambda x: x["value"])
    pieces = F.flatten(F.transform(values, lambda v: F.coalesce(split_list(v), F.array().cast("array<string>"))))
    return F.coalesce(F.array_distinct(pieces), F.array().cast("array<string>"))


def sensor_classes(platforms: DataFrame, slots: int = 4) -> DataFrame:
    """Distinct ``(platform_id, sensor)`` named in the ``Sensors`` slot."""
    return platforms.select("platform_id", F.explode(
        sensor_class_array(F.col("platform_deployment_plans"), slots)).alias("sensor"))


def platform_sensor_classes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Sensor classes each platform's coverage section names."""
    return sensor_classes(Catalog(spark, catalog_dir).platforms)


def plan_slots(platforms: DataFrame, n: int = 5) -> DataFrame:
    section = section_after_last(F.col("platform_deployment_plans"), config.PLAN_SECTION_MARKER)
    s = split_slots(section, n, ":", key=F.trim,
                    value=lambda v: F.nullif(trim_left(v), F.lit("")))
    return (platforms.filter(F.col("platform_deployment_plans").isNotNull())
            .select("platform_id", F.inline(s))
            .select("platform_id", F.col("slot").cast("int").alias("slot"), "key", "value"))


def platform_plan_slots(spark: SparkSession, catalog_dir: str, n: int = 5) -> DataFrame:
    """Coverage-section plan text unpivoted into ordered key/value slots."""
    return plan_slots(Catalog(spark, catalog_dir).platforms, n)


def partner_slots(plans, n: int = 4):
    """Slots of the partner section: text before ``CGMS``, after the last partner marker."""
    section = section_after_last(section_before_first(plans, "CGMS"), config.PARTNER_SECTION_MARKER)
    return split_slots(section, n, ": ", key=F.trim)


def status_attribute_columns(slots):
    return [slot_value(slots, key).alias(name) for name, key in config.STATUS_KEYS]


def status_attributes(platforms: DataFrame) -> DataFrame:
    s = partner_slots(F.col("platform_deployment_plans"))
    return platforms.select("platform_id", *status_attribute_columns(s))


def platform_status_attributes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The four partner-inventory status attributes of every platform."""
    return status_attributes(Catalog(spark, catalog_dir).platforms)


# -- profile ------------------------------------------------------------------

def profile(platforms: DataFrame, dates: DataFrame, orgs: DataFrame) -> DataFrame:
    base = platforms.select(
        "platform_id",
        strip_name_suffix("platform_name").alias("satellite"),
        orb.orbit_code("orbit_type", "orbit_crossing_time", "satellite_longitude_deg",
                       "orbit_inclination_deg").alias("orbit_code"),
        orb.orbit_description("orbit_type", "orbit_crossing_time",
                              "sun_side_equatorial_crossing_mode", "satellite_longitude_deg",
                              "orbit_inclination_deg").alias("orbit_description"),
        F.when(F.size(literal_items("country_names")) > 0,
               literal_display("country_names")).alias("countries"),
        "platform_deployment_plans")
    base = base.withColumn("sensors", F.array_sort(sensor_class_array(F.col("platform_deployment_plans")))) \
        .drop("platform_deployment_plans")
    life = lifetimes(dates).select("platform_id", "launch_date", "eol_date")
    agencies = distinct_agencies(orgs).select("platform_id", "agencies_known")
    return (base.join(life, "platform_id", "left").join(agencies, "platform_id", "left")
            .select("platform_id", "satellite", "orbit_code", "orbit_description", "launch_date",
                    "eol_date", "countries", "agencies_known", "sensors"))


def platform_profile(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one enriched row per platform (name, orbit, first dates, countries,
    owners, sensors) as the profile table; return it read back.

    The table is written to the new folder ``out_dir`` (default: one in the
    checkpoint folder).
    """
    cat = Catalog(spark, catalog_dir)
    out = out_dir or scratch_path(spark, "platform-profile")
    return write_report(profile(cat.platforms, cat.platform_dates, cat.platform_orgs), out)
