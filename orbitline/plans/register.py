"""Checking missions against an outside register by name and launch date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import LAUNCH
from ..functions.text import strip_name_suffix
from ..sources.catalog import Catalog
from .inventory import partner_members
from .key_dates import first_dates

WITHIN_DAYS = 30


def name_key(name: Column) -> Column:
    """Letters and digits of any script in lower case; null if there are none."""
    return F.nullif(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", ""), F.lit(""))


def dated_platforms(platforms: DataFrame, dates: DataFrame) -> DataFrame:
    """``platform_id``, clean ``name`` and ``launch`` of platforms."""
    launches = first_dates(dates.filter(F.col("date_type") == LAUNCH), "platform_id", "platform_date_id")
    return (platforms.select("platform_id", strip_name_suffix("platform_name").alias("name"))
            .join(launches.select("platform_id", F.col("date").alias("launch")), "platform_id", "left"))


def partner_missions(cat: Catalog) -> DataFrame:
    return dated_platforms(partner_members(cat)[1], cat.platform_dates)


def check_register(missions: DataFrame, register: DataFrame, within_days: int = WITHIN_DAYS) -> DataFrame:
    """Every mission with the register entry of its name launched closest to it.

    ``register`` has ``entry_id``, ``title`` and ``launch``.  Of equally close
    entries the lowest id is taken; without a date on either side none is.  A
    mission is ``verified`` if the two launches are ``within_days`` of each other.

    Missions and entries of a name are reduced to their distinct launch days, and
    each day looks for the listed days next to it.  So the work grows with the
    rows, not with the pairs of missions and entries that share a name.
    """
    entries = (register.select(name_key(F.col("title")).alias("_key"), F.col("launch").alias("_day"), "entry_id")
               .groupBy("_key", "_day").agg(F.count(F.lit(1)).alias("_entries"), F.min("entry_id").alias("_entry")))
    named = missions.select("*", name_key(F.col("name")).alias("_key"))
    days = (entries.unionByName(named.select("_key", F.col("launch").alias("_day")).distinct(), allowMissingColumns=True)
            .filter(F.col("_key").isNotNull())
            .groupBy("_key", "_day").agg(F.sum("_entries").alias("_entries"), F.min("_entry").alias("_entry")))
    listed = F.when(F.col("_day").isNotNull() & F.col("_entries").isNotNull(), F.struct(F.col("_day").alias("day"), F.col("_entry").alias("entry_id")))
    name = Window.partitionBy("_key")
    nearest = (days.withColumn("candidates", F.sum("_entries").over(name))
               .withColumn("_before", F.last(listed, ignorenulls=True).over(name.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_after", F.last(listed, ignorenulls=True).over(name.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, 0))))

    def at(side: str) -> Column:
        days_later = F.datediff(F.col(side)["day"], "_day")
        return F.when(days_later.isNotNull(), F.struct(F.abs(days_later).alias("apart"), F.col(side)["entry_id"].alias("entry_id"), days_later.alias("days")))

    matched = nearest.select(F.col("_key").alias("_name"), "_day", "candidates", F.least(at("_before"), at("_after")).alias("_near"))
    return named.join(matched, (F.col("_key") == F.col("_name")) & F.col("launch").eqNullSafe(F.col("_day")), "left").select(
        "platform_id", "name", "launch", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.col("_near.entry_id").alias("entry_id"), F.col("_near.days").alias("days"),
        F.coalesce(F.col("_near.apart") <= within_days, F.lit(False)).alias("verified"))
