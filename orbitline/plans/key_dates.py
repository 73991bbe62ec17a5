"""Key dates: first rows in arrival order, revisions, parse quality, coverage.

Arrival order is the key-date id.  Exact repeats of a row share its id, so
counting distinct ids counts each row once however often it was delivered.
All groupings are by ``(entity, date_type)`` with aggregates Spark combines
map-side (``min`` of a struct, distinct counts), so one platform owning a
large share of the rows does not overload a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import END_OF_LIFE, LAUNCH, covered_years, parse_key_date
from ..functions.text import SENTINELS
from ..sources.catalog import Catalog


def first_dates(dates: DataFrame, entity: str, id_col: str,
                distinct_rows: bool = True) -> DataFrame:
    """Per ``(entity, date_type)``: the lowest-id row's date text, parsed, and a row count."""
    first = F.min(F.struct(F.col(id_col).alias("id"), F.col("date").alias("text")))
    rows = F.count_distinct(id_col) if distinct_rows else F.count(F.lit(1))
    return (dates.groupBy(entity, "date_type")
            .agg(first.alias("f"), rows.alias("rows"))
            .select(entity, "date_type", F.col("f.id").alias("first_id"),
                    F.col("f.text").alias("date_text"), parse_key_date("f.text").alias("date"),
                    "rows"))


def lifetimes(dates: DataFrame, entity: str = "platform_id",
              id_col: str = "platform_date_id") -> DataFrame:
    """Per entity: the first ``Date Launched`` and first end-of-life row, parsed.

    Only the two date types are read, so the filter reaches the scan before
    any shuffle.  Entities with neither type get no row.
    """
    typed = dates.filter(F.col("date_type").isin(LAUNCH, END_OF_LIFE))

    def first_of(kind: str):
        return F.min(F.when(F.col("date_type") == kind,
                            F.struct(F.col(id_col).alias("id"), F.col("date").alias("text"))))

    return (typed.groupBy(entity)
            .agg(first_of(LAUNCH).alias("l"), first_of(END_OF_LIFE).alias("e"))
            .select(entity,
                    F.col("l.id").alias("launch_id"), parse_key_date("l.text").alias("launch_date"),
                    F.col("e.id").alias("eol_id"), parse_key_date("e.text").alias("eol_date")))


def latest_lifetimes(dates: DataFrame, entity: str = "platform_id", id_col: str = "platform_date_id") -> DataFrame:
    """Per entity: launch and end of life by the latest row of each type whose date parses."""
    def latest_of(kind: str):
        parsed = parse_key_date("date")
        return F.max(F.when((F.col("date_type") == kind) & parsed.isNotNull(),
                            F.struct(F.col(id_col).alias("id"), parsed.alias("date"))))

    return (dates.filter(F.col("date_type").isin(LAUNCH, END_OF_LIFE)).groupBy(entity)
            .agg(latest_of(LAUNCH).alias("latest_launch"), latest_of(END_OF_LIFE).alias("latest_eol")))


def key_dates_first(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """First key date per platform and date type; later corrections do not replace it."""
    return first_dates(Catalog(spark, catalog_dir).platform_dates, "platform_id", "platform_date_id")


def system_key_dates_first(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """First key date per observing system and date type."""
    return first_dates(Catalog(spark, catalog_dir).system_dates, "system_id", "system_date_id",
                       distinct_rows=False)


def revision_counts(dates: DataFrame) -> DataFrame:
    return (dates.groupBy("platform_id", "date_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("platform_date_id").alias("distinct_ids"),
                 F.count("date_comment").alias("commented")))


def key_date_revision_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Key-date rows per platform and type, exposing long revision histories."""
    return revision_counts(Catalog(spark, catalog_dir).platform_dates)


def end_of_life_revisions(dates: DataFrame) -> DataFrame:
    eol = dates.filter(F.col("date_type") == END_OF_LIFE)
    row = F.struct(F.col("platform_date_id").alias("id"), F.col("date").alias("text"))
    return (eol.groupBy("platform_id")
            .agg(F.count_distinct("platform_date_id").alias("revisions"),
                 F.min(row).alias("f"), F.max(row).alias("l"))
            .filter(F.col("revisions") >= 2)
            .select("platform_id", "revisions",
                    parse_key_date("f.text").alias("first_eol"),
                    parse_key_date("l.text").alias("last_eol"))
            .withColumn("extension_days",
                        F.datediff("last_eol", "first_eol").cast("int")))


def eol_revisions(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Platforms whose end of life was revised, with the change in days."""
    return end_of_life_revisions(Catalog(spark, catalog_dir).platform_dates)


def inverted_lifetimes(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Platforms whose first end of life precedes their first launch."""
    cat = Catalog(spark, catalog_dir)
    life = lifetimes(cat.platform_dates)
    bad = life.filter(F.col("eol_date") < F.col("launch_date"))
    names = cat.platforms.select("platform_id", "platform_acronym")
    return (bad.join(names, "platform_id", "left")
            .select("platform_id", "platform_acronym", "launch_date", "eol_date",
                    F.datediff("launch_date", "eol_date").cast("int").alias("days")))


def year_expansion(life: DataFrame, first_year: int, last_year: int,
                   entity: str = "platform_id") -> DataFrame:
    years = covered_years("launch_date", "eol_date", first_year, last_year)
    return life.select(entity, F.explode(years).alias("year"))


def platform_year_expansion(spark: SparkSession, catalog_dir: str,
                            first_year: int = config.COUNTRY_WINDOW[0],
                            last_year: int = config.COUNTRY_WINDOW[1]) -> DataFrame:
    """One row per platform and year its lifetime covers, by launch anniversaries."""
    life = lifetimes(Catalog(spark, catalog_dir).platform_dates)
    return year_expansion(life, first_year, last_year)


def parse_profile(dates: DataFrame, table_name: str) -> DataFrame:
    d = F.col("date")
    sentinel = F.trim(d).isin(*SENTINELS)
    parsed = parse_key_date(d).isNotNull()
    kind = (F.when(d.isNull(), "null").when(sentinel, "sentinel")
            .when(parsed, "parsed").otherwise("unparsed"))
    tagged = dates.select("date_type", kind.alias("kind"))
    return (tagged.groupBy("date_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("kind") == "null", 1)).alias("null_text"),
                 F.count(F.when(F.col("kind") == "sentinel", 1)).alias("sentinel_text"),
                 F.count(F.when(F.col("kind") == "parsed", 1)).alias("parsed"),
                 F.count(F.when(F.col("kind") == "unparsed", 1)).alias("unparsed"))
            .select(F.lit(table_name).alias("table_name"), "*"))


def key_date_parse_audit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """How key-date text parses, per source table and date type."""
    cat = Catalog(spark, catalog_dir)
    return (parse_profile(cat.platform_dates, "platform_dates")
            .unionByName(parse_profile(cat.system_dates, "system_dates")))


def exclude_pairs(dates: DataFrame, owners: DataFrame, pairs: list[tuple[str, str]],
                  entity: str, acronym: str) -> DataFrame:
    """Drop key-date rows whose owner's acronym and date text match a listed pair.

    The pair list is a parameter of known length, so it is broadcast; only
    the owners carrying a listed acronym are looked up, and the large date
    table meets them in a single anti-join on ``(entity, date)``.
    """
    if not pairs:
        return dates
    spark = dates.sparkSession
    listed = F.broadcast(spark.createDataFrame(pairs, f"{acronym} string, date string"))
    hit = owners.select(entity, acronym).join(listed, acronym).select(entity, "date")
    return dates.join(hit, [entity, "date"], "left_anti").select(*dates.columns)


def exclude_listed_pairs(spark: SparkSession, catalog_dir: str,
                         pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Platform key dates without the hand-listed wrong (acronym, date) pairs."""
    cat = Catalog(spark, catalog_dir)
    pairs = config.PLATFORM_DATE_EXCLUSIONS if pairs is None else pairs
    return exclude_pairs(cat.platform_dates, cat.platforms, pairs, "platform_id", "platform_acronym")
