"""Partner mission inventory: systems, platforms and instruments of the partner networks.

Attributes are resolved across three levels.  A platform inherits missing
description, phase, country and organisations from its observing system,
and for missions described at instrument level a listed instrument's
values replace the platform's, nulls included.  Every list column is an
ordered aggregate per entity, joined back by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import COMMENT, END_OF_LIFE, FULL_CAPABILITY, LAUNCH, parse_key_date
from ..functions.labels import (ELEMENT_SUPPLIER, PLATFORM_OWNER, SYSTEM_OWNER, instrument_label,
                                level_label, name_with_acronym, org_long_path, org_short_path)
from ..functions.text import literal_unquoted, na_text
from ..operators.aggregate import CHUNK_WIDTH, concat_in_order
from ..operators.reshape import slot_value, split_slots
from ..operators.skew import tasks_for
from ..sources.catalog import Catalog
from ..session import checkpoint_dir, scratch_path
from ..sources.sinks import write_partitioned
from .catalog import not_in_keep_null
from .key_dates import exclude_pairs
from .platforms import status_attribute_columns, partner_slots


# -- labels and lists -------------------------------------------------------

def labels(elements: DataFrame) -> DataFrame:
    return elements.select("sensing_element_id", instrument_label().alias("label"))


def instrument_labels(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Every instrument labelled ``Name (ACR) - type``."""
    return labels(Catalog(spark, catalog_dir).elements)


def org_paths(element_orgs: DataFrame) -> DataFrame:
    return element_orgs.select("sensing_element_poh_id", "sensing_element_id",
                               org_long_path().alias("long_path"), org_short_path().alias("short_path"))


def element_org_paths(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Agency and office path of every instrument organisation row, long and short."""
    return org_paths(Catalog(spark, catalog_dir).element_orgs)


def owner_lists(system_orgs: DataFrame) -> DataFrame:
    owners = system_orgs.filter(F.col("poh_affiliation_type") == SYSTEM_OWNER)
    return concat_in_order(owners, ["system_id"], "system_poh_id",
                           na_text(level_label("level_3_name", "level_3_short_name")), "organizations",
                           count_as="owners")


def system_owner_lists(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per observing system, all its owner organisations in arrival order."""
    return owner_lists(Catalog(spark, catalog_dir).system_orgs)


def usage(elements: DataFrame, bridge: DataFrame, element_orgs: DataFrame) -> DataFrame:
    hosts = bridge.groupBy("sensing_element_id").agg(F.count_distinct("platform_id").alias("platforms"))
    suppliers = (element_orgs.filter(F.col("poh_affiliation_type") == ELEMENT_SUPPLIER)
                 .groupBy("sensing_element_id").agg(F.count_distinct("poh_master_id").alias("suppliers")))
    ids = (elements.select("sensing_element_id", F.lit(True).alias("in_catalog"))
           .join(bridge.select("sensing_element_id").distinct(), "sensing_element_id", "full"))
    return (ids.join(hosts, "sensing_element_id", "left").join(suppliers, "sensing_element_id", "left")
            .select("sensing_element_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    F.coalesce("platforms", F.lit(0)).cast("long").alias("platforms"),
                    F.coalesce("suppliers", F.lit(0)).cast("long").alias("suppliers")))


def element_usage(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per instrument: whether it is catalogued, its host platforms and suppliers."""
    cat = Catalog(spark, catalog_dir)
    return usage(cat.elements, cat.platform_elements, cat.element_orgs)


def instrument_lists(elements: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per platform, its live instruments' labels joined ``; ``; gone ones print NA."""
    live = (elements.filter(not_in_keep_null("sensing_element_life_cycle_phase", config.GONE_PHASES))
            .select("sensing_element_id", instrument_label().alias("label")))
    entries = bridge.join(live, "sensing_element_id", "left")
    gone = F.col("label").isNull()
    order = F.struct(gone.alias("gone"), F.col("sensing_element_id"), F.col("platform_sensing_element_id"))
    chunk = F.struct(gone.alias("gone"), F.floor(F.col("sensing_element_id") / F.lit(CHUNK_WIDTH)).alias("c"))
    return concat_in_order(entries, ["platform_id"], order, "label", "instruments", sep="; ", chunk=chunk)


def platform_instruments(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Semicolon-joined list of each platform's instruments that have not failed or retired."""
    cat = Catalog(spark, catalog_dir)
    return instrument_lists(cat.elements, cat.platform_elements)


# -- fallbacks and overrides --------------------------------------------------

def inherited_fields(systems: DataFrame, links: DataFrame, platforms: DataFrame) -> DataFrame:
    s = systems.select("system_id", F.col("system_description").alias("sd"),
                       F.col("system_life_cycle_phase").alias("sp"),
                       literal_unquoted("country_names").alias("sc"))
    p = platforms.select("platform_id", F.col("platform_description").alias("pd"),
                         F.col("platform_life_cycle_phase").alias("pp"),
                         literal_unquoted("country_names").alias("pc"))
    pairs = links.select("system_id", "platform_id").distinct()
    return pairs.join(s, "system_id").join(p, "platform_id").select(
        "system_id", "platform_id", F.coalesce("pd", "sd").alias("description"),
        F.coalesce("pp", "sp").alias("phase"),
        F.when(F.col("pc") == "", F.col("sc")).otherwise(F.col("pc")).alias("country"))


def platform_inherited_fields(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """A platform's missing description, phase and country filled from its system."""
    cat = Catalog(spark, catalog_dir)
    return inherited_fields(cat.systems, cat.system_platforms, cat.platforms)


def overrides(platforms: DataFrame, bridge: DataFrame, elements: DataFrame,
              acronyms: list[str]) -> DataFrame:
    listed = elements.filter(F.col("sensing_element_acronym").isin(*acronyms)) if acronyms \
        else elements.limit(0)
    carried = (bridge.select("platform_id", "sensing_element_id").distinct()
               .join(listed, "sensing_element_id")
               .join(platforms.select("platform_id"), "platform_id", "left_semi")
               .select("platform_id", "sensing_element_id",
                       F.col("sensing_element_name").alias("name"),
                       F.col("sensing_element_acronym").alias("acronym"),
                       F.col("sensing_element_type").alias("type"),
                       F.col("sensing_element_description").alias("description"),
                       F.col("sensing_element_life_cycle_phase").alias("phase"), "country_names"))
    own = (platforms.join(carried.select("platform_id"), "platform_id", "left_anti")
           .select("platform_id", F.lit(None).cast("long").alias("sensing_element_id"),
                   F.col("platform_name").alias("name"), F.col("platform_acronym").alias("acronym"),
                   F.col("platform_type").alias("type"), F.col("platform_description").alias("description"),
                   F.col("platform_life_cycle_phase").alias("phase"), "country_names"))
    return carried.unionByName(own)


def instrument_overrides(spark: SparkSession, catalog_dir: str,
                         acronyms: list[str] | None = None) -> DataFrame:
    """Platform descriptive fields replaced by those of a listed instrument it carries."""
    cat = Catalog(spark, catalog_dir)
    return overrides(cat.platforms, cat.platform_elements, cat.elements,
                     config.OVERRIDE_INSTRUMENTS if acronyms is None else acronyms)


# -- inventory records ----------------------------------------------------------

def instrument_records(elements: DataFrame, plans: DataFrame, element_orgs: DataFrame, bridge: DataFrame,
                       acronyms: list[str] | None = None) -> DataFrame:
    """Listed instruments with the partner status in ``plans``, one row per supplier and host platform.

    Without ``acronyms``, every instrument that has such a status is listed.
    """
    own = elements.drop("sensing_element_deployment_plans")
    listed = (own.join(plans, "sensing_element_id") if acronyms is None else
              own.filter(F.col("sensing_element_acronym").isin(*acronyms)).join(plans, "sensing_element_id", "left"))
    # Instrument plan keys are matched as written: unlike the platform plan
    # text, a key padded with blanks names no attribute.
    listed = listed.withColumn("_slots", split_slots(F.col("sensing_element_deployment_plans"), 3, ": "))
    suppliers = (element_orgs.filter(F.col("poh_affiliation_type") == ELEMENT_SUPPLIER)
                 .select("sensing_element_id", org_long_path().alias("organizations")))
    hosts = bridge.select("sensing_element_id", "platform_id")
    return (listed.select(
        "sensing_element_id", "sensing_element_name", "sensing_element_acronym", "sensing_element_type",
        "sensing_element_description", "sensing_element_life_cycle_phase",
        literal_unquoted("country_names").alias("country"),
        *[slot_value("_slots", key).alias(name) for name, key in config.STATUS_KEYS])
        .join(suppliers, "sensing_element_id", "left").join(hosts, "sensing_element_id", "left"))


def inventory_instruments(spark: SparkSession, catalog_dir: str,
                          acronyms: list[str] | None = None) -> DataFrame:
    """Override records of listed instruments with suppliers and host platforms."""
    cat = Catalog(spark, catalog_dir)
    return instrument_records(cat.elements, cat.element_partner_plans, cat.element_orgs, cat.platform_elements, acronyms)


def web_pages(docs: DataFrame, entity: str, id_col: str, kind: str) -> DataFrame:
    """Per entity, the addresses of its web pages in arrival order; blank and missing ones are left out."""
    pages = docs.filter((F.col("document_type") == kind) & (F.trim("document_url") != ""))
    return concat_in_order(pages, [entity], id_col, "document_url", "website")


def first_date_texts(dates: DataFrame, entity: str, id_col: str) -> DataFrame:
    """Launch, end-of-life and full-capability date texts by lowest id per type.

    Comment rows are ignored, an untyped row counts as a launch date and
    ``TBD`` or missing text counts as no date (the first row still wins).
    """
    typed = (dates.filter(not_in_keep_null("date_type", [COMMENT]))
             .select(entity, id_col, F.coalesce("date_type", F.lit(LAUNCH)).alias("t"),
                     F.nullif(F.col("date"), F.lit("TBD")).alias("text")))

    def first(kind: str):
        return F.min(F.when(F.col("t") == kind, F.struct(F.col(id_col).alias("i"), F.col("text").alias("x"))))

    return typed.groupBy(entity).agg(first(LAUNCH)["x"].alias("launch_text"),
                                     first(END_OF_LIFE)["x"].alias("eol_text"),
                                     first(FULL_CAPABILITY)["x"].alias("foc_text"))


def partner_systems(cat: Catalog, exclusions: list[tuple[str, str]]) -> DataFrame:
    nets = cat.networks.filter(F.col("network_acronym").isin(*config.PARTNER_NETWORKS))
    members = cat.network_systems.join(nets, "network_id").select("network_acronym", "system_id").distinct()
    systems = cat.systems.filter(F.col("system_name").isNotNull())
    dates = exclude_pairs(cat.system_dates, cat.systems, exclusions, "system_id", "system_acronym")
    dated = first_date_texts(dates.join(members.select("system_id"), "system_id", "left_semi"),
                             "system_id", "system_date_id")
    owners = owner_lists(cat.system_orgs).select("system_id", "organizations")
    return (members.join(systems, "system_id").join(owners, "system_id", "left")
            .join(dated, "system_id", "left")
            .select("network_acronym", "system_id", "system_name", "system_acronym", "system_type",
                    "system_description", "system_life_cycle_phase",
                    literal_unquoted("country_names").alias("country"), "organizations",
                    "launch_text", "eol_text"))


def inventory_systems(spark: SparkSession, catalog_dir: str,
                      exclusions: list[tuple[str, str]] | None = None) -> DataFrame:
    """Partner-network systems with owners, countries and key dates as text."""
    return partner_systems(Catalog(spark, catalog_dir), exclusions or [])


def listed_platforms(platforms: DataFrame) -> DataFrame:
    """Platforms that the inventory may list: neither gone nor left out by hand."""
    return (platforms.filter(not_in_keep_null("platform_life_cycle_phase", config.GONE_PHASES))
            .filter(not_in_keep_null("platform_acronym", config.INVENTORY_DROPPED_ACRONYMS))
            .filter(~F.col("platform_name").isin(*config.INVENTORY_DROPPED_NAMES)))


def date_conflicts(entities: DataFrame, dates: DataFrame, id_col: str, level: str) -> DataFrame:
    """Date texts of one level whose entity and date type have two or more different dates.

    ``entities`` holds ``entity_id`` and ``acronym``.  Rows are reduced to
    distinct texts first, so an entity with very many revisions compares only
    those.  ``in_use`` marks the text of the first row, if it holds a date.
    Both steps are dealt to more tasks as ``dates`` grows.
    """
    tasks = tasks_for(dates)
    texts = (dates.filter(not_in_keep_null("date_type", [COMMENT]))
             .select("entity_id", F.coalesce("date_type", F.lit(LAUNCH)).alias("date_type"), F.col("date").alias("date_text"), id_col)
             .repartition(tasks, "entity_id", "date_type", "date_text").groupBy("entity_id", "date_type", "date_text")
             .agg(F.count_distinct(id_col).alias("rows"), F.min(id_col).alias("first_id"))
             .repartition(tasks, "entity_id").join(entities.repartition(tasks, "entity_id"), "entity_id")
             .withColumn("date", parse_key_date("date_text")))
    per_type = Window.partitionBy("entity_id", "date_type")
    return (texts.withColumn("_differ", F.min("date").over(per_type) != F.max("date").over(per_type))
            .withColumn("in_use", F.col("first_id") == F.min("first_id").over(per_type))
            .filter(F.col("_differ") & F.col("date").isNotNull())
            .select(F.lit(level).alias("level"), "entity_id", "acronym", "date_type", "date_text", "date", "rows", "in_use"))


def partner_members(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """The systems and the platforms that the inventory lists, each once."""
    nets = cat.networks.filter(F.col("network_acronym").isin(*config.PARTNER_NETWORKS))
    systems = (cat.systems.filter(F.col("system_name").isNotNull())
               .join(cat.network_systems.join(nets, "network_id", "left_semi"), "system_id", "left_semi"))
    return systems, listed_platforms(cat.platforms).join(
        cat.system_platforms.join(systems, "system_id", "left_semi"), "platform_id", "left_semi")


def inventory_date_conflicts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Partner systems and platforms whose key dates contradict each other, with every text that does.

    Its acronyms and date texts are what the hand-kept exclusion lists hold.
    """
    cat = Catalog(spark, catalog_dir)
    systems, platforms = partner_members(cat)
    return date_conflicts(
        systems.select(F.col("system_id").alias("entity_id"), F.col("system_acronym").alias("acronym")),
        cat.system_dates.withColumnRenamed("system_id", "entity_id"), "system_date_id", "system").unionByName(date_conflicts(
            platforms.select(F.col("platform_id").alias("entity_id"), F.col("platform_acronym").alias("acronym")),
            cat.platform_dates.withColumnRenamed("platform_id", "entity_id"), "platform_date_id", "platform"))


def partner_links(cat: Catalog) -> DataFrame:
    """Ids of the partner networks' systems and their platforms, each pair once."""
    systems, _ = partner_members(cat)
    return cat.system_platforms.select("system_id", "platform_id").distinct().join(systems, "system_id", "left_semi")


def partner_platforms(cat: Catalog, system_exclusions: list[tuple[str, str]], platform_exclusions: list[tuple[str, str]],
                      acronyms: list[str] | None, links: DataFrame | None = None) -> DataFrame:
    """Partner platforms with status attributes, instrument overrides and system fallbacks.

    Steps: attach platforms, first key dates (hand-listed wrong dates
    removed, launch falling back to full capability) and owners; drop failed
    and retired platforms and the hand-listed ones; let a listed instrument's
    values replace the platform's (nulls included) except dates; finally
    fill missing country, organisations, phase, description and web page from
    the system.  ``links`` gives the ``partner_links``, which several of these
    steps read, where a run has them already.
    """
    if links is None:
        checkpoint_dir(cat.spark)
        links = partner_links(cat).checkpoint()
    system_pages = web_pages(cat.system_docs, "system_id", "system_document_id", config.SYSTEM_WEB_PAGE)
    systems = partner_systems(cat, system_exclusions).join(system_pages, "system_id", "left").select(
        "network_acronym", "system_id",
        F.concat(F.coalesce("system_name", F.lit("NA")), F.lit(" ("),
                 F.coalesce("system_acronym", F.lit("NA")), F.lit(")")).alias("system"),
        F.col("system_description").alias("s_description"),
        F.col("system_life_cycle_phase").alias("s_phase"), F.col("country").alias("s_country"),
        F.col("organizations").alias("s_organizations"),
        F.col("launch_text").alias("system_launch_date"), F.col("eol_text").alias("system_end_of_life"),
        F.col("website").alias("s_website"))
    dates = exclude_pairs(cat.platform_dates.join(links, "platform_id", "left_semi"),
                          cat.platforms, platform_exclusions, "platform_id", "platform_acronym")
    dated = first_date_texts(dates, "platform_id", "platform_date_id").select(
        "platform_id", F.coalesce("launch_text", "foc_text").alias("launch_date"),
        F.col("eol_text").alias("end_of_life"))
    owners = concat_in_order(cat.platform_orgs.filter(F.col("poh_affiliation_type") == PLATFORM_OWNER),
                             ["platform_id"], "platform_poh_id",
                             na_text(level_label("level_3_name", "level_3_short_name")), "organizations")
    # A column of their own, as Spark would parse the text anew for each attribute.
    plats = cat.platforms.withColumn("_slots", partner_slots(F.col("platform_deployment_plans"))).select(
        "platform_id", "platform_name", "platform_acronym", "platform_type", "platform_description",
        "platform_life_cycle_phase", literal_unquoted("country_names").alias("country"),
        *status_attribute_columns("_slots"))
    pages = web_pages(cat.platform_docs, "platform_id", "platform_document_id", config.PLATFORM_WEB_PAGE)
    rows = (listed_platforms(systems.join(links, "system_id", "left").join(plats, "platform_id", "left"))
            .join(pages, "platform_id", "left").join(dated, "platform_id", "left").join(owners, "platform_id", "left"))

    records = instrument_records(cat.elements, cat.element_partner_plans, cat.element_orgs, cat.platform_elements, acronyms) \
        .filter(F.col("platform_id").isNotNull()).select(
            "platform_id", F.col("sensing_element_name").alias("e_name"),
            F.col("sensing_element_acronym").alias("e_acronym"),
            F.col("sensing_element_type").alias("e_type"),
            F.col("sensing_element_description").alias("e_description"),
            F.col("sensing_element_life_cycle_phase").alias("e_phase"),
            F.col("country").alias("e_country"), F.col("organizations").alias("e_organizations"),
            *[F.col(name).alias(f"e_{name}") for name, _ in config.STATUS_KEYS])
    merged = rows.join(records, "platform_id", "left")
    hit = F.col("e_name").isNotNull()

    def pick(own: str, other: str):
        return F.when(hit, F.col(other)).otherwise(F.col(own))

    name, acronym = pick("platform_name", "e_name"), pick("platform_acronym", "e_acronym")
    country = pick("country", "e_country")
    organizations = pick("organizations", "e_organizations")
    phase = pick("platform_life_cycle_phase", "e_phase")
    description = pick("platform_description", "e_description")
    mission = F.when(acronym.isNull(), name).otherwise(name_with_acronym(name, acronym))
    return merged.select(
        "network_acronym", "system", "system_launch_date", "system_end_of_life",
        *[pick(n, f"e_{n}").alias(n) for n, _ in config.STATUS_KEYS],
        "platform_id", mission.alias("mission"),
        F.when(country == "", F.col("s_country")).otherwise(country).alias("country"),
        F.coalesce(organizations, F.col("s_organizations")).alias("organizations"),
        F.coalesce(phase, F.col("s_phase")).alias("mission_status"),
        "launch_date", "end_of_life",
        F.coalesce(description, F.col("s_description")).alias("uses_and_applications"),
        F.coalesce("website", "s_website").alias("website"))


def inventory_platforms(spark: SparkSession, catalog_dir: str,
                        acronyms: list[str] | None = None) -> DataFrame:
    """Partner-network platforms with status attributes, overrides and system fallbacks."""
    cat = Catalog(spark, catalog_dir)
    return partner_platforms(cat, config.SYSTEM_DATE_EXCLUSIONS, config.PLATFORM_DATE_EXCLUSIONS, acronyms)


MISSION_COLUMNS = [
    "verified_in_sponsor_website", "verified_in_ceos", "verified_in_oscar_wmo",
    "verified_in_cgms3_risk_assessment", "system", "system_launch_date", "system_end_of_life",
    "nesdis_status", "agreement_status", "data_available", "ia_evaluation", "mission", "country",
    "organizations", "mission_status", "launch_date", "end_of_life", "uses_and_applications",
    "website", "instruments",
]


def missions(cat: Catalog) -> DataFrame:
    checkpoint_dir(cat.spark)
    links = partner_links(cat).checkpoint()
    rows = partner_platforms(cat, config.SYSTEM_DATE_EXCLUSIONS, config.PLATFORM_DATE_EXCLUSIONS, None, links)
    lists = instrument_lists(cat.elements, cat.platform_elements.join(links, "platform_id", "left_semi"))
    out = rows.join(lists, "platform_id", "left").filter(F.col("network_acronym").isNotNull())
    blanks = {c: F.lit(None).cast("string") for c in MISSION_COLUMNS[:4]}
    return out.withColumns(blanks).select("network_acronym", *MISSION_COLUMNS)


def mission_inventory(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the twenty-column partner mission inventory, one folder per partner network; read it back.

    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    out = out_dir or scratch_path(spark, "mission-inventory")
    return write_partitioned(missions(Catalog(spark, catalog_dir)), out, "network_acronym",
                             sort_within=["system", "mission"])
