"""Catalog-wide joins and integrity audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.dates import COMMENT, FULL_CAPABILITY, parse_key_date
from ..functions.labels import is_owner_affiliation, owner_label
from ..functions.text import literal_display
from ..operators.graph import connected_components
from ..operators.skew import SLICE_ROWS, join_in_slices
from ..session import scratch_path
from ..sources.catalog import CATALOG_TABLES, Catalog
from ..sources.sinks import write_partitioned, write_report


def not_in_keep_null(col: str, values: list[str]):
    """``col NOT IN values`` that keeps nulls (SQL's NOT IN alone would drop them)."""
    c = F.col(col)
    return c.isNull() | ~c.isin(*values)


def satellite_systems(cat: Catalog) -> DataFrame:
    return cat.systems.filter(F.col("system_type").contains(config.SATELLITE_TYPE_MARKER))


def with_children_or_none(ids: DataFrame, children: DataFrame, kept: DataFrame,
                          null_cols: dict[str, str]) -> DataFrame:
    """Kept child rows per parent, plus one all-null row for parents with no child rows.

    Joining a parent to this set with an inner join equals a left join to all
    child rows followed by a filter on the child columns that keeps nulls:
    parents whose children are all filtered out vanish, childless parents
    keep one row.  Written this way the filter runs before the fan-out.
    """
    childless = ids.join(children.select("platform_id").distinct(), "platform_id", "left_anti")
    blanks = childless.select("platform_id", *[F.lit(None).cast(t).alias(c) for c, t in null_cols.items()])
    return kept.unionByName(blanks)


def wide_table(cat: Catalog, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per network, satellite system, platform, owner, key date and instrument.

    Key dates come last and in slices, as one platform may have very many.
    """
    memberships = cat.network_systems.join(cat.networks, "network_id", "left") \
        .select("system_id", "network_acronym")
    systems = (satellite_systems(cat)
               .select("system_id", "system_name", "system_acronym", "system_type")
               .join(memberships, "system_id", "left"))
    links = cat.system_platforms.select("system_id", "platform_id")
    platforms = cat.platforms.select(
        "platform_id", "platform_name", "platform_acronym", "platform_life_cycle_phase",
        "platform_deployment_plans", "orbit_type", "orbit_crossing_time",
        "satellite_longitude_deg", "orbit_inclination_deg",
        literal_display("country_names").alias("country"))
    owners = cat.platform_orgs.filter(is_owner_affiliation()).select(
        "platform_id", "poh_affiliation_type", owner_label().alias("owner_name"))

    linked_ids = links.select("platform_id").distinct()
    dates = cat.platform_dates
    kept_dates = dates.filter(not_in_keep_null("date_type", [FULL_CAPABILITY, COMMENT])) \
        .select("platform_id", "date_type", parse_key_date("date").alias("date"), "platform_date_id")
    date_side = with_children_or_none(linked_ids, dates, kept_dates,
                                      {"date_type": "string", "date": "date", "platform_date_id": "long"})

    bridge = cat.platform_elements.select("platform_id", "sensing_element_id")
    elements = cat.elements.select("sensing_element_id", "sensing_element_name",
                                   "sensing_element_acronym", "sensing_element_type")
    kept_elements = (bridge.join(elements, "sensing_element_id", "left")
                     .filter(not_in_keep_null("sensing_element_type", config.FAILED_ELEMENT_TYPES))
                     .drop("sensing_element_id"))
    element_side = with_children_or_none(
        linked_ids, bridge, kept_elements,
        {"sensing_element_name": "string", "sensing_element_acronym": "string",
         "sensing_element_type": "string"})

    core = (systems.join(links, "system_id")
            .join(platforms, "platform_id", "left")
            .join(owners, "platform_id"))
    return (join_in_slices(core.join(element_side, "platform_id"), date_side, "platform_id", slice_rows)
            .select("network_acronym", "system_name", "system_acronym", "system_type",
                    "platform_id", "platform_name", "platform_acronym",
                    "platform_life_cycle_phase", "platform_deployment_plans", "orbit_type",
                    "orbit_crossing_time", "satellite_longitude_deg", "orbit_inclination_deg",
                    "country", "poh_affiliation_type", "owner_name", "date_type", "date",
                    "sensing_element_name", "sensing_element_acronym", "sensing_element_type"))


def catalog_wide(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide, fanned-out table the reports start from; return it read back.

    The table is written to the new folder ``out_dir`` (default: one in the
    checkpoint folder).  Report jobs
    that start from it read the written files instead of repeating eight
    joins.
    """
    out = out_dir or scratch_path(spark, "catalog-wide")
    return write_report(wide_table(Catalog(spark, catalog_dir)), out)


def membership(cat: Catalog) -> DataFrame:
    ns, n, s = cat.network_systems.alias("ns"), cat.networks.alias("n"), cat.systems.alias("s")
    # Few networks hold all memberships.  A full join on the network would put the largest into one task; a left join
    # can split it or broadcast the networks, and those without a system are added after it.
    same = F.col("ns.network_id") == F.col("n.network_id")
    step = (ns.join(n, same, "left").select("ns.network_id", "n.network_acronym", F.col("ns.system_id").alias("ns_system_id"))
            .unionByName(n.join(ns.select("network_id").distinct().alias("ns"), same, "left_anti")
                         .select("network_id", "network_acronym", F.lit(None).cast("long").alias("ns_system_id"))))
    return step.join(s.select("system_id", "system_name"),
                     step["ns_system_id"] == F.col("system_id"), "full").select(
        "network_id", "network_acronym",
        F.coalesce("ns_system_id", "system_id").alias("system_id"), "system_name")


def network_system_membership(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Networks, memberships and systems full-joined, keeping unmatched ones on both sides."""
    return membership(Catalog(spark, catalog_dir))


def network_counts(cat: Catalog) -> DataFrame:
    members = cat.network_systems.select("network_id", "system_id").distinct()
    sat = satellite_systems(cat).select("system_id", F.lit(1).alias("sat"))
    per_net = (members.join(sat, "system_id", "left").groupBy("network_id")
               .agg(F.count(F.lit(1)).alias("systems"), F.count("sat").alias("satellite_systems")))
    plats = (members.join(cat.system_platforms.select("system_id", "platform_id"), "system_id")
             .groupBy("network_id").agg(F.count_distinct("platform_id").alias("platforms")))
    return (cat.networks.join(per_net, "network_id", "left").join(plats, "network_id", "left")
            .select("network_id", "network_acronym",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("systems", "satellite_systems", "platforms")]))


def network_summary(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per network: member systems, satellite systems and linked platforms."""
    return network_counts(Catalog(spark, catalog_dir))


# (referencing table, column, parent table, parent key)
REFERENCES = [
    ("network_systems", "network_id", "networks", "network_id"),
    ("network_systems", "system_id", "systems", "system_id"),
    ("system_dates", "system_id", "systems", "system_id"),
    ("system_orgs", "system_id", "systems", "system_id"),
    ("system_platforms", "system_id", "systems", "system_id"),
    ("system_platforms", "platform_id", "platforms", "platform_id"),
    ("platform_dates", "platform_id", "platforms", "platform_id"),
    ("platform_orgs", "platform_id", "platforms", "platform_id"),
    ("platform_elements", "platform_id", "platforms", "platform_id"),
    ("platform_elements", "sensing_element_id", "elements", "sensing_element_id"),
    ("element_orgs", "sensing_element_id", "elements", "sensing_element_id"),
]


def orphans(cat: Catalog, table: str) -> DataFrame:
    """Rows of ``table`` whose reference has no parent, tagged with the column."""
    parts = []
    for child, col, parent, key in REFERENCES:
        if child != table:
            continue
        parent_ids = cat.table(parent).select(F.col(key).alias(col))
        parts.append(cat.table(child).join(parent_ids, col, "left_anti")
                     .withColumn("ref_column", F.lit(f"{child}.{col}"))
                     .withColumn("orphan_id", F.col(col)))
    return reduce(DataFrame.unionByName, parts)


def orphan_references(spark: SparkSession, catalog_dir: str,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Orphaned bridge and child rows per referencing column.

    Orphaned rows are written to one quarantine table per referencing table,
    in the new folder ``quarantine_dir`` (default: one in the checkpoint
    folder), and the counts are read back from what was written.
    """
    cat = Catalog(spark, catalog_dir)
    root = quarantine_dir or scratch_path(spark, "quarantine")
    tables = sorted({r[0] for r in REFERENCES})
    found = reduce(DataFrame.unionByName, [
        write_report(orphans(cat, t), f"{root}/{t}").select("ref_column", "orphan_id") for t in tables])
    counts = found.groupBy("ref_column").agg(F.count(F.lit(1)).alias("orphan_rows"),
                                             F.count_distinct("orphan_id").alias("orphan_ids"))
    names = spark.createDataFrame([(f"{c}.{k}",) for c, k, _, _ in REFERENCES], "ref_column string")
    return (names.join(counts, "ref_column", "left")
            .select("ref_column", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in ("orphan_rows", "orphan_ids")]))


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Whole rows occurring more than once, with their first-column value.

    Equal rows share their first column, so only rows whose first column
    repeats are compared whole; for tables keyed by a unique id that check
    scans one column and compares nothing else.
    """
    first = df.columns[0]
    repeated_keys = df.groupBy(first).count().filter(F.col("count") > 1).select(first)
    candidates = df.join(repeated_keys, df[first].eqNullSafe(repeated_keys[first]), "left_semi")
    return (candidates.groupBy(*df.columns).count().filter(F.col("count") > 1)
            .select(F.lit(table_name).alias("table_name"), F.col(first).alias("first_id"),
                    F.col("count").alias("copies")))


def duplicate_row_audit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Exact repeated rows per catalog table, with their number of copies."""
    cat = Catalog(spark, catalog_dir)
    return reduce(DataFrame.unionByName, [repeated_rows(cat.table(t), t) for t in CATALOG_TABLES])


def affiliation_spellings(orgs: DataFrame, table_name: str, entity: str,
                          canonical: list[str] = config.AFFILIATION_TYPES) -> DataFrame:
    """Affiliation spellings of one organisation table that match no canonical type exactly."""
    a = F.col("poh_affiliation_type")
    normalised = F.upper(F.trim(a))
    odd = orgs.filter(a.isNull() | ~a.isin(*canonical))
    return (odd.groupBy(a.alias("affiliation"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(entity).alias("entities"),
                 F.max(F.when(normalised.isin(*canonical), normalised)).alias("canonical"))
            .select(F.lit(table_name).alias("table_name"), "affiliation", "canonical", "rows", "entities"))


def affiliation_spelling_audit(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Affiliation types spelt in a way the reports do not match, per organisation table.

    Owner, operator and supplier lists compare affiliation types exactly, so
    a type in other case, with stray blanks or null drops its rows from them.
    Each such spelling is listed with its rows, the entities it touches and
    the canonical type it becomes once trimmed and upper-cased (null if none).
    """
    cat = Catalog(spark, catalog_dir)
    return reduce(DataFrame.unionByName, [affiliation_spellings(cat.table(t), t, e)
                                          for t, e in config.ORG_TABLES])


def shared(system_platforms: DataFrame) -> DataFrame:
    return (system_platforms.groupBy("platform_id")
            .agg(F.count_distinct("system_id").alias("systems"),
                 F.array_sort(F.collect_set("system_id")).alias("system_ids"),
                 F.count(F.lit(1)).alias("links"))
            .filter(F.col("systems") >= 2))


def shared_platforms(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Platforms linked to two or more observing systems (joint missions)."""
    return shared(Catalog(spark, catalog_dir).system_platforms)


def joint_mission_clusters(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Observing systems grouped into clusters connected through shared platforms."""
    links = Catalog(spark, catalog_dir).system_platforms.select("system_id", "platform_id")
    labels = connected_components(links, "system_id", "platform_id")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("system_id", "cluster_id", "cluster_size")




def sink_partitioned_reports(spark: SparkSession, catalog_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the network membership report with one folder per network; return it read back.

    A null acronym gets its own folder; acronyms with ``/`` or non-ASCII
    text round-trip through Spark's partition-path escaping.  ``out_dir`` is a
    new folder (default: one in the checkpoint folder).
    """
    out = out_dir or scratch_path(spark, "network-reports")
    report = membership(Catalog(spark, catalog_dir)).select("network_acronym", "system_id", "system_name")
    return write_partitioned(report, out, "network_acronym", sort_within=["system_id"])
