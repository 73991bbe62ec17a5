"""Typed access to the twelve catalog extracts, and to three more that the partner inventory adds.

Every column ending in ``_id`` is a BIGINT key; every other column is text
exactly as typed in the source.  Schemas are declared rather than inferred, so
a scan never samples files and column pruning reaches the Parquet reader.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

ORG_LEVELS = range(1, 9)

# Column lists of the catalog extracts, in source order.
TABLE_COLUMNS: dict[str, list[str]] = {
    "networks": ["network_id", "network_acronym"],
    "network_systems": ["network_id", "system_id"],
    "systems": [
        "system_id", "system_name", "system_acronym", "system_type", "system_description",
        "system_intended_use", "system_life_cycle_phase", "system_deployment_plans",
        "osc_baseline_observing_system_category", "country_names",
    ],
    "system_dates": ["system_date_id", "system_id", "date_type", "date"],
    "system_orgs": [
        "system_poh_id", "system_id", "poh_master_id", "poh_affiliation_type",
        "level_3_name", "level_3_short_name",
    ],
    "system_platforms": ["system_platform_id", "system_id", "platform_id"],
    "platforms": [
        "platform_id", "platform_name", "platform_acronym", "platform_type",
        "platform_description", "platform_life_cycle_phase", "platform_deployment_plans",
        "orbit_type", "orbit_crossing_time", "sun_side_equatorial_crossing_mode",
        "satellite_longitude_deg", "orbit_inclination_deg", "country_names",
    ],
    "platform_dates": ["platform_date_id", "platform_id", "date_type", "date", "date_comment"],
    "platform_orgs": (
        ["platform_poh_id", "platform_id", "poh_master_id", "poh_affiliation_type"]
        + [f"level_{i}_name" for i in ORG_LEVELS]
        + [f"level_{i}_short_name" for i in ORG_LEVELS]
    ),
    "elements": [
        "sensing_element_id", "sensing_element_name", "sensing_element_acronym",
        "sensing_element_type", "sensing_element_description",
        "sensing_element_life_cycle_phase", "sensing_element_deployment_plans", "country_names",
    ],
    "platform_elements": ["platform_sensing_element_id", "platform_id", "sensing_element_id"],
    "element_orgs": [
        "sensing_element_poh_id", "sensing_element_id", "poh_master_id", "poh_affiliation_type",
        "level_3_name", "level_3_short_name", "level_4_name", "level_4_short_name",
    ],
}

CATALOG_TABLES = list(TABLE_COLUMNS)

# Extracts that only the partner inventory reads: web pages, and partner
# status kept on the instrument.
PARTNER_TABLE_COLUMNS: dict[str, list[str]] = {
    "system_docs": ["system_document_id", "system_id", "document_type", "document_url"],
    "platform_docs": ["platform_document_id", "platform_id", "document_type", "document_url"],
    "element_partner_plans": ["sensing_element_id", "sensing_element_deployment_plans"],
}
_ALL_COLUMNS = TABLE_COLUMNS | PARTNER_TABLE_COLUMNS


def table_schema(name: str) -> StructType:
    """Declared schema of a catalog table: ``*_id`` BIGINT, the rest STRING."""
    return StructType([
        StructField(c, LongType() if c.endswith("_id") else StringType(), True)
        for c in _ALL_COLUMNS[name]
    ])


def id_columns(name: str) -> list[str]:
    return [c for c in TABLE_COLUMNS[name] if c.endswith("_id")]


class Catalog:
    """Lazy, typed handles on the catalog tables stored under one folder.

    ``catalog.platforms`` (or ``catalog.table("platforms")``) returns the
    table as a DataFrame with its declared schema.  Nothing is read until an
    action runs, so a report only scans the tables and columns it uses.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        if self.fmt == "parquet":
            return f"{self.root}/{name}.parquet"
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        if name not in _ALL_COLUMNS:
            raise KeyError(f"unknown catalog table {name!r}")
        reader = self.spark.read.schema(table_schema(name))
        return reader.format(self.fmt).load(self.path(name))

    def with_arrival(self, name: str) -> DataFrame:
        """The table plus ``_file`` and ``_row`` giving each row's arrival position.

        Position comes from the file's own row index, so it is stable across
        reruns and independent of how Spark splits the scan.
        """
        return self.table(name).select(
            "*",
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name in _ALL_COLUMNS:
            return self.table(name)
        raise AttributeError(name)


def load_catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)
