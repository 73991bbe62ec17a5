"""Land a full catalog snapshot as typed tables, validated, each in a folder of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .catalog import CATALOG_TABLES, Catalog, id_columns
from ..session import scratch_path
from .sinks import write_report


#: The counts of a snapshot, written after everything else.
STATS = "load_stats"


def _null_id(table: str):
    ids = id_columns(table)
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ids])


def load_snapshot(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Write all twelve tables (with arrival position) to the new folder ``target_dir``.

    Rows with a null id go to a quarantine table per catalog table.  Counts
    per table (rows read, distinct whole rows, rows with a null id) are
    computed from the source in one aggregation each.  They are written last:
    a snapshot is whole once it has them, and readers use no other.  A run
    that stopped is repeated into another folder, with the same result.
    """
    cat = Catalog(spark, source_dir)
    frames, stats = {}, []
    for t in CATALOG_TABLES:
        arrived = cat.with_arrival(t)
        bad = _null_id(t)
        frames[t] = arrived.filter(~bad)
        frames[f"quarantine_{t}"] = arrived.filter(bad)
        raw = cat.table(t)
        whole_row = F.struct(*[F.col(c) for c in raw.columns])
        stats.append(raw.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_distinct(whole_row).alias("distinct_rows"),
            F.sum(bad.cast("long")).alias("null_id_rows")).select(
            F.lit(t).alias("table_name"), "rows_read", "distinct_rows",
            F.coalesce("null_id_rows", F.lit(0)).cast("long").alias("null_id_rows")))
    for name, frame in frames.items():
        write_report(frame, f"{target_dir}/{name}")
    return write_report(reduce(DataFrame.unionByName, stats).coalesce(1), f"{target_dir}/{STATS}")


def catalog_snapshot_load(spark: SparkSession, catalog_dir: str, target_dir: str | None = None) -> DataFrame:
    """Snapshot the catalog into ``target_dir`` (default: a new folder in the checkpoint folder)."""
    return load_snapshot(spark, catalog_dir, target_dir or scratch_path(spark, "snapshot"))


def read_snapshot_table(spark: SparkSession, target_dir: str, table: str) -> DataFrame:
    """A table of a whole snapshot; one that was never finished is an error."""
    spark.read.parquet(f"{target_dir}/{STATS}")
    return spark.read.parquet(f"{target_dir}/{table}")
