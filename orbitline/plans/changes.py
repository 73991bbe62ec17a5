"""What changed between two full snapshots of the catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.sinks import write_report

#: Tables whose changes are logged, with their id.
LOGGED = {"systems": "system_id", "platforms": "platform_id", "elements": "sensing_element_id"}
_ENTRY = "array<struct<change:string,column_name:string,old_value:string,new_value:string>>"


def table_changes(previous: DataFrame, current: DataFrame, id_col: str, table_name: str) -> DataFrame:
    """One row per added or removed id, and per column whose value differs.

    The snapshots are matched by id in one full join.  A row's columns are
    compared in place, null equal to null only, and only those that differ
    become rows, so an unchanged table costs one join and no unpivoted copy.
    """
    columns = [c for c in current.columns if c != id_col]
    old, new = (df.select(id_col, F.struct(*columns).alias(name)) for df, name in ((previous, "_old"), (current, "_new")))
    differing = F.filter(F.array(*[F.struct(
        F.lit("changed").alias("change"), F.lit(c).alias("column_name"), F.col(f"_old.{c}").cast("string").alias("old_value"),
        F.col(f"_new.{c}").cast("string").alias("new_value")) for c in columns]),
        lambda entry: ~entry["old_value"].eqNullSafe(entry["new_value"]))

    def whole(change: str):
        return F.array(F.struct(F.lit(change), F.lit(None), F.lit(None), F.lit(None))).cast(_ENTRY)

    entries = (F.when(F.col("_old").isNull(), whole("added")).when(F.col("_new").isNull(), whole("removed"))
               .otherwise(differing.cast(_ENTRY)))
    return old.join(new, id_col, "full").select(
        F.lit(table_name).alias("table_name"), F.col(id_col).alias("entity_id"), F.inline(entries))


def change_log(spark: SparkSession, previous: dict[str, DataFrame], current: dict[str, DataFrame],
               out_dir: str | None = None) -> DataFrame:
    """Write the changes of all logged tables between two snapshots; return the log read back.

    Snapshots map table names to tables.  ``out_dir`` is a new folder (default:
    one in the checkpoint folder).
    """
    changes = [table_changes(previous[name], current[name], id_col, name) for name, id_col in LOGGED.items()]
    return write_report(reduce(DataFrame.unionByName, changes), out_dir or scratch_path(spark, "change-log"))
