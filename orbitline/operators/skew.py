"""Dealing rows to tasks: by the size of a table, and where one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task joins; a key with more is dealt to several tasks.
SLICE_ROWS = 1_000_000
#: Rows of a stored table for each task that joins or reduces them.
TASK_ROWS = 100_000


def tasks_for(table: DataFrame) -> int:
    """How many tasks to deal the rows of a stored table to, so that none needs more memory as the table grows.

    Shuffles are otherwise sized by their compressed bytes, and rows that
    compress well take many times that in a task.  Counting the rows of Parquet
    files reads no columns.
    """
    return table.count() // TASK_ROWS + 1


def join_in_slices(few: DataFrame, many: DataFrame, key: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Inner join on ``key`` where single keys of ``many`` may have very many rows, but those of ``few`` do not.

    The rows of such a key are dealt to slices by a hash of the whole row, and
    its rows of ``few`` are repeated for each slice.  Keys with more than
    ``slice_rows`` rows are at most the table's rows divided by that number,
    so their list is small enough to broadcast whatever the table's size.
    """
    large = F.broadcast(many.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > slice_rows)
                        .select(key, F.ceil(F.col("_rows") / slice_rows).cast("int").alias("_slices")))
    slices = F.coalesce("_slices", F.lit(1))
    dealt = (many.join(large, key, "left").withColumn("_slice", F.pmod(F.xxhash64(*many.columns), slices).cast("int"))
             .drop("_slices"))
    repeated = (few.join(large, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1)))
                .drop("_slices"))
    return repeated.join(dealt, [key, "_slice"]).drop("_slice")
