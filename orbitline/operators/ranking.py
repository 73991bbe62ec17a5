"""Gap-free row ranks inside groups, without pulling a group into one task.

A ``Window.partitionBy(group).orderBy(...)`` sends every row of a group to a
single task, which fails when one group (say one sensor class) holds a large
share of the data.  ``rank_rows`` instead range-partitions the rows by
``(group, order)`` so every task holds a bounded slice, sorts and numbers rows
inside each slice, and adds the row count of all earlier slices of the same group.
The per-slice counts form a table of at most ``partitions x groups`` rows.

Range partitioning samples the data, so the partitioned rows are
checkpointed once to pin the slice boundaries that both the local numbering
and the counts must agree on.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, shuffle_width


def rank_rows(df: DataFrame, keys: Sequence[Column], group: Sequence[str] = (),
              rank_col: str = "row_rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n within each ``group``, ordered by ``keys``.

    Every key sorts ascending with nulls last.  The keys should form a total
    order inside a group (end with a unique column); ties are still numbered
    without gaps, in an arbitrary order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or shuffle_width(spark)
    group = list(group)
    key_names = [f"_rk{i}" for i in range(len(keys))]
    keyed = df.select("*", *[k.alias(name) for k, name in zip(keys, key_names)])
    sort_exprs = [F.col(c).asc_nulls_last() for c in group + key_names]
    # The row number Spark gives holds the partition above and the position in it below.
    sliced = (keyed.repartitionByRange(n, *sort_exprs).sortWithinPartitions(*sort_exprs)
              .withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_slice", F.shiftright("_row", 33))
              .checkpoint(eager=True))

    counts = sliced.groupBy("_slice", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # Renamed, since both sides of the join come from the same rows.
    match = [f"_of{i}" for i in range(len(group) + 1)]
    offsets = counts.select(*[F.col(c).alias(m) for c, m in zip(["_slice", *group], match)],
                            (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    if not group:
        # One row per slice, however large the table; sent to every task, so that the ranked rows stay where they are.
        offsets = F.broadcast(offsets)
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(m)) for c, m in zip(["_slice", *group], match)])
    return sliced.join(offsets, same).select(*df.columns, (F.col("_offset") + F.col("_row")).cast("int").alias(rank_col))
