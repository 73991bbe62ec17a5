"""Order-aware text aggregates.

They build on ``collect_list(struct(order, value))`` and sort the collected
array, so the result is independent of how rows arrive at the task.
``concat_in_order`` does so in two stages for lists whose groups may be large.
Distinct lists first reduce every (group, value) pair to its first position,
so only distinct values are ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import as_col


def ordered_values(order, value) -> Column:
    """Array of ``value`` sorted by ``order`` (nulls kept as elements)."""
    pairs = F.array_sort(F.collect_list(F.struct(as_col(order).alias("o"), as_col(value).alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def ordered_concat(order, value, sep: str = ", ", null_text: str | None = "NA") -> Column:
    """Join a group's values in ``order``; duplicates kept, nulls printed."""
    vals = ordered_values(order, value)
    if null_text is None:
        return F.array_join(vals, sep)
    return F.array_join(vals, sep, null_text)


# Width of the order ranges ``concat_in_order`` joins in its first stage.
CHUNK_WIDTH = 1 << 20


def concat_in_order(df: DataFrame, keys: Sequence[str], order, value, out: str, sep: str = ", ",
                    null_text: str = "NA", chunk: Column | None = None,
                    count_as: str | None = None) -> DataFrame:
    """Per group of ``keys``, ``value`` joined in ``order``: duplicates kept, nulls printed.

    Built in two stages, so a group holding a large share of all rows is
    never collected or sorted by one task.  Rows are first joined per group
    and chunk, a range of the order (``floor(order / CHUNK_WIDTH)`` unless
    ``chunk`` is given; it must never fall as the order rises), so a large
    group is spread over many tasks.  Only the chunk texts, each already in
    order, are then collected per group and joined.  ``count_as`` adds the
    group's row count.
    """
    o = as_col(order)
    c = chunk if chunk is not None else F.floor(o / F.lit(CHUNK_WIDTH))
    parts = (df.groupBy(*keys, c.alias("_chunk"))
             .agg(ordered_concat(o, value, sep, null_text).alias("_part"), F.count(F.lit(1)).alias("_n")))
    pieces = F.array_sort(F.collect_list(F.struct("_chunk", "_part")))
    aggs = [F.array_join(F.transform(pieces, lambda p: p["_part"]), sep).alias(out)]
    if count_as:
        aggs.append(F.sum("_n").alias(count_as))
    return parts.groupBy(*keys).agg(*aggs)


def first_seen_values(df: DataFrame, keys: Sequence[str], order, value, out: str = "values") -> DataFrame:
    """Per group of ``keys``, the distinct values of ``value`` as an array in
    order of first appearance by ``order``; a null is kept as one element.

    Each (group, value) pair is first reduced to its smallest ``order``, an
    aggregate Spark combines map-side, so a group with very many rows but
    few distinct values (a flagship platform with a long revision history)
    never collects its rows in one task.
    """
    firsts = df.groupBy(*keys, as_col(value).alias("_v")).agg(F.min(as_col(order)).alias("_o"))
    pairs = F.array_sort(F.collect_list(F.struct("_o", "_v")))
    return firsts.groupBy(*keys).agg(F.transform(pairs, lambda p: p["_v"]).alias(out))


def join_first_seen(values, sep: str = ", ", skip_nulls: bool = False, null_text: str = "NA") -> Column:
    """Join an array from ``first_seen_values``.

    With ``skip_nulls`` the null is left out and an all-null group gives
    ``""``; otherwise it prints as ``null_text`` at its first position.
    """
    v = as_col(values)
    if skip_nulls:
        return F.array_join(F.filter(v, lambda x: x.isNotNull()), sep)
    return F.array_join(v, sep, null_text)
