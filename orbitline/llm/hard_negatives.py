"""Hard negatives for contrastive training, by a vertical scan of the vectors.

For an anchor, a positive is a near vector of its own label; a hard negative
is one of another label whose score comes close to the positive's, but stays
clearly below it.

Vectors are kept in blocks, one column per dimension.  For each anchor a block
is read dimension by dimension, the anchor's largest components first.  What
the dimensions not read yet can add lies between the sums of their least and
greatest products, so after every few columns the rows that cannot reach the
wanted scores any more leave the candidates.  Those left at the end have their
exact score.

Anchors are a stated share of the rows.  They meet the vectors block by block,
without shuffling either, and each pair of blocks reports only its few best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Positives of an anchor, and negatives of each of them.
POSITIVES, NEGATIVES = 5, 3
#: A negative scores at least and at most this percentage of its positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Whole steps that a vector's unit length is cut into, so that scores are exact.
STEPS = 256
BLOCK_VECTORS, BLOCK_ANCHORS = 8192, 1024
#: Dimensions read between two looks at the candidates.
COLUMNS_AT_ONCE = 8


def usable_vectors(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """``vec_id``, ``label`` and whole-numbered ``components`` of the rows that can take part.

    Rows with a null id, label or vector, or with a null or non-finite
    component, are left out.  Of rows that share an id the one with the
    smallest label, then vector, counts.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
                F.col("label").cast("long").alias("label"),
                F.transform(x, lambda v: F.floor(v.cast("double") * steps).cast("double")).alias("components")).alias("_row"))
            .groupBy("vec_id").agg(F.min("_row").alias("_row")).select("vec_id", "_row.*"))


def in_blocks(vectors: DataFrame, size: int = BLOCK_VECTORS) -> DataFrame:
    """Rows holding up to ``size`` vectors each, their components by dimension; short vectors end in zeros."""
    def blocked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                waiting.append(batch.slice(at, size))
                held += waiting[-1].num_rows
                if held >= size:
                    yield _block(waiting)
                    waiting, held = [], 0
        if held:
            yield _block(waiting)

    return (vectors.select("vec_id", "label", "components")
            .mapInArrow(blocked, "ids binary, labels binary, width int, columns binary"))


def _block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks()
    components = rows.column("components").combine_chunks()
    columns = by_dimension(components)
    return pa.RecordBatch.from_arrays(
        [pa.array([rows.column("vec_id").to_numpy().tobytes()], pa.binary()),
         pa.array([rows.column("label").to_numpy().tobytes()], pa.binary()),
         pa.array([len(columns)], pa.int32()), pa.array([columns.tobytes()], pa.binary())],
        names=["ids", "labels", "width", "columns"])


def by_dimension(vectors: pa.ListArray) -> np.ndarray:
    """Components as a dimensions x vectors array."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    columns = np.zeros((int(lengths.max(initial=0)), len(lengths)))
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    columns[place, row] = vectors.flatten().to_numpy(zero_copy_only=False)
    return columns


class Columns:
    """One block of vectors, read column by column."""

    def __init__(self, ids: bytes, labels: bytes, width: int, columns: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.values = np.frombuffer(columns, np.float64).reshape(width, len(self.ids))
        # Sums of whole numbers are exact in single precision up to 2**24, and read in half the time.
        self.single = self.values.astype(np.float32)
        self.least, self.most = self.values.min(axis=1), self.values.max(axis=1)
        self.peak = max(-self.least.min(initial=0), self.most.max(initial=0))

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, still_wanted) -> tuple[np.ndarray, np.ndarray]:
        """Rows left of ``candidates`` (indices) and their exact scores.

        ``still_wanted(partial, least_rest, most_rest)`` marks the rows that
        can still matter, given the bounds of what their scores lack.
        """
        width = min(len(anchor), len(self.values))
        anchor = anchor[:width]
        small = width * self.peak * np.abs(anchor).max(initial=0) < 1 << 24
        values = self.single if small else self.values
        order = np.argsort(-np.abs(anchor), kind="stable")
        products = np.stack([anchor * self.least[:width], anchor * self.most[:width]])[:, order]
        rest = np.zeros((2, width + 1))
        rest[0, :-1] = np.cumsum(products.min(axis=0)[::-1])[::-1]
        rest[1, :-1] = np.cumsum(products.max(axis=0)[::-1])[::-1]
        anchor = anchor.astype(values.dtype)
        partial = np.zeros(len(candidates), values.dtype)
        for at in range(0, width, COLUMNS_AT_ONCE):
            dims = order[at:at + COLUMNS_AT_ONCE]
            partial += anchor[dims] @ values[dims[:, None], candidates]
            wanted = still_wanted(partial, *rest[:, min(at + COLUMNS_AT_ONCE, width)])
            if not wanted.all():
                candidates, partial = candidates[wanted], partial[wanted]
            if not len(candidates):
                break
        return candidates, partial.astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Indices of the ``count`` highest scores, ties by smaller id."""
    return np.lexsort([ids, -scores])[:count]


def nearest_of_label(block: Columns, anchor: dict, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a block's ``count`` nearest other vectors of the anchor's label."""
    def could_be_among_best(partial, least_rest, most_rest):
        if len(partial) <= count:
            return np.ones(len(partial), bool)
        sure = np.partition(partial, -count)[-count] + least_rest
        return partial + most_rest >= sure

    same = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]))
    rows, scores = block.scan(np.array(anchor["components"]), same, could_be_among_best)
    best = _best(block.ids[rows], scores, count)
    return block.ids[rows[best]], scores[best]


def negatives_in_windows(block: Columns, anchor: dict, count: int, least_percent: int,
                         most_percent: int) -> Iterator[tuple[dict, int, int]]:
    """Each positive with the ids and scores of a block's ``count`` best negatives in its window."""
    windows = [(p, -(-least_percent * p["score"] // 100), most_percent * p["score"] // 100) for p in anchor["positives"]]
    windows = [w for w in windows if w[1] <= w[2]]
    if not windows:
        return
    lowest, highest = min(w[1] for w in windows), max(w[2] for w in windows)
    other = np.flatnonzero(block.labels != anchor["label"])
    rows, scores = block.scan(np.array(anchor["components"]), other, lambda partial, least_rest, most_rest:
                              (partial + most_rest >= lowest) & (partial + least_rest <= highest))
    for positive, low, high in windows:
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        for i in inside[_best(block.ids[rows[inside]], scores[inside], count)]:
            yield positive, int(block.ids[rows[i]]), int(scores[i])


def _anchor_blocks(anchors: DataFrame) -> DataFrame:
    """Anchors in rows of about ``BLOCK_ANCHORS``; their ids are unique, so the rows are even."""
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    return (anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("_block"))
            .agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
            .select("anchors").repartition(blocks))


def _each_block(anchors: DataFrame, blocks: DataFrame, found, schema: str) -> DataFrame:
    """``found(block, anchor)`` yields result rows for every anchor against every block of vectors."""
    names = [part.split()[0] for part in schema.split(", ")]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                anchor_rows = row.pop("anchors")
                block = Columns(**row)
                results = [r for anchor in anchor_rows for r in found(block, anchor)]
                if results:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*results)], names=names)

    # The queries are a stated set: a plain product of blocks reads both sides where they lie.
    return _anchor_blocks(anchors).hint("shuffle_replicate_nl").crossJoin(blocks).mapInArrow(scanned, schema)


def _top(df: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
    """The ``count`` best rows of each key with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT,
                        steps: int = STEPS) -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``.  Scores are inner products of the components in
    whole steps, exact below 2**53.  One row per ``anchor_id``, ``positive_id``
    and ``rank`` with ``negative_id`` and both scores; an anchor without
    positives, or a positive without negatives, has no rows, and neither has an
    empty table.
    """
    checkpoint_dir(vectors.sparkSession)
    usable = usable_vectors(vectors, steps).checkpoint()
    blocks = in_blocks(usable).checkpoint()
    anchors = usable.where(is_anchor)

    near = _top(_each_block(
        anchors, blocks, lambda block, anchor: ((anchor["vec_id"], int(i), int(s)) for i, s in
                                                zip(*nearest_of_label(block, anchor, positives))),
        "anchor_id long, positive_id long, score long"), ["anchor_id"], "score", "positive_id", positives)
    with_positives = anchors.join(
        near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives")),
        "vec_id").checkpoint()

    found = _each_block(
        with_positives, blocks, lambda block, anchor: (
            (anchor["vec_id"], p["positive_id"], i, p["score"], s)
            for p, i, s in negatives_in_windows(block, anchor, negatives, least_percent, most_percent)),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (_top(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
