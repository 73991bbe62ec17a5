"""Near-duplicate documents by MinHash with one hash per shingle.

A document's distinct word shingles are hashed once and dealt into bins, of
which each keeps its least hash.  An empty bin borrows from one drawn by a hash
of its number and the attempt, the same for all documents, until it meets a
full one; so two sets agree in a bin with a probability equal to their
similarity.  Bins are joined into bands, and documents that agree in a whole
band meet in a bucket.

Only a star of pairs is compared in each bucket: every member with one centre.
First the member that shares most buckets is the centre, which for edited
copies tends to be the text they were copied from.  Later rounds take buckets
that still hold several groups and make a member of a small group the centre,
another one in each bucket and round, until a round finds nothing new.
Pairs count by their full shingle sets.  Equal sets are reduced to one first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import checkpoint_dir
from .batches import mixed, sliced, text_bytes
from .shingles import distinct_shingles

SHINGLE_WORDS = 3
SIMILAR_PERCENT = 85
BANDS = 32
#: Chance at most that a pair just similar enough meets in no bucket.
MISSED = 1e-6
#: Ids up to which a filter on documents is sent to every task instead of shuffling the texts.
MAX_BROADCAST_IDS = 1_000_000


def rows_of_band(percent: int, bands: int = BANDS) -> int:
    """As many bins to a band as still let pairs of this similarity meet."""
    rows = 1
    while (1 - (percent / 100) ** (rows + 1)) ** bands <= MISSED and rows < 16:
        rows += 1
    return rows


def least_hashes(hashes: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Documents x bins array of least hashes; every document has at least one hash.

    ``hashes`` holds the ascending distinct hashes of each document, back to back.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    bin_ = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    cell = owner * bins + bin_  # ascending, as bins follow the order of the hashes
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else cell
    least = np.zeros(len(counts) * bins, np.uint64)
    full = np.zeros(len(least), bool)
    least[cell[first]], full[cell[first]] = hashes[first], True
    empty = np.flatnonzero(~full)
    for attempt in count():
        if not len(empty):
            return least.reshape(-1, bins)
        place = empty % bins
        lender = mixed(place.astype(np.uint64) + np.uint64(attempt * bins + 1)) % np.uint64(bins)
        lender = empty - place + lender.astype(np.int64)
        lends = full[lender]
        least[empty[lends]] = least[lender[lends]]
        empty = empty[~lends]


def band_keys(least: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket number for each document and band."""
    parts = mixed(least).reshape(len(least), bands, -1)
    keys = np.zeros(parts.shape[:2], np.uint64)
    for i in range(parts.shape[2]):
        keys = mixed(keys + parts[:, :, i])
    return keys ^ mixed(np.arange(1, bands + 1, dtype=np.uint64))


def _sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray, list]:
    """Shingle hashes of a batch's texts, their numbers, and a 128-bit key of each set (null if empty)."""
    hashes, counts = distinct_shingles(*text_bytes(batch.column("text")), words)
    whole, ends = hashes.tobytes(), np.cumsum(counts) * 8
    keys = [blake2b(whole[b - 8 * n:b], digest_size=16).digest() if n else None for b, n in zip(ends.tolist(), counts.tolist())]
    return hashes, counts, keys


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` and ``buckets`` of every row.

    A set so small that one shingle more or less already makes it too unlike
    has no buckets: only equal sets are linked to it.
    """
    bins = BANDS * rows_of_band(percent)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hashes, counts, keys = _sets(batch, words)
            wide = counts * (100 - percent) >= max(percent, 1)
            buckets = band_keys(least_hashes(hashes[np.repeat(wide, counts)], counts[wide], bins), BANDS)
            ends = np.append(0, np.cumsum(np.where(wide, BANDS, 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.ravel().view(np.int64)))],
                names=["doc_id", "n_shingles", "set_key", "buckets"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(sketched, "doc_id long, n_shingles long, set_key binary, buckets array<long>"))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``set_key`` and the sorted hashes of the shingle set of every row."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            hashes, counts, keys = _sets(batch, words)
            whole, ends = hashes.tobytes(), np.cumsum(counts) * 8
            sets = [whole[b - 8 * n:b] for b, n in zip(ends.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(sets, pa.binary())],
                                             names=["set_key", "shingles"])

    return docs.select("text").mapInArrow(listed, "set_key binary, shingles binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those ``(node, centre)`` pairs whose full sets are similar enough."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for a, b in zip(batch.column("shingles"), batch.column("others")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                alike.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["node", "centre"]).filter(pa.array(alike, pa.bool_()))

    return (pairs.join(sets, "node").join(sets.select(F.col("node").alias("centre"), F.col("shingles").alias("others")), "centre")
            .select("node", "centre", "shingles", "others").mapInArrow(compared, "node long, centre long"))


def linked_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and the ``group`` of linked sets it belongs to, for all nodes that have links.

    ``members`` has a row for each ``bucket`` and ``node`` in it, with the
    node's ``n_shingles``.
    """
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("_met"))
    company = members.join(shared, "bucket").groupBy("node").agg(F.sum("_met").alias("_company"))
    # Within a bucket the least ``_order`` is the centre.
    state = members.join(company, "node").select(
        "bucket", "node", "n_shingles", F.col("node").alias("group"), (-F.col("_company")).alias("_order"))
    links = groups = None
    for turn in count(1):
        state = state.checkpoint()
        centres = (state.groupBy("bucket").agg(F.min(F.struct("_order", "node", "group", "n_shingles")).alias("_c"),
                                               F.min("group").alias("_least"), F.max("group").alias("_most"))
                   .where("_least <> _most"))
        pairs = (state.join(centres, "bucket").where(F.col("group") != F.col("_c.group"))
                 .where(100 * F.least("n_shingles", "_c.n_shingles") >= percent * F.greatest("n_shingles", "_c.n_shingles"))
                 .select("node", F.col("_c.node").alias("centre")).distinct())
        found = similar_pairs(pairs, sets, percent).checkpoint()
        if found.isEmpty() and turn > 1:
            return groups
        links = found if links is None else links.unionByName(found)
        # A centre stands for its star, and belongs to it.
        stars = links.unionByName(links.select(F.col("centre").alias("node"), "centre"))
        groups = connected_components(stars, "node", "centre", label="group")
        sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("_size"))
        state = (state.drop("group", "_order").join(groups.join(sizes, "group"), "node", "left")
                 .select("bucket", "node", "n_shingles", F.coalesce("group", "node").alias("group"),
                         (F.coalesce("_size", F.lit(1)) + F.abs(F.xxhash64("node", "bucket", F.lit(turn)) / 2.0 ** 64))
                         .alias("_order")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents link when at least ``percent`` of their joint distinct shingles
    are in both; ``component_id`` is the smallest ``doc_id`` that links reach,
    and ``kept`` marks the document that has it.  A text of fewer than
    ``words`` words is one shingle.  Null texts and texts without words have
    none and link to nothing.  Rows are judged by their texts alone, so ids
    may repeat or be null; an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    marked = sketches(docs, words, percent).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Equal sets are one node, named by its first row.
    nodes = (marked.where(F.col("set_key").isNotNull()).groupBy("set_key")
             .agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")).checkpoint())
    first = marked.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    keys = first.select(F.col("row").alias("node"), "doc_id", "n_shingles", "set_key", F.explode("buckets").alias("bucket"))
    crowded = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("bucket")
    members = keys.join(crowded, "bucket").checkpoint()

    compared = members.select("node", "doc_id", "set_key").distinct().checkpoint()
    wanted = compared.select(F.col("doc_id").alias("_wanted")).distinct()
    if compared.count() <= MAX_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, F.col("doc_id").cast("long").eqNullSafe(F.col("_wanted")), "left_semi")
    sets = (shingle_sets(texts, words).join(compared.select("node", "set_key"), "set_key")
            .select("node", "shingles").dropDuplicates(["node"]).checkpoint())

    groups = linked_groups(members.select("bucket", "node", "n_shingles"), sets, percent)
    grouped = nodes.join(groups, "node", "left").select("set_key", "first_id", F.coalesce("group", "node").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "group").select("set_key", "component_id")
    return (marked.join(labels, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents that share most of their word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
