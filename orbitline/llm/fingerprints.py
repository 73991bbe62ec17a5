"""Document fingerprints from statistically improbable features, compared by Bloom filter overlap.

Every window of ``WINDOW`` bytes gets a rank by how rare its entropy is in the
corpus.  A window that is the rarest of its neighbourhood again and again, as
the neighbourhood slides along, is a feature of the text.  Features go into a
chain of small Bloom filters, a fixed number into each, in the order of the
text.  Two chains are alike as far as their filters share more bits than
chance would have them share.

Counts, entropies and ranks are whole numbers worked out for all texts of a
slice at once, so equal texts always have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import MIX_A, mixed, ragged, sliced, text_bytes

WINDOW, NEIGHBOURS, TIMES_RAREST = 64, 64, 16
FILTER_BITS, FEATURES, HASHES = 2048, 128, 5
#: A window of 64 different bytes has 384 << 20 in scaled entropy, hence 768 levels.
ENTROPY_LEVELS, _LEVEL_SHIFT = 768, 19
_SLICE_BYTES = 1 << 18

_N = np.arange(WINDOW + 2)
#: n * log2(n), scaled to whole numbers, and its growth from n to n + 1.
_WEIGHTED = np.round(_N * np.log2(np.maximum(_N, 1)) * (1 << 20)).astype(np.int64)
_GROWTH = np.diff(_WEIGHTED)
_COEFFICIENT = np.uint64(0x100000001B3)
_POWERS = np.cumprod(np.full(WINDOW, _COEFFICIENT, np.uint64))


def _padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts with a window and a neighbourhood of zero bytes after each, and where each begins."""
    lengths = np.diff(offsets)
    gap = WINDOW + NEIGHBOURS
    starts = np.cumsum(lengths + gap) - (lengths + gap)
    flat = np.zeros(int((lengths + gap).sum()), np.uint8)
    flat[ragged(starts, lengths)] = data
    return flat, starts


def entropy_levels(flat: np.ndarray) -> np.ndarray:
    """The entropy level of the window that begins at each byte, bar the last ones."""
    before = np.zeros(len(flat), np.uint8)  # equal bytes less than a window earlier
    after = np.zeros(len(flat), np.uint8)
    for back in range(1, min(WINDOW, len(flat))):
        same = (flat[back:] == flat[:-back]).view(np.uint8)
        before[back:] += same
        after[:-back] += same
    # A byte leaves before the next one joins, so the latter meets one byte less than a window.
    joins, leaves = _GROWTH[before], _GROWTH[after]
    joins[WINDOW:] -= leaves[:-WINDOW]
    sums = np.cumsum(joins)[WINDOW - 1:]
    return np.clip((_WEIGHTED[WINDOW] - sums) >> _LEVEL_SHIFT, 0, ENTROPY_LEVELS - 1)


def corpus_rarity(docs: DataFrame) -> np.ndarray:
    """Ranks of the entropy levels, 0 for the rarest, from the windows inside each text of ``docs``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENTROPY_LEVELS, np.int64)
        for batch in sliced(batches, max_bytes=_SLICE_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            if len(data) >= WINDOW:
                levels = entropy_levels(data)
                # Windows that reach into the next text depend on how the table is split.
                ends = np.repeat(offsets[1:], np.diff(offsets))[:len(levels)]
                total += np.bincount(levels[np.arange(len(levels)) + WINDOW <= ends], minlength=ENTROPY_LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENTROPY_LEVELS)), pa.array(total)], names=["level", "n"])

    rows = docs.select("text").mapInArrow(counted, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(ENTROPY_LEVELS, np.int64)
    for row in rows:
        counts[row["level"]] = row["n"]
    ranks = np.empty(ENTROPY_LEVELS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(ENTROPY_LEVELS)
    return ranks


def digests(column: pa.Array, rarity: np.ndarray) -> list[np.ndarray]:
    """Each text's chain of filters, one row of bytes per filter; no row for an empty text."""
    data, offsets = text_bytes(column)
    if not len(data):
        return [np.zeros((0, FILTER_BITS // 8), np.uint8)] * len(column)
    flat, starts = _padded(data, offsets)
    lengths = np.diff(offsets)
    levels = entropy_levels(flat)
    lowest = (rarity << 40)[levels] | np.arange(len(levels))  # ties go to the earlier window
    step = 1
    while step < NEIGHBOURS:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    rarest = lowest[ragged(starts, np.minimum(lengths, len(lowest) - starts))] & ((1 << 40) - 1)
    chosen = np.flatnonzero(np.bincount(rarest, minlength=len(flat)) >= TIMES_RAREST)
    text = np.searchsorted(starts, chosen, side="right") - 1
    # A text shorter than a few features still has its first window.
    lone = np.setdiff1d(np.flatnonzero(lengths), text)
    chosen = np.sort(np.concatenate([chosen, starts[lone]]))
    text = np.searchsorted(starts, chosen, side="right") - 1
    hashed = np.zeros(len(chosen), np.uint64)
    for place in range(WINDOW):
        hashed += (flat[chosen + place].astype(np.uint64) + np.uint64(1)) * _POWERS[place]
    number = np.arange(len(chosen)) - np.searchsorted(text, text)
    filters = -(-np.bincount(text, minlength=len(column)) // FEATURES)
    ends = np.cumsum(filters)
    bits = np.zeros((int(ends[-1]), FILTER_BITS), bool)
    row = (ends - filters)[text] + number // FEATURES
    one, two = mixed(hashed), mixed(hashed ^ MIX_A) | np.uint64(1)
    for k in range(HASHES):
        bits[row, ((one + np.uint64(k) * two) >> np.uint64(53)).astype(np.int64)] = True
    return np.split(np.packbits(bits, axis=1), ends[:-1])


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """How alike two chains are, from 0 to 1: the mean over the shorter one's filters of the best overlap.

    An overlap is the number of bits that two filters share beyond chance, as a
    part of the most they could.  Two empty texts are alike; an empty and
    another are not.
    """
    if one.tobytes() == other.tobytes():
        return 1.0
    if not len(one) or not len(other):
        return 0.0
    if (len(one), one.tobytes()) > (len(other), other.tobytes()):
        one, other = other, one
    a, b = one.view(np.uint64), other.view(np.uint64)
    size_a, size_b = np.bitwise_count(a).sum(axis=1, dtype=float), np.bitwise_count(b).sum(axis=1, dtype=float)
    best = []
    for row, size in zip(a, size_a):
        shared = np.bitwise_count(b & row).sum(axis=1, dtype=float)
        chance = size * size_b / FILTER_BITS
        best.append(((shared - chance) / (np.minimum(size, size_b) - chance + 1e-9)).max())
    return float(np.clip(np.mean(best), 0, 1))


def with_next_row(docs: DataFrame, slices: int) -> DataFrame:
    """Spread ``docs`` (doc_id, text) over ranges of ``doc_id``, each with the first row of the next.

    Adds ``_slice`` and ``_guest``.  Ranges follow each other in descending
    order; a guest is the row that comes after its slice's last one, and the
    last slice's guest is the very first row.  Texts move once.
    """
    cuts = docs.select(F.percentile_approx("doc_id", [i / slices for i in range(1, slices)] or [0.5], 10_000)).first()[0]
    cuts = sorted(set(cuts or []), reverse=True)
    number = F.lit(0)
    if cuts:
        number = F.size(F.filter(F.lit(cuts), lambda cut: cut >= F.col("doc_id")))
    heads = docs.select("doc_id", number.alias("_slice")).groupBy("_slice").agg(F.max("doc_id").alias("doc_id")).collect()
    order = sorted((row["_slice"], row["doc_id"]) for row in heads)
    hosts = {doc_id: order[i - 1][0] for i, (_, doc_id) in enumerate(order)}
    guest_of = F.lit(None).cast("int")
    if hosts:
        guest_of = F.get(F.map_values(F.map_filter(F.create_map(*[F.lit(x) for pair in hosts.items() for x in pair]),
                                                   lambda doc_id, _: doc_id == F.col("doc_id"))), F.lit(0))
    return (docs.withColumn("_places", F.array(F.struct(number.alias("_slice"), F.lit(False).alias("_guest")),
                                               F.struct(guest_of.alias("_slice"), F.lit(True).alias("_guest"))))
            .select("doc_id", "text", F.inline("_places")).where("_slice IS NOT NULL"))


def fingerprint_documents(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Fingerprints of every text and of an edited one whose second half comes from the next document.

    The next document follows in descending ``doc_id``, after the last comes
    the first.  The edit replaces the last half of a text's characters by as
    many from the start of the next (or all it has).  Returns ``doc_id``,
    ``n_chars``, ``edited`` (the text), ``fingerprint`` and
    ``edited_fingerprint`` as hexadecimal digits, ``near_edited`` and
    ``near_next``.  Null texts count as empty.
    """
    spark = docs.sparkSession
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next_row(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")), slices)
    shared = spark.sparkContext.broadcast(rarity)
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row whose next one has not come yet: doc_id, text, digest, slice
        for batch in sliced(batches, max_bytes=_SLICE_BYTES):
            own = digests(batch.column("text"), shared.value)
            texts, out = batch.column("text").to_pylist(), []
            for row in zip(batch.column("doc_id").to_pylist(), texts, own,
                           batch.column("_slice").to_pylist(), batch.column("_guest").to_pylist()):
                if last and last[3] == row[3]:
                    half = len(last[1]) // 2
                    out.append((*last[:3], last[1][:len(last[1]) - half] + row[1][:half], row[2]))
                last = None if row[4] else row
            if out:
                doc_id, text, digest, edited, following = zip(*out)
                after = digests(pa.array(edited, pa.string()), shared.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_id, pa.int64()), pa.array(map(len, text), pa.int64()), pa.array(edited, pa.string()),
                     pa.array([d.tobytes().hex() for d in digest], pa.string()),
                     pa.array([d.tobytes().hex() for d in after], pa.string()),
                     pa.array(map(likeness, digest, after), pa.float64()),
                     pa.array(map(likeness, digest, following), pa.float64())], names=names)

    return (rows.repartition(slices // 4, "_slice").sortWithinPartitions("_slice", "_guest", F.desc("doc_id"))
            .mapInArrow(compared, "doc_id long, n_chars long, edited string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint all documents, and measure how far an edit and the next document are from each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = fingerprint_documents(docs, corpus_rarity(docs))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        "fingerprint", "edited_fingerprint", "near_edited", "near_next")
