"""Near-duplicate documents by SimHash and a self-join of the fingerprints' binary trie.

A fingerprint takes each bit by majority over the hashes of a text's word
shingles.  The sorted distinct fingerprints are the leaves of a binary trie.
The self-join walks pairs of its nodes from the root down, adds one whenever
the two take different branches, and drops a pair as soon as its differing
bits exceed the budget; node pairs that stay within it down to the leaves are
links.

To spread the walk, the fingerprints are cut into one segment more than bits
may differ, so that two near ones agree in a whole segment.  There is a trie
for each segment, with that segment's bits at the top, and only subtrees below
equal segments are walked.  Tasks hold ranges of a trie's leaves; a subtree
that reaches over several of them is walked once more between their parts.  A
task reports only a spanning forest of the links it found, so a large group of
near copies yields as many rows as it has fingerprints, not as it has pairs.
Equal fingerprints are reduced to one before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import checkpoint_dir
from .batches import sliced

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Turns the order of signed numbers, by which Spark sorts, into that of unsigned ones.
SIGN = np.uint64(1 << 63)
#: Leaves in one block at most; node pairs walked at once; leaf pairs below which a node pair is compared directly.
BLOCK_LEAVES, WALKED, DIRECT = 1 << 17, 1 << 17, 16


def fingerprint_text(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text over its lower-cased word shingles; 0 without words."""
    parts = text.lower().split()  # for bytes: only A-Z change, and only ASCII white space splits
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts, width = np.append(0, ends[:-1]).tolist(), min(words, len(parts)) - 1
    spans = zip(starts, (ends[width:] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, len(parts) - width)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and 64-bit ``bits`` of every row; null and empty texts get 0."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            bits = np.array([fingerprint_text(t or b"", words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "bits"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(hashed, "doc_id long, bits long"))


class Trie:
    """Where the nodes of sorted leaves branch, worked out level by level as a walk gets there."""

    def __init__(self, leaves: np.ndarray):
        self.leaves = leaves
        self.next_one: dict[int, np.ndarray] = {}

    def branch(self, start: np.ndarray, end: np.ndarray, level: int) -> np.ndarray:
        """Where in each node the leaves with a one at ``level`` begin."""
        if level not in self.next_one:
            ones = (self.leaves >> np.uint64(level)) & np.uint64(1) == 1
            at = np.where(ones, np.arange(len(ones)), len(ones))
            self.next_one[level] = np.minimum.accumulate(at[::-1])[::-1]
        return np.minimum(self.next_one[level][start], end)


def walk_pairs(left: np.ndarray, right: np.ndarray, max_bits: int, stem_bits: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of leaves within ``max_bits``, from two sorted arrays of distinct 64-bit leaves.

    A node is a range of leaves that agree in all higher bits.  The walk begins
    at the pairs of nodes whose first ``stem_bits`` bits are equal.  Waiting
    node pairs are taken last in, first out, a bounded number at a time.
    """
    left_trie, right_trie = Trie(left), Trie(right)
    (stems, a, a_end), (others, b, b_end) = stem_ranges(left, stem_bits), stem_ranges(right, stem_bits)
    _, i, j = np.intersect1d(stems, others, assume_unique=True, return_indices=True)
    waiting = [(63 - stem_bits, np.stack([a[i], a_end[i], b[j], b_end[j], np.zeros_like(i)], axis=1))]
    while waiting:
        level, nodes = waiting.pop()
        if len(nodes) > WALKED:
            waiting.append((level, nodes[WALKED:]))
            nodes = nodes[:WALKED]
        small = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= (DIRECT if level >= 0 else np.inf)
        if small.any():
            a, a_end, b, b_end, _ = nodes[small].T
            wide = b_end - b
            size = (a_end - a) * wide
            which = np.repeat(np.arange(len(size)), size)
            place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            i, j = a[which] + place // wide[which], b[which] + place % wide[which]
            near = np.bitwise_count(left[i] ^ right[j]) <= max_bits
            yield i[near], j[near]
            nodes = nodes[~small]
        if not len(nodes):
            continue
        a, a_end, b, b_end, differ = nodes.T
        a_mid, b_mid = left_trie.branch(a, a_end, level), right_trie.branch(b, b_end, level)
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ], axis=1), np.stack([a_mid, a_end, b_mid, b_end, differ], axis=1),
            np.stack([a, a_mid, b_mid, b_end, differ + 1], axis=1),
            np.stack([a_mid, a_end, b, b_mid, differ + 1], axis=1)])
        below = below[(below[:, 1] > below[:, 0]) & (below[:, 3] > below[:, 2]) & (below[:, 4] <= max_bits)]
        if len(below):
            waiting.append((level - 1, below))


def stem_ranges(leaves: np.ndarray, stem_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct first ``stem_bits`` bits of sorted leaves, and where the leaves of each begin and end."""
    stems = leaves >> np.uint64(64 - stem_bits) if stem_bits else np.zeros(len(leaves), np.uint64)
    stems, starts = np.unique(stems, return_index=True)
    return stems, starts, np.append(starts[1:], len(leaves)).astype(np.int64)[:len(starts)]


class Forest:
    """Groups of indices joined so far, each known by its smallest member."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while len(i):
            i, j = self.root[i], self.root[j]
            apart = i != j
            i, j = np.minimum(i[apart], j[apart]), np.maximum(i[apart], j[apart])
            np.minimum.at(self.root, j, i)
            while (self.root != (up := self.root[self.root])).any():
                self.root = up


def joined_pairs(left: np.ndarray, right: np.ndarray, max_bits: int, stem_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the near pairs between two sorted arrays of leaves: leaves, and the root of each."""
    both = left if left is right else np.unique(np.concatenate([left, right]))
    forest = Forest(len(both))
    at_left, at_right = np.searchsorted(both, left), np.searchsorted(both, right)
    for i, j in walk_pairs(left, right, max_bits, stem_bits):
        forest.join(at_left[i], at_right[j])
    joined = np.flatnonzero(forest.root != np.arange(len(both)))
    return both[joined], both[forest.root[joined]]


def leaf_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted rows (turn, turned) of a task as blocks of leaves of one trie each."""
    def cut(waiting: list[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        turns = np.concatenate([batch.column("turn").to_numpy() for batch in waiting])
        leaves = np.concatenate([batch.column("turned").to_numpy() for batch in waiting]).view(np.uint64) ^ SIGN
        for part in np.split(np.arange(len(turns)), np.flatnonzero(np.diff(turns)) + 1):
            yield int(turns[part[0]]), leaves[part]

    waiting, size = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch.num_rows
        if size >= BLOCK_LEAVES:
            yield from cut(waiting)
            waiting, size = [], 0
    if waiting:
        yield from cut(waiting)


def turned_back(leaves: np.ndarray, turn: int) -> pa.Array:
    """The fingerprints that leaves of the trie of ``turn`` stand for."""
    leaves = leaves ^ SIGN
    if turn:
        leaves = (leaves >> np.uint64(turn)) | (leaves << np.uint64(64 - turn))
    return pa.array(leaves.view(np.int64))


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(bits, other)`` that connect all distinct ``bits`` within ``max_bits`` of each other."""
    stem_bits = 64 // (max_bits + 1)

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links within each block, and the leaves of its first and last stem, which may go on in other blocks."""
        names = ["bits", "other", "turn", "stem", "first", "leaves"]
        for turn, leaves in leaf_blocks(batches):
            bits, roots = joined_pairs(leaves, leaves, max_bits, stem_bits)
            if len(bits):
                yield pa.RecordBatch.from_arrays(
                    [turned_back(bits, turn), turned_back(roots, turn), *(pa.nulls(len(bits), kind) for kind in
                                                                         (pa.int32(), pa.int64(), pa.int64(), pa.binary()))], names=names)
            stems, starts, ends = stem_ranges(leaves, stem_bits)
            edges = sorted({0, len(stems) - 1})
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(edges), pa.int64()), pa.nulls(len(edges), pa.int64()), pa.array([turn] * len(edges), pa.int32()),
                 pa.array(stems[edges].view(np.int64)), pa.array((leaves[starts[edges]] ^ SIGN).view(np.int64)),
                 pa.array([leaves[starts[e]:ends[e]].tobytes() for e in edges], pa.binary())], names=names)

    def walked_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for turn, a, b in zip(*(batch.column(name).to_pylist() for name in ("turn", "leaves", "others"))):
                bits, roots = joined_pairs(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), max_bits, stem_bits)
                if len(bits):
                    yield pa.RecordBatch.from_arrays([turned_back(bits, turn), turned_back(roots, turn)], names=["bits", "other"])

    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = [F.struct(F.lit(turn).alias("turn"), (F.shiftleft("bits", turn).bitwiseOR(F.shiftrightunsigned("bits", 64 - turn))
                                                  if turn else F.col("bits")).alias("turned"))
             for turn in range(0, stem_bits * (max_bits + 1), stem_bits)]
    found = (distinct.select(F.inline(F.array(*turns))).repartitionByRange(partitions, "turn", "turned")
             .sortWithinPartitions("turn", "turned")
             .mapInArrow(walked, "bits long, other long, turn int, stem long, first long, leaves binary").checkpoint())
    parts = found.where("leaves IS NOT NULL").select("turn", "stem", "first", "leaves")
    between = (parts.join(parts.withColumnsRenamed({"first": "_first", "leaves": "others"}), ["turn", "stem"])
               .where("first < _first").select("turn", "leaves", "others").repartition(partitions)
               .mapInArrow(walked_between, "bits long, other long"))
    return found.where("leaves IS NULL").select("bits", "other").unionByName(between)


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links reach.  Texts
    without words, null ones included, share fingerprint zero and link to each
    other.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, words).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = linked_fingerprints(distinct, max_bits).checkpoint()
    # A forest's root stands for the group it was found with, and belongs to it.
    groups = links.unionByName(links.select(F.col("other").alias("bits"), "other"))
    roots = connected_components(groups, "bits", "other", label="root")
    members = (distinct.join(roots, "bits", "left")
               .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = members.join(smallest, "root").select("bits", "component_id")
    return (marked.join(labels, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose fingerprints link them, directly or through others."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
