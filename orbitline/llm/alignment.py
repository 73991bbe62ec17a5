"""Aligning the tokens of two tokenizers over the same bytes.

Where a token of each ends at the same byte, a group closes: the tokens between
two such places spell the same bytes in both vocabularies, and every token of
one is linked to every token of the other.  The links that recur over a corpus
show which ids stand for each other.

A run of bytes is described by a fragment: the tokens up to the first common
end, the groups closed after it, and the tokens after the last.  Two fragments
side by side make one, whose middle group joins the open end of the first to
the open start of the second.  Joining is associative, so a very long document
is cut anywhere, its parts are aligned by different tasks, and neighbours are
joined in rounds, like the branches of a tree.

Pre-tokens are aligned once per worker process.  Counting the documents behind
a pair of ids takes a first pass over the corpus, rating each document a second.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .batches import ragged, sliced, text_bytes
from .packing import SPLIT_PATTERN
from .pretokens import KnownPretokens, cuts_after_words, cuts_before_words

#: Documents above this many bytes are aligned in parts of this size.
PART_BYTES = 1 << 16
#: Pre-tokens encoded by one call.
TOGETHER = 256
#: Neighbouring fragments joined by one task in each round.
JOINED = 16
#: Pairs of ids up to which their counts are sent to every task instead of joined to every document's links.
MAX_BROADCAST_PAIRS = 4_000_000

FRAGMENT = ("row long, doc_id long, part long, valid boolean, closed boolean, head_a array<int>, head_b array<int>, "
            "groups string, tail_a array<int>, tail_b array<int>")


def common_cuts(data: np.ndarray) -> np.ndarray:
    """True at single blanks between words, where both kinds of tokenizer start a new token."""
    return cuts_before_words(data) & cuts_after_words(data)


class TokenPair:
    """A byte-level BPE ``tokenizer.json`` and a sentencepiece model, with the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        with open(byte_file, encoding="utf-8") as file:
            described = json.load(file)
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"] for token in described["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in described["model"]["vocab"].items() if piece not in special}
        # Without special tokens, so that their strings in a text are plain text.
        self.byte_level = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.blank = self.pieces.piece_to_id("▁")
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.sizes = [np.array(list(map(len, of)), np.int64) for of in (self.bytes_a, self.bytes_b)]

    def encode(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both tokenizers' ids for parts that begin with a blank, back to back, and which parts they spell.

        Parts that either tokenizer changes have no ids.
        """
        encoded = [part for at in range(0, len(parts), TOGETHER) for part in self._encode(parts[at:at + TOGETHER])]
        a, b, spelt = zip(*encoded) if encoded else ((), (), ())
        return *(np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a, b)), np.array(list(chain(*spelt)), bool)

    def _encode(self, parts: list[bytes]) -> Iterator[tuple[list[int], list[int], list[bool]]]:
        """The same for a few parts, encoded as one text if they can stand side by side."""
        whole = b"".join(parts)
        a = self.byte_level.encode_ordinary(whole.decode())
        b = self.pieces.encode(whole[1:].decode()) or [self.blank]  # puts the blank back itself
        apart = len(parts) == 1 or not any(part.endswith(b" ") for part in parts)
        if apart and whole == b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)):
            yield a, b, [True] * len(parts)
        elif len(parts) == 1:
            yield [], [], [False]
        else:
            half = len(parts) // 2
            yield from self._encode(parts[:half])
            yield from self._encode(parts[half:])

    def ends(self, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The byte offsets at which tokens end."""
        return np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])


class Groups(NamedTuple):
    """Token groups back to back: the ids of both sides, how many each group has, and the part that holds it."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    part: np.ndarray

    def written(self, parts: int) -> pa.Array:
        """The groups of each part as ``a1,a2|b1;a3|b2,b3``."""
        # Tokens in written order, each with the mark that follows it.
        group = np.concatenate([np.repeat(np.arange(len(self.part)), n) for n in (self.sizes_a, self.sizes_b)])
        order = np.argsort(group * 2 + np.repeat([0, 1], [len(self.ids_a), len(self.ids_b)]), kind="stable")
        mark = np.full(len(order), 0)
        ends = np.cumsum(np.stack([self.sizes_a, self.sizes_b], axis=1).ravel()) - 1
        mark[ends[0::2]], mark[ends[1::2]] = 1, 2
        tokens = np.bincount(self.part, self.sizes_a + self.sizes_b, parts).astype(np.int64)
        mark[np.cumsum(tokens)[tokens > 0] - 1] = 3
        strings = pc.binary_join_element_wise(
            pa.array(np.concatenate([self.ids_a, self.ids_b])[order]).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(mark)), "")
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(tokens)).astype(np.int32)), strings), "")

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of tokens that share a group, as one number ``a * 2**32 + b``, and the part of each."""
        of_a = np.repeat(np.arange(len(self.part)), self.sizes_a)
        times = self.sizes_b[of_a]
        right = ragged((np.cumsum(self.sizes_b) - self.sizes_b)[of_a], times)
        return np.repeat(self.ids_a, times) << 32 | self.ids_b[right], np.repeat(self.part[of_a], times)


def group_tokens(ids_a: np.ndarray, ends_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray,
                 part_ends: np.ndarray) -> tuple[Groups, int, int]:
    """Groups between common ends, and how many tokens of each side they take; later ones have no common end."""
    both = np.intersect1d(ends_a, ends_b, assume_unique=True)
    at_a, at_b = np.searchsorted(ends_a, both, side="right"), np.searchsorted(ends_b, both, side="right")
    p, q = (int(at[-1]) if len(at) else 0 for at in (at_a, at_b))
    return Groups(ids_a[:p], ids_b[:q], np.diff(at_a, prepend=0), np.diff(at_b, prepend=0), np.searchsorted(part_ends, both)), p, q


class Growing:
    """An array that rows are added to without copying it each time."""

    def __init__(self, *shape: int, dtype: type):
        self.held, self.room = 0, np.empty((1024, *shape), dtype)

    def add(self, rows: np.ndarray) -> None:
        need = self.held + len(rows)
        if need > len(self.room):
            room = np.empty((max(need, 2 * len(self.room)), *self.room.shape[1:]), self.room.dtype)
            room[:self.held] = self.room[:self.held]
            self.room = room
        self.room[self.held:need] = rows
        self.held = need


class Aligned(KnownPretokens):
    """What is known of every distinct part of aligned texts: its groups and the pairs of ids that they link.

    ``read`` gives the groups of parts, and which of them their tokens spell.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray], read: Callable[[list[bytes]], tuple[Groups, np.ndarray]]):
        self.read = read
        self.pairs: dict[int, int] = {}  # numbers of the pairs of ids met so far
        super().__init__(cuts, read)

    def forget(self) -> None:
        super().forget()
        self.texts: list[str] = []
        self.links = Growing(dtype=np.uint32)  # pair numbers, each part's back to back
        self.sizes = Growing(6, dtype=np.int64)  # A tokens, B tokens, groups, links, where they start, 1 if not spelt

    def _learn(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
        whole = data.tobytes()
        groups, spelt = self.read([whole[a:b] for a, b in zip(begins.tolist(), ends.tolist())])
        links, part = groups.links()
        distinct, inverse = np.unique(links, return_inverse=True)
        number = np.array([self.pairs.setdefault(pair, len(self.pairs)) for pair in distinct.tolist()], np.uint32)
        totals = [np.bincount(groups.part, weight, len(begins)) for weight in (groups.sizes_a, groups.sizes_b, None)]
        lengths = np.bincount(part, minlength=len(begins))
        self.sizes.add(np.stack([*totals, lengths, self.links.held + np.cumsum(lengths) - lengths, ~spelt], axis=1))
        self.links.add(number[inverse])
        self.texts += groups.written(len(begins)).to_pylist()
        self.lengths = self.sizes.room[:self.sizes.held, 3]

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, Callable]:
        """Tokens, groups and links of each text, all links as (text, pair number), and a way to write the groups.

        A text that its tokens do not spell has none of them.
        """
        numbers, counts = self.look_up(data, offsets)
        owner = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes.room[numbers]
        if sizes[:, 5].any():
            changed = np.bincount(owner, sizes[:, 5], len(counts)) > 0
            kept = ~changed[owner]
            numbers, owner, sizes = numbers[kept], owner[kept], sizes[kept]
            counts = np.where(changed, 0, counts)
        totals = np.stack([np.bincount(owner, sizes[:, i], len(counts)) for i in range(4)]).astype(np.int64)

        def written() -> pa.Array:
            parts, ends = list(map(self.texts.__getitem__, numbers.tolist())), np.cumsum(counts).tolist()
            return pa.array([";".join(parts[end - n:end]) for end, n in zip(ends, counts.tolist())], pa.string())

        return totals, np.repeat(owner, sizes[:, 3]), self.links.room[ragged(sizes[:, 4], sizes[:, 3])], written


@lru_cache(maxsize=2)
def token_pair(byte_file: str, piece_file: str) -> TokenPair:
    return TokenPair(byte_file, piece_file)


@lru_cache(maxsize=2)
def aligned_texts(byte_file: str, piece_file: str) -> Aligned:
    """Pre-tokens met by this process."""
    pair = token_pair(byte_file, piece_file)

    def read(parts: list[bytes]) -> tuple[Groups, np.ndarray]:
        ids_a, ids_b, spelt = pair.encode(parts)
        ends_a, ends_b = pair.ends(ids_a, ids_b)
        part_ends = np.cumsum(np.where(spelt, np.fromiter(map(len, parts), np.int64, len(parts)), 0))
        return group_tokens(ids_a, ends_a, ids_b, ends_b, part_ends)[0], spelt

    return Aligned(common_cuts, read)


@lru_cache(maxsize=1)
def aligned_groups() -> Aligned:
    """Written groups met by this process."""
    def read(parts: list[bytes]) -> tuple[Groups, np.ndarray]:
        sides = [[side.split(",") for side in part.decode().strip(";").split("|")] for part in parts]
        ids = (np.array([int(i) for group in sides for i in group[side]], np.int64) for side in (0, 1))
        sizes = (np.array([len(group[side]) for group in sides], np.int64) for side in (0, 1))
        return Groups(*ids, *sizes, np.arange(len(parts))), np.ones(len(parts), bool)

    return Aligned(lambda data: data == ord(";"), read)


def cut_into_parts(docs: DataFrame, part_bytes: int) -> DataFrame:
    """Overlapping pieces of long texts, each with the byte range ``low`` to ``high`` that it answers for.

    A piece reaches to the nearest places around its range where both
    tokenizers start anew.  A stretch without such a place is not cut twice.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            for row, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                whole = b" " + text.encode()
                starts = np.append(np.flatnonzero(common_cuts(np.frombuffer(whole, np.uint8))), len(whole))
                starts = np.union1d([0], starts)
                edges = [0]
                for edge in range(part_bytes, len(whole), part_bytes):
                    if np.searchsorted(starts, edge, side="right") > np.searchsorted(starts, edges[-1], side="right"):
                        edges.append(edge)
                for part, (low, high) in enumerate(pairwise([*edges, len(whole)])):
                    begin = int(starts[np.searchsorted(starts, low, side="right") - 1])
                    end = int(starts[np.searchsorted(starts, high)])
                    yield pa.RecordBatch.from_pylist([{"row": row, "doc_id": doc_id, "part": part, "low": low - begin,
                                                       "high": high - begin, "piece": whole[begin:end]}], PIECE)

    return docs.select("row", "doc_id", "text").mapInArrow(
        cut, "row long, doc_id long, part long, low long, high long, piece binary")


PIECE = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("low", pa.int64()),
                   ("high", pa.int64()), ("piece", pa.binary())])
_IDS = pa.list_(pa.int32())
FRAGMENT_ROW = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("valid", pa.bool_()),
                          ("closed", pa.bool_()), ("head_a", _IDS), ("head_b", _IDS), ("groups", pa.string()),
                          ("tail_a", _IDS), ("tail_b", _IDS)])


def fragment(pair: TokenPair, piece: bytes, low: int, high: int) -> dict:
    """The fragment of the tokens of ``piece`` that end after byte ``low``, up to ``high``."""
    starts = np.union1d([0], np.flatnonzero(common_cuts(np.frombuffer(piece, np.uint8)))).tolist()
    ids_a, ids_b, spelt = pair.encode([piece[a:b] for a, b in pairwise([*starts, len(piece)])])
    if not spelt.all():
        return {"valid": False, "closed": False, "head_a": [], "head_b": [], "groups": "", "tail_a": [], "tail_b": []}
    ends_a, ends_b = pair.ends(ids_a, ids_b)
    (p, q), (r, s) = (np.searchsorted(ends, [low, high], side="right") for ends in (ends_a, ends_b))
    ids_a, ids_b = ids_a[p:q], ids_b[r:s]
    groups, p, q = group_tokens(ids_a, ends_a[p:q], ids_b, ends_b[r:s], np.array([high]))
    open_ends = {"tail_a": ids_a[p:].tolist(), "tail_b": ids_b[q:].tolist()}
    if not p:
        return {"valid": True, "closed": False, "head_a": open_ends["tail_a"], "head_b": open_ends["tail_b"],
                "groups": "", "tail_a": [], "tail_b": []}
    n, m = groups.sizes_a[0], groups.sizes_b[0]
    closed = Groups(ids_a[n:p], ids_b[m:q], *(x[1:] for x in groups[2:]))
    return {"valid": True, "closed": True, "head_a": ids_a[:n].tolist(), "head_b": ids_b[:m].tolist(),
            "groups": closed.written(1)[0].as_py()} | open_ends


def join_fragments(left: dict, right: dict) -> dict:
    """The fragment of two neighbouring runs of bytes."""
    both = left | {"valid": left["valid"] and right["valid"], "closed": left["closed"] or right["closed"]}
    if not left["closed"]:
        return both | {"head_a": left["head_a"] + right["head_a"], "head_b": left["head_b"] + right["head_b"],
                       "groups": right["groups"], "tail_a": right["tail_a"], "tail_b": right["tail_b"]}
    middle = left["tail_a"] + right["head_a"], left["tail_b"] + right["head_b"]
    if not right["closed"]:
        return both | {"tail_a": middle[0], "tail_b": middle[1]}
    return both | {"groups": ";".join(filter(None, [left["groups"], "|".join(",".join(map(str, side)) for side in middle), right["groups"]])),
                   "tail_a": right["tail_a"], "tail_b": right["tail_b"]}


def long_document_groups(docs: DataFrame, byte_file: str, piece_file: str, part_bytes: int) -> DataFrame:
    """``doc_id`` and the written groups of each text, aligned in parts; null where tokens do not spell it."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(byte_file, piece_file)
        for batch in batches:
            for row in batch.to_pylist():
                made = fragment(pair, row.pop("piece"), row.pop("low"), row.pop("high"))
                yield pa.RecordBatch.from_pylist([row | made], FRAGMENT_ROW)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts in batch.column("parts"):
                made = reduce(join_fragments, sorted(parts.as_py(), key=lambda f: f["part"]))
                yield pa.RecordBatch.from_pylist([made | {"part": made["part"] // JOINED}], FRAGMENT_ROW)

    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = cut_into_parts(docs.withColumn("row", F.monotonically_increasing_id()), part_bytes)
    fragments = pieces.repartition(width).mapInArrow(aligned, FRAGMENT).checkpoint()
    while not fragments.where("part > 0").isEmpty():
        fragments = (fragments.groupBy("row", F.floor(F.col("part") / JOINED))
                     .agg(F.collect_list(F.struct(*fragments.columns)).alias("parts")).select("parts")
                     .mapInArrow(joined, FRAGMENT).checkpoint())
    # A text begins and ends at a common end, so its open start is a group of its own.
    head = F.concat_ws("|", *[F.concat_ws(",", F.col(c).cast("array<string>")) for c in ("head_a", "head_b")])
    return fragments.select("doc_id", F.when(F.col("valid"), F.concat_ws(
        ";", head, F.when(F.col("groups") != "", F.col("groups")))).alias("text"))


class Alignment:
    """Both halves of a corpus, short texts and groups of long ones, ready for passes over all documents."""

    def __init__(self, docs: DataFrame, byte_file: str, piece_file: str, part_bytes: int = PART_BYTES):
        checkpoint_dir(docs.sparkSession)
        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        is_long = F.coalesce(F.octet_length("text") > part_bytes, F.lit(False))
        self.spark = docs.sparkSession
        self.short = docs.where(~is_long)
        self.long = long_document_groups(docs.where(is_long), byte_file, piece_file, part_bytes).checkpoint()
        self.files = byte_file, piece_file

    def _pass(self, rated: Callable, schema: str) -> DataFrame:
        """``rated(known, slices)`` over both halves; slices are (doc_id column, bytes, offsets)."""
        files = self.files

        def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def slices():
                for batch in sliced(batches):
                    text = batch.column("text").fill_null("")
                    lead = pc.if_else(pc.equal(pc.binary_length(text), 0), "", " ").cast(text.type)
                    yield batch.column("doc_id"), *text_bytes(pc.binary_join_element_wise(lead, text, pa.scalar("", text.type)))
            yield from rated(aligned_texts(*files), slices())

        def of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from rated(aligned_groups(), ((b.column("doc_id"), *text_bytes(b.column("text"))) for b in sliced(batches)))

        return self.short.mapInArrow(of_texts, schema).unionByName(self.long.mapInArrow(of_groups, schema))

    def linked_ids(self) -> DataFrame:
        """``a``, ``b``, the number of ``documents`` that link them, and whether no other ``b`` has more (``best``)."""
        def counted(known: Aligned, slices: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(0, np.int64)
            for _, data, offsets in slices:
                _, text, pair, _ = known.documents(data, offsets)
                once = np.unique(text * len(known.pairs) + pair) % max(len(known.pairs), 1)
                more = np.bincount(once, minlength=len(known.pairs))
                more[:len(total)] += total
                total = more
            met = np.flatnonzero(total)
            pairs = np.array(list(known.pairs), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[met]), pa.array(total[met])], names=["pair", "documents"])

        return (self._pass(counted, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))
                .select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(2 ** 32 - 1).alias("b"), "documents")
                .withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a"))))

    def documents(self, linked: DataFrame, max_broadcast: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Sizes, ``groups`` and link ratings of every document.

        ``n_best`` links are best for their ``a``; ``count_sum`` adds up the
        documents behind every link.
        """
        sizes = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
        if linked.count() > max_broadcast:
            return self._rated_by_join(linked, sizes)
        table = linked.select(F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("pair"), "documents", "best").toArrow()
        order = np.argsort(table.column("pair").to_numpy())
        counts = self.spark.sparkContext.broadcast(
            [table.column(name).to_numpy()[order].astype(np.int64) for name in ("pair", "documents", "best")])

        def rated(known: Aligned, slices: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            pairs, documents, best = counts.value
            at = np.empty(0, np.int64)
            for doc_id, data, offsets in slices:
                totals, text, pair, written = known.documents(data, offsets)
                if len(at) < len(known.pairs):
                    at = np.minimum(np.searchsorted(pairs, np.array(list(known.pairs), np.int64)), len(pairs) - 1)
                sums = [np.bincount(text, of[at[pair]], len(doc_id)).astype(np.int64) for of in (best, documents)]
                yield pa.RecordBatch.from_arrays([doc_id, *map(pa.array, totals), written(), *map(pa.array, sums)], names=[
                    "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"])

        return self._pass(rated, sizes + ", n_best long, count_sum long")

    def _rated_by_join(self, linked: DataFrame, sizes: str) -> DataFrame:
        """The same, with every document's distinct links joined to the counts."""
        def listed(known: Aligned, slices: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            for doc_id, data, offsets in slices:
                totals, text, pair, written = known.documents(data, offsets)
                ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(doc_id)))).astype(np.int32)
                pairs = np.array(list(known.pairs), np.int64)[pair]
                yield pa.RecordBatch.from_arrays(
                    [doc_id, *map(pa.array, totals), written(), pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs))],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

        rows = (self._pass(listed, sizes + ", links array<long>")
                .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
        pair = F.shiftleft("a", 32).bitwiseOR(F.col("b")).alias("pair")
        sums = (rows.select("_row", F.explode("links").alias("pair")).groupBy("_row", "pair").agg(F.count(F.lit(1)).alias("times"))
                .join(linked.select(pair, "documents", "best"), "pair").groupBy("_row")
                .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("n_best"),
                     F.sum(F.col("times") * F.col("documents")).alias("count_sum")))
        return rows.drop("links").join(sums, "_row", "left").drop("_row").fillna(0, ["n_best", "count_sum"])


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, part_bytes: int = PART_BYTES,
                    max_broadcast: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """``doc_id``, token, group and link counts, ``groups``, ``n_best`` and ``count_sum`` of every row.

    ``byte_file`` and ``piece_file`` must be readable under the same path on
    every executor.  Null and empty texts, and texts that either tokenizer
    changes, have no tokens: their counts are zero and ``groups`` is empty.
    Rows with equal or null ids are documents of their own.
    """
    alignment = Alignment(docs, byte_file, piece_file, part_bytes)
    return alignment.documents(alignment.linked_ids().checkpoint(), max_broadcast)


def document_alignments(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in every document and digest the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"),
                              os.path.join(folder, "piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
