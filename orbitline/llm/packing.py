"""Packing tokenized documents into training sequences of one fixed length.

A document's ids are cut into whole sequences and a remainder.  Remainders
are packed by minimum bin slack: the longest one left opens a sequence, and a
subset-sum over bitsets, one bit for each reachable length, finds the multiset
of lengths that comes closest to filling it; walking back through the bitsets
gives how many of each length to take.  Where no multiset fills a sequence to
the end, one more remainder is cut to fit.

Every task packs the documents it reads.  At most one sequence per task stays
short, so the padding does not grow with the data, and no ids are shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import ragged, sliced, text_bytes
from .pretokens import KnownPretokens, cuts_before_words

SEQUENCE_LENGTH = 1024
END_ID = 0
#: Remainders a task holds before it packs, and how many it keeps for a better choice.
POOL_FULL, POOL_KEPT = 4096, 1024
#: How byte-level BPE files split a text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=2)
def byte_pair_ids(tokenizer_file: str) -> KnownPretokens:
    """Pre-tokens met by this process under a byte-level BPE ``tokenizer.json``.

    Its vocabulary writes every byte as one printable character and lists
    merges in the order of their ids, which is what the encoder needs.
    """
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        described = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): number
             for piece, number in described["model"]["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(parts: list[bytes]) -> list[list[int]]:
        texts = [part.decode() for part in parts]
        return [encoding.encode(t, allowed_special="all") if "<" in t and any(s in t for s in special)
                else encoding.encode_ordinary(t) for t in texts]

    return KnownPretokens(cuts_before_words, encode)


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``capacity`` from below."""
    reach, stages, mask = 1, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > capacity:
            continue
        stages.append((length, reach))
        left, step = min(counts[length], capacity // length), 1
        while left:
            step = min(step, left)
            reach |= (reach << (step * length)) & mask
            left -= step
            step *= 2
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(stages):
        n = 0
        while not before >> total & 1:
            total -= length
            n += 1
        if n:
            taken[length] = n
    return taken


class Packer:
    """Packs one task's documents; pieces are (doc_id, start, ids, doc_tokens, sequence, offset)."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.pool: dict[int, list] = {}
        self.held = 0

    def add(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            yield doc_id, start, ids[start:start + self.length], len(ids), self.sequence, 0
            self.sequence += 1
        if whole < len(ids):
            self._hold((doc_id, whole, ids[whole:].copy(), len(ids)))
        if self.held >= POOL_FULL:
            yield from self.pack(POOL_KEPT)

    def _hold(self, piece: tuple) -> None:
        self.pool.setdefault(len(piece[2]), []).append(piece)
        self.held += 1

    def _take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.held -= 1
        return piece

    def pack(self, keep: int = 0) -> Iterator[tuple]:
        """Fill sequences until ``keep`` remainders are left."""
        while self.held > keep:
            chosen = [self._take(max(self.pool))]
            room = self.length - len(chosen[0][2])
            for length, n in fullest({k: len(v) for k, v in self.pool.items()}, room).items():
                chosen += [self._take(length) for _ in range(n)]
                room -= n * length
            if room and self.pool:
                doc_id, start, ids, total = self._take(min(self.pool))
                chosen.append((doc_id, start, ids[:room], total))
                self._hold((doc_id, start + room, ids[room:], total))
            offset = 0
            for doc_id, start, ids, total in chosen:
                yield doc_id, start, ids, total, self.sequence, offset
                offset += len(ids)
            self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """Tokenize every document, close it with ``end_id`` and cut and pack all ids.

    One row per piece: ``doc_id``, ``start`` within its document, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within that sequence.  Null and empty texts hold the end id
    alone.  Sequence ids are unique, not consecutive.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = byte_pair_ids(tokenizer_file)
        packer = Packer(length, TaskContext.get().partitionId() << 36)
        for batch in sliced(batches):
            numbers, counts = known.look_up(*text_bytes(batch.column("text")))
            lengths = known.lengths[numbers]
            ids = known.ids[ragged(known.starts[numbers], lengths)]
            of_text = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
            closed = np.insert(ids, of_text[1:], end_id).astype("<u4")
            bounds = of_text + np.arange(len(of_text))
            pieces = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                pieces += packer.add(doc_id, closed[a:b])
            yield from _rows(pieces)
        yield from _rows(list(packer.pack()))

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(packed, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"))


def _rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
    if pieces:
        doc_id, start, ids, total, sequence, offset = zip(*pieces)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()),
             pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(total, pa.int64()),
             pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
            names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents and list every piece with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            os.path.join(folder, "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
