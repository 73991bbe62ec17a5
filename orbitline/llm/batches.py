"""Reading text columns of Arrow batches as flat byte arrays.

The operators that run numpy inside Spark tasks work on many texts at once:
the texts of a slice lie back to back in one ``uint8`` array, and ``offsets``
says where each begins and ends.  Slices hold about a megabyte of text, so a
task's memory does not grow with the size of the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: Odd multipliers for mixing 64-bit hashes.
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)


def text_offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of each text of a string column, one more than it has rows."""
    wide = pa.types.is_large_string(column.type)
    raw = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    return raw[column.offset:column.offset + len(column) + 1].astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, back to back, and each text's offsets; null counts as empty."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    offsets = text_offsets(column)
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), offsets - offsets[0]
    flat = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return flat, offsets - offsets[0]


def sliced(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``max_bytes`` of text, at least one row each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = text_offsets(batch.column(text))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(ends, ends[at] + max_bytes, side="right")) - 1
            upto = min(max(upto, at + 1), batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto


def by_slices(function: Callable[[pa.Array], pa.Array], text: pa.Array) -> pa.Array:
    """Apply ``function`` to slices of about a megabyte of text and put its results together."""
    batch = pa.RecordBatch.from_arrays([text], names=["text"])
    parts = [function(part.column("text")) for part in sliced(iter([batch]))]
    return pa.concat_arrays(parts) if parts else function(text)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MIX_A
    return (values ^ (values >> np.uint64(29))) * MIX_B


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every run, back to back."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift
