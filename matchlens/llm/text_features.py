"""Numeric views of texts, computed over Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of ASCII letters in lower case, everything that is no letter as a space; bytes from 128 stay.
LETTERS = bytes((b | 32) if 65 <= (b & 223) <= 90 else b if b >= 128 else 32 for b in range(256))


def gram_profile(text: str, size_bits: int) -> np.ndarray:
    """Share of each hashed run of three and four letter bytes in the text, scaled to length 1."""
    raw = np.frombuffer(b" " + b" ".join(text.encode("utf-8", "replace").translate(LETTERS).split()) + b"  ", np.uint8).astype(np.uint32)
    three = raw[:-2] | (raw[1:-1] << 8) | (raw[2:] << 16)
    four = three[:-1] | (raw[3:] << 24)
    slots = np.concatenate([three * np.uint32(2654435761), four * np.uint32(2246822519)]) >> np.uint32(32 - size_bits)
    counts = np.sqrt(np.bincount(slots, minlength=1 << size_bits).astype(np.float32))
    return counts / max(1e-9, float(np.sqrt((counts * counts).sum())))


def texts_of(batch: pa.RecordBatch, column: str = "text", rows: int = 256) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with their texts as strings, null as empty."""
    for at in range(0, batch.num_rows, rows):
        part = batch.slice(at, rows)
        yield part, [t or "" for t in part.column(column).to_pylist()]
