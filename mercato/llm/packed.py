"""Send many small groups of numbers through a shuffle in few rows.

A row holds, for one place, the numbers of many owners (documents or sets), so
billions of numbers move as packed bytes and are handled as arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SIX = np.dtype("V6")

#: Many sets' shingles in one row: per set its key, size and number of shingles here; then those.
PACKED = [("place", pa.int32()), *((n, pa.binary()) for n in ("nodes", "sizes", "counts", "shingles", "levels"))]
PACKED_SQL = "place int, nodes binary, sizes binary, counts binary, shingles binary, levels binary"


def small(values: np.ndarray) -> bytes:
    """Whole numbers in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def pack(place: np.ndarray, owner: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, levels: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per place. Shingles must be sorted by place, then owner."""
    rows = []
    cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-1)).tolist() if len(place) else []
    for a, b in zip(cuts, cuts[1:]):
        starts = np.flatnonzero(np.diff(owner[a:b], prepend=-1))
        own = owner[a:b][starts]
        rows.append((int(place[a]), nodes[own].tobytes(), small(sizes[own]), small(np.diff(starts, append=b - a)),
                     shingles[a:b].tobytes(), small(levels[a:b]) if levels is not None else None))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(list(zip(*rows)) or [()] * len(PACKED), PACKED)], names=[n for n, _ in PACKED])


def unpack(rows: pa.Table, kind: np.dtype) -> tuple[np.ndarray, ...]:
    """Distinct nodes with their sizes; and of each shingle its owner among them, itself and its level."""
    read = lambda name, kind: np.frombuffer(b"".join(x or b"" for x in rows.column(name).to_pylist()), kind)
    lengths = {n: [len(x or b"") for x in rows.column(n).to_pylist()] for n in ("nodes", "shingles")}

    def whole(name: str, beside: str, width: int) -> np.ndarray:
        parts = [np.frombuffer(x, f"u{len(x) * width // n}").astype(np.uint32) for x, n in zip(rows.column(name).to_pylist(), lengths[beside]) if x]
        return np.concatenate([np.empty(0, np.uint32), *parts])

    nodes, first, place = np.unique(read("nodes", np.int64), return_index=True, return_inverse=True)
    return nodes, whole("sizes", "nodes", 8)[first].astype(np.int64), np.repeat(place.astype(np.int32), whole("counts", "nodes", 8)), read("shingles", kind), whole("levels", "shingles", kind.itemsize)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """An even split of 64-bit hashes by their upper half."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def low_bytes(hashes: np.ndarray) -> np.ndarray:
    """The six lower bytes of each hash; with its bucket they tell it from others."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).view(SIX).ravel()


def widen(low: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(low), 8), np.uint8)
    wide[:, :6] = low.view(np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()
