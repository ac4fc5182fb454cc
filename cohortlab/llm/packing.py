"""Many small records as one compressed row per destination, for shuffles of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

Arrays = tuple[np.ndarray, ...]
PACKED = "part bigint, rows bigint, payload binary"


def _pack(columns: Arrays) -> bytes:
    """Columns back to back, each by byte position; 64-bit signed ones as differences, which are mostly small."""
    planes = []
    for column in columns:
        steps = np.diff(column, prepend=column.dtype.type(0)) if column.dtype == np.int64 else np.ascontiguousarray(column)
        planes.append(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes())
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unpack(payload: bytes, rows: int, types: tuple[str, ...]) -> Arrays:
    width = sum(np.dtype(t).itemsize for t in types)
    data = np.frombuffer(pa.decompress(payload, rows * width, codec="zstd", asbytes=True), dtype=np.uint8)
    out, at = [], 0
    for t in types:
        size = np.dtype(t).itemsize * rows
        column = np.ascontiguousarray(data[at : at + size].reshape(-1, rows).T).view(t).ravel()
        out.append(np.cumsum(column) if t == "<i8" else column)
        at += size
    return tuple(out)


def outgoing(part: np.ndarray, columns: Arrays) -> pa.RecordBatch:
    """One packed row per part."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    ends = np.append(starts, len(order))[1:]
    packed = [_pack(tuple(c[order[a:b]] for c in columns)) for a, b in zip(starts, ends, strict=True)]
    return pa.record_batch(
        {
            "part": pa.array(parts, pa.int64()),
            "rows": pa.array(ends - starts, pa.int64()),
            "payload": pa.array(packed, pa.binary()),
        }
    )


def unpacked(table: pa.Table, begin: int, end: int, types: tuple[str, ...]) -> Arrays:
    rows, payloads = table["rows"].to_numpy(), table["payload"]
    parts = [_unpack(payloads[i].as_py(), int(rows[i]), types) for i in range(begin, end)]
    return tuple(np.concatenate(c) for c in zip(*parts, strict=True))
