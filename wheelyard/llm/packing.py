"""Columns of 64-bit integers as small binary values, so that Spark shuffles blocks of them instead of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compressed differences of neighbours; equal or close neighbours take little room."""
    gaps = np.diff(values.astype(np.int64, copy=False), prepend=np.int64(0))
    return pa.compress(gaps.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers of :func:`pack`."""
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.cumsum(planes.T.copy().view(np.int64).ravel())


def blocks(group: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    """Rows dealt by group: the groups, their sizes, and their packed columns; rows keep their order in a group."""
    order = np.argsort(group, kind="stable")
    found, start, count = np.unique(group[order], return_index=True, return_counts=True)
    cut = [[pack(column[order[a:a + n]]) for a, n in zip(start, count)] for column in columns]
    return found, count, cut


def joined(table: pa.Table, columns: list[str], size: str = "n") -> list[np.ndarray]:
    """Columns of all blocks of a table, unpacked one after the other."""
    counts = table[size].to_pylist()
    out = []
    for name in columns:
        parts = [unpack(block.as_py(), n) for block, n in zip(table[name], counts)]
        out.append(np.concatenate(parts) if parts else np.zeros(0, np.int64))
    return out
