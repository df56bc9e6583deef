"""Nearest neighbours by inner product: a block matrix join of quantised vectors.

Queries and candidates are dealt into blocks of bounded size.  Every pair of
blocks is one tile: the product of the int8 codes approximates all its inner
products, and a bound on the quantisation error tells which pairs may be among
the nearest.  Only these are computed again from the original vectors, in
double precision.  Sorted lists of each tile are merged by heaps.  The result
is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES, CANDIDATES = 4096, 32768  # vectors in a block
_PAIRS = 1 << 17  # pairs computed at once
_FAN = 256  # lists merged at once


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, scale of each row, norm of the coded row, and norm of what coding loses."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    coded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(coded, axis=1), np.linalg.norm(x - coded, axis=1)


def _exact(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, summed from the first component to the last."""
    out = np.zeros(len(q))
    for j in range(q.shape[1]):
        out += q[:, j] * x[:, j]
    return out


def tile_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, scores) of the ``k`` candidates of a tile with the largest inner product, best first."""
    qc, qs, qn, qe = _quantised(queries)
    xc, xs, xn, xe = _quantised(vectors)
    # float products of int8 codes are exact: single precision holds sums up to 2 ** 24
    kind = np.float32 if queries.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    xt = xc.T.astype(kind)
    step = max(1, (4 << 20) // len(ids))
    for a in range(0, len(query_ids), step):
        b = slice(a, a + step)
        near = (qc[b].astype(kind) @ xt) * (qs[b, None] * xs[None, :])
        # |q.x - q'.x'| <= |q - q'| |x| + |q'| |x - x'|, and |x| <= |x'| + |x - x'|
        error = qe[b, None] * (xn + xe)[None, :] + qn[b, None] * xe[None, :]
        error += 1e-6 * (qn[b, None] * xn[None, :]) + 1e-300
        own = query_ids[b, None] == ids[None, :]
        low = np.where(own, -np.inf, near - error)
        least = np.partition(low, -k, axis=1)[:, -k] if k < low.shape[1] else np.full(len(low), -np.inf)
        survivors = (near + error >= least[:, None]) & ~own
        for i in range(len(low)):
            at = np.flatnonzero(survivors[i])
            q = queries[a + i]
            score = np.concatenate([_exact(np.broadcast_to(q, (len(p), len(q))), vectors[p])
                                    for p in np.split(at, range(_PAIRS, len(at), _PAIRS))])
            if len(at) > k:  # all candidates that tie with the last place stay until ids decide
                enough = score >= np.partition(score, -k)[-k]
                at, score = at[enough], score[enough]
            best = np.lexsort((ids[at], -score))[:k]
            yield int(query_ids[a + i]), ids[at][best], score[best]


def _tile(k: int):
    def of_groups(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        found = [] if not left.num_rows or not right.num_rows else list(tile_nearest(
            left["id"].to_numpy(), _matrix(left["v"], left.num_rows),
            right["id"].to_numpy(), _matrix(right["v"], right.num_rows), k))
        return pa.table({"query": pa.array([x[0] for x in found], pa.int64()),
                         "part": pa.array([key[1].as_py()] * len(found), pa.int32()),
                         "ids": pa.array([x[1] for x in found], pa.list_(pa.int64())),
                         "scores": pa.array([x[2] for x in found], pa.list_(pa.float64()))})
    return of_groups


def _merged(lists: DataFrame, part: Column, k: int) -> DataFrame:
    """Merge the sorted lists of each query and part into one."""
    @F.pandas_udf("ids array<long>, scores array<double>")
    def merge(ids: pd.Series, scores: pd.Series) -> pd.DataFrame:
        rows = []
        for some, their in zip(ids, scores):
            best = list(islice(heapq.merge(*(zip(-s, i) for i, s in zip(some, their))), k))
            rows.append(([i for _, i in best], [-s for s, _ in best]))
        return pd.DataFrame(rows, columns=["ids", "scores"])

    grouped = lists.groupBy("query", part.alias("part")).agg(F.collect_list(F.struct("ids", "scores")).alias("runs"))
    return grouped.select("query", "part", merge("runs.ids", "runs.scores").alias("best")).select(
        "query", "part", "best.ids", "best.scores")


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, itself excluded.

    Returns (query_id, rank from 1, ``id_col``, score), ties to the smaller id;
    fewer rows where there are fewer candidates.  Vectors that are null, zero,
    or hold null or non-finite components take no part, nor do rows without an
    id.  Of rows that share an id the smallest vector counts.  All vectors
    need one length; others than the most common one take no part.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
            "id is not null and v is not null").where(
            F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        ).groupBy("id").agg(F.min("v").alias("v"))

    x, q = usable(vectors), usable(queries)
    lengths = x.groupBy(F.size("v").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "d").limit(1).collect()
    length, n = (lengths[0]["d"], lengths[0]["n"]) if lengths else (0, 0)
    x, q = x.where(F.size("v") == length), q.where(F.size("v") == length)
    x_blocks, q_blocks = -(-n // CANDIDATES) or 1, -(-q.count() // QUERIES) or 1

    def dealt(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        return df.withColumn(names[0], F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")).withColumn(
            names[1], F.explode(F.sequence(F.lit(0), F.lit(other - 1))))

    tiles = dealt(q, q_blocks, x_blocks, ("qb", "xb")).groupBy("qb", "xb").cogroup(
        dealt(x, x_blocks, q_blocks, ("xb", "qb")).groupBy("qb", "xb")).applyInArrow(
        _tile(k), "query long, part int, ids array<long>, scores array<double>")
    best = _merged(_merged(tiles, F.floor(F.col("part") / _FAN), k), F.lit(0), k)
    return best.select(F.col("query").alias("query_id"), F.posexplode(F.arrays_zip("ids", "scores")).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.ids").alias(id_col), F.col("hit.scores").alias("score"))
