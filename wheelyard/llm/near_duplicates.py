"""Near-duplicate texts: a Jaccard self-join of word n-gram sets by chosen paths.

Texts are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold.  The join splits the texts recursively: in every
run a text follows the path of its smallest shingle under one random order,
then under a second one, and so on.  Similar texts tend to choose the same
shared shingle, and so stay on one path.  A node is split until it is small
enough to compare all its texts; nodes that stay large (thousands of near
copies of one text) are compared in pairs of bounded blocks.  Independent runs
repeat this until a similar pair is met with the wanted recall.

Texts with equal words take part once, with their number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelyard.llm.components import connected_components
from wheelyard.llm.words import comparable, lists, mix, sequence_hash, shingles, slices, text_bytes, word_hashes
from wheelyard.session import cut_lineage

LEVELS = 3
MOST = 1000  # texts compared in one block


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which a pair at the threshold has met, even on the deepest level, with this recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** LEVELS))


def _paths(found: np.ndarray, of: np.ndarray, n_rows: int, runs: int) -> np.ndarray:
    """Node of every text on each level of each run, as an array (rows with shingles, runs * LEVELS)."""
    start = np.flatnonzero(np.diff(of, prepend=-1))
    out = np.empty((len(start), runs * LEVELS), np.uint64)
    factors = np.random.default_rng(11).integers(1, 1 << 63, runs * LEVELS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for i, factor in enumerate(factors):
        least = np.minimum.reduceat(found * factor, start) if len(start) else found[:0]
        parent = out[:, i - 1] if i % LEVELS else np.full(len(start), i, np.uint64)
        out[:, i] = mix(parent * np.uint64(31) + least)
    return out


def _signatures(k: int, runs: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                words, rows = word_hashes(part["text"])
                keys = [sequence_hash(words, rows, n, seed) for seed in (1, 2)]
                bare = np.setdiff1d(np.arange(n), rows)
                if len(bare):  # texts without words are copies when their characters are equal
                    data, offsets = text_bytes(part["text"])
                    for i in bare:
                        h = hash_bytes(data[offsets[i]:offsets[i + 1]].tobytes())
                        keys[0][i], keys[1][i] = h
                found, of = shingles(words, rows, n, k)
                paths = _paths(found, of, n, runs)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["exact"], *(pa.array(x.view(np.int64)) for x in keys),
                     lists(paths.ravel(), np.repeat(np.unique(of), paths.shape[1]), n)],
                    ["id", "exact", "k1", "k2", "paths"])
    return of_batches


def hash_bytes(data: bytes) -> np.ndarray:
    """Two 64-bit hashes of a byte string."""
    import hashlib

    return np.frombuffer(hashlib.blake2b(data, digest_size=16).digest(), np.uint64)


def _nodes(texts: DataFrame, runs: int) -> DataFrame:
    """(id, run, node, n, members): the final node of each text in each run, where it has company."""
    level = texts.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * LEVELS + 1, LEVELS))).alias("run", "path"))
    out = None
    for d in range(LEVELS):
        level = level.withColumn("node", F.col("path")[d])
        sizes = level.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
        placed = cut_lineage(level.join(sizes.where("n > 1"), "node"))
        last = d == LEVELS - 1
        final = placed.where(F.lit(last) | (F.col("n") <= MOST)).select("id", "run", "node", "n", "members")
        out = final if out is None else out.unionByName(final)
        level = placed.where(F.col("n") > MOST).select("id", "run", "path")
        if not last and level.isEmpty():
            break
    return out


def _sets(k: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                found, of = shingles(*word_hashes(part["text"]), n, k)
                order = np.lexsort((found, of))
                found, of = found[order], of[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["copies"], part["met"], part["visits"], lists(found[new], of[new], n)],
                    ["id", "copies", "met", "visits", "shingles"])
    return of_batches


def _links(unit: pa.Table, threshold: float) -> pa.RecordBatch | None:
    """Links of the texts of one comparison: per linked text their number and its smallest relative here."""
    ids, block = unit["id"].to_numpy(), unit["block"].to_numpy()
    m, run, across = len(ids), unit["run"][0].as_py(), unit["across"][0].as_py()
    sets = unit["shingles"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    values, of = sets.flatten().to_numpy(), np.repeat(np.arange(m), sizes)
    _, code, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    code, of = (np.cumsum(shared) - 1)[code[shared[code]]], of[shared[code]]
    order = np.argsort(code, kind="stable")
    code, of = code[order], of[order]
    both = np.zeros((m, m), np.float32)
    for a in range(0, int(shared.sum()), 4096):  # columns of the text-by-shingle matrix
        lo, hi = np.searchsorted(code, [a, a + 4096])
        has = np.zeros((m, min(4096, int(shared.sum()) - a)), np.float32)
        has[of[lo:hi], code[lo:hi] - a] = 1
        both += has @ has.T
    near = both * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-3
    near &= ids[:, None] != ids[None, :]
    if across:
        near &= block[:, None] != block[None, :]
    if run:  # a pair counts only in the first run in which it meets
        met = unit["met"].combine_chunks().flatten().to_numpy().reshape(m, -1)
        for r in range(run):
            near &= (met[:, r][:, None] != met[:, r][None, :]) | (met[:, r] == 0)[:, None]
    some = near.any(axis=1)
    if not some.any():
        return None
    near, ids = near[some][:, some], ids[some]
    root = ids
    while True:
        least = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            break
        root = least
    links = near @ unit["copies"].to_numpy()[some]
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(root)],
                                      ["id", "links", "root"])


def _compare(threshold: float):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the comparison that may go on in the next batch
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            unit, ids = batch["unit"].to_numpy(), batch["id"].to_numpy()
            new = np.append((unit[0], ids[0]) != last, (unit[1:] != unit[:-1]) | (ids[1:] != ids[:-1]))
            last = unit[-1], ids[-1]
            if not new.all():  # a row that repeats id and text brings its text again
                batch = batch.filter(pa.array(new))
                unit = unit[new]
            starts = [0, *(np.flatnonzero(np.diff(unit)) + 1).tolist(), len(unit)]
            for a, b in zip(starts, starts[1:]):
                if b == a:
                    continue
                if held and held[0]["unit"][0].as_py() != unit[a]:
                    if (found := _links(pa.Table.from_batches(held), threshold)) is not None:
                        yield found
                    held = []
                held.append(batch.slice(a, b - a))
        if held and (found := _links(pa.Table.from_batches(held), threshold)) is not None:
            yield found
    return of_batches


def _comparisons(sets: DataFrame) -> DataFrame:
    """One row for each text and comparison: nodes of up to MOST texts whole, larger ones as pairs of blocks."""
    visit = sets.select("id", "copies", "met", "shingles", F.explode("visits").alias("v"))
    blocks = F.ceil(F.col("v.n") / F.lit(MOST)).cast("int")
    mine = F.pmod(F.xxhash64("id", F.lit(5)), blocks).cast("int")
    paired = visit.withColumn("block", mine).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return paired.select(
        F.xxhash64("v.node", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
        F.col("v.run").alias("run"), "id", "copies", "met", "shingles", "block",
        (F.col("block") != F.col("other")).alias("across"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 5,
                    threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Class and number of links of every text: (``id_col``, class_id, n_links).

    Two texts are linked when the Jaccard similarity of their sets of ``k``-word
    shingles is at least ``threshold``.  ``n_links`` counts the other rows that
    a text is linked to, copies included.  ``class_id`` is the smallest id that
    can be reached over links; a text without links is its own class.

    Texts with fewer than ``k`` words have one shingle.  Texts without words
    are linked to texts of equal characters only; null counts as empty.  Rows
    that share an id but differ in words are told apart: each has the class and
    links of its own text.  A row without an id is returned with a null class
    and no links.
    """
    runs = runs_for(recall, threshold)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), comparable(F.col(text_col)).alias("text")).withColumn(
        "exact", F.xxhash64("text"))
    signed = cut_lineage(rows.where("id is not null").mapInArrow(
        _signatures(k, runs), "id long, exact long, k1 long, k2 long, paths array<long>"))
    # from here to the classes, id is a number of the text itself; row names a row that holds the text
    texts = cut_lineage(signed.groupBy("k1", "k2").agg(
        F.min(F.struct("id", "exact")).alias("row"), F.count(F.lit(1)).alias("copies"), F.first("paths").alias("paths"))
        .withColumn("id", F.monotonically_increasing_id()))

    nodes = _nodes(texts.where(F.size("paths") > 0), runs)
    seen = nodes.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("run", "node", "n", "members"))).alias("v"))
    # the node of each run (0: alone), and the nodes whose texts were not all together in an earlier run
    met = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(
        F.element_at(F.map_from_entries(F.transform("v", lambda x: F.struct(x["run"], x["node"]))), r), F.lit(0)))
    fresh = F.filter("v", lambda x: ~F.exists("v", lambda y: (y["run"] < x["run"]) & (y["n"] == x["n"])
                                              & (y["members"] == x["members"])))
    wanted = seen.select("id", met.alias("met"), fresh.alias("visits")).join(
        texts.select("id", "row", "copies"), "id").select(
        F.col("id").alias("number"), "row.id", "row.exact", "copies", "met", "visits")
    sets = rows.join(wanted, ["id", "exact"]).select(F.col("number").alias("id"), "text", "copies", "met", "visits").mapInArrow(
        _sets(k), "id long, copies long, met array<long>, visits array<struct<run:int,node:long,n:long,members:long>>, "
                  "shingles array<long>")
    units = _comparisons(sets)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = cut_lineage(units.repartition(parts, "unit").sortWithinPartitions("unit", "id").mapInArrow(
        _compare(threshold), "id long, links long, root long"))

    least = texts.select("id", F.col("row.id").alias("least"))
    members = connected_components(found, "id", "root").withColumnRenamed("node", "id")
    classes = members.join(members.join(least, "id").groupBy("root").agg(F.min("least").alias("class_id")), "root").drop("root")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = texts.join(links, "id", "left").join(classes, "id", "left").select(
        "k1", "k2", F.coalesce("class_id", "row.id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = signed.select("id", "k1", "k2").join(known, ["k1", "k2"]).select(F.col("id").alias(id_col), "class_id", "n_links")
    bare = rows.where("id is null").select(F.col("id").alias(id_col), F.lit(None).cast("long").alias("class_id"),
                                           F.lit(0).cast("long").alias("n_links"))
    return out.unionByName(bare)
