"""Long passages that repeat across documents, found in a De Bruijn graph of their words.

Every run of ``window`` words is an edge of the graph.  Edges that several
documents hold keep the place of their first source, the document with the
smallest id.  Edges that follow each other both in a document and at their
source have no branch between them and are compacted into one path.  Spark joins
the paths to their documents and to their sources, where a second hash of all
words of a path is taken on both sides: a path that differs from its source is
dropped.  Only the first source of a passage keeps it.

Edges travel as packed blocks.  A task first settles the repeats among its own
documents, so a passage that a third of all documents hold is sent once per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelyard.llm.packing import blocks, joined
from wheelyard.llm.words import _BASE, _BLOCK, _power_table, mix, slices, text_bytes, window_hashes, word_hashes
from wheelyard.session import cut_lineage

_WHITE = b" \t\n\v\f\r"
_LETTERS = np.array([b not in _WHITE for b in range(256)])
_BYTES = 8 << 20  # text that one task takes at a time
_PART_BYTES = 8 << 20  # text whose edges meet in one part
_LAST = (1 << 63) - 1  # stands for a missing id: such documents are nobody's source
_CHECK = (1 << 62) - 1

_BLOCKS = "kind int, part long, n long, a binary, b binary, c binary, d binary, e binary"
_PATHS = "key long, start long, windows long, source long, source_start long"
_CUT = ("n_words long, n_removed long, kept_sha256 string, kept string, copies array<struct<start:long,value:long>>, "
        "marks array<struct<at:long,value:long>>")


def _rows(kind: int, part: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """Packed columns dealt by part."""
    found, count, cut = blocks(part, columns)
    cut += [[None] * len(found)] * (5 - len(cut))
    return pa.record_batch([pa.array([kind] * len(found), pa.int32()), pa.array(found.astype(np.int64)),
                            pa.array(count.astype(np.int64)), *(pa.array(c, pa.binary()) for c in cut)],
                           ["kind", "part", "n", *"abcde"])


def _edges(window: int, parts: int):
    """Edges of documents (key, id, text) as blocks: those still without a smaller source, and paths found on the way."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (small for whole in batches for small in slices(whole, "text", _BYTES)):
            ids = batch["id"].fill_null(_LAST).to_numpy(zero_copy_only=False)
            batch = batch.take(pa.array(np.argsort(ids, kind="stable")))
            ids, keys = np.sort(ids), batch["key"].to_numpy()
            words, rows = word_hashes(batch["text"], _LETTERS, fold=False)
            edges, first = window_hashes(words, rows, window)
            if not len(edges):
                continue
            # a hash of its own deals the edges, so that the part they meet in tells them apart as well
            part = (window_hashes(words, rows, window, seed=1)[0] % np.uint64(parts)).astype(np.int64)
            row = rows[first]
            at = first - np.searchsorted(rows, np.arange(len(ids)))[row]
            order = np.argsort(edges, kind="stable")
            new = np.ones(len(order), bool)
            new[1:] = edges[order[1:]] != edges[order[:-1]]
            source = np.empty_like(order)
            source[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            known = ids[row[source]] < ids[row]
            yield _rows(0, part[~known], [edges[~known].view(np.int64), ids[row[~known]], keys[row[~known]], at[~known]])
            if known.any():
                found = _compact(keys[row[known]], at[known], np.ones(known.sum(), np.int64),
                                 keys[row[source[known]]], at[source[known]])
                yield _rows(1, found[0] % parts, found)
    return run


def _compact(key: np.ndarray, start: np.ndarray, windows: np.ndarray, source: np.ndarray,
             source_start: np.ndarray) -> list[np.ndarray]:
    """Join paths that go on without a branch: in the document, and at the source as well."""
    order = np.lexsort((start, key))
    key, start, windows, source, source_start = (x[order] for x in (key, start, windows, source, source_start))
    head = np.ones(len(key), bool)
    head[1:] = ((key[1:] != key[:-1]) | (source[1:] != source[:-1]) | (start[1:] != start[:-1] + windows[:-1])
                | (source_start[1:] - source_start[:-1] != windows[:-1]))
    at = np.flatnonzero(head)
    return [key[at], start[at], np.add.reduceat(windows, at) if len(at) else windows, source[at], source_start[at]]


def _sources(parts: int):
    """First source of the edges that meet in a part, for every document with a greater id that holds them."""
    def run(table: pa.Table) -> pa.Table:
        out = []
        kinds = table["kind"].to_numpy()
        edge, ids, key, at = joined(table.filter(pa.array(kinds == 0)), list("abcd"))
        order = np.argsort(edge, kind="stable")
        same = edge[order[1:]] == edge[order[:-1]]
        order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
        if len(order):
            order = order[np.lexsort((at[order], key[order], ids[order], edge[order]))]
            new = np.ones(len(order), bool)
            new[1:] = edge[order[1:]] != edge[order[:-1]]
            source = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            later = ids[order] > ids[source]
            order, source = order[later], source[later]
            out.append(_rows(1, key[order] % parts, [key[order], at[order], np.ones(len(order), np.int64), key[source], at[source]]))
        done = table.filter(pa.array(kinds == 1))
        return pa.Table.from_batches([*out, *done.to_batches()], table.schema) if out else done
    return run


def _paths(table: pa.Table) -> pa.Table:
    """Paths of the documents of a part."""
    columns = joined(table, list("abcde"))
    order = np.lexsort((columns[2], columns[1], columns[0]))
    columns = [c[order] for c in columns]
    again = np.zeros(len(order), bool)  # rows that repeat a document send its edges again
    again[1:] = np.all([c[1:] == c[:-1] for c in columns[:3]], axis=0)
    return pa.table(_compact(*(c[~again] for c in columns)), ["key", "start", "windows", "source", "source_start"])


def repeated_paths(docs: DataFrame, window: int) -> DataFrame:
    """(key, start, windows, source, source_start) of passages of (key, id, text) that a document with a smaller id holds.

    A path of n windows covers n + ``window`` - 1 words from word ``start``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, -(-size // _PART_BYTES))
    edges = docs.mapInArrow(_edges(window, parts), _BLOCKS)
    found = edges.groupBy("part").applyInArrow(_sources(parts), _BLOCKS)
    return found.groupBy("part").applyInArrow(_paths, _PATHS)


def _pieces(data: bytes) -> Iterator[list[bytes]]:
    """Words of a text in lists of about a megabyte."""
    at = 0
    while at < len(data):
        end = at + _BLOCK
        while end < len(data) and data[end] not in _WHITE:
            end += 1
        yield data[at:end].split()
        at = end


def _cut(window: int, texts: bool):
    """Remove the paths of every text, and hash them and the places that other texts have as source."""
    def kept(data: bytes, gone: np.ndarray | None) -> tuple[int, str, str | None]:
        sha, n, out = hashlib.sha256(), 0, []
        gap = b""
        for words in _pieces(data):
            left = words if gone is None else list(compress(words, ~gone[n:n + len(words)]))
            n += len(words)
            if left:
                line = gap + b" ".join(left)
                gap = b" "
                sha.update(line)
                if texts:
                    out.append(line)
        return n, sha.hexdigest(), b"".join(out).decode() if texts else None

    def totals(text: pa.Array) -> np.ndarray:
        """Running totals over the words of one text, of hashes that :func:`_edges` does not use."""
        words, _ = word_hashes(text, _LETTERS, fold=False)
        total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words ^ np.uint64(977)) * _power_table(_BASE, len(words)), out=total[1:])
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inverse = pow(_BASE, -1, 1 << 64)
        for batch in (small for whole in batches for small in slices(whole, "text", _BYTES)):
            data, offsets = text_bytes(batch["text"], fold=False)
            rows = []
            for i, (paths, places) in enumerate(zip(batch["paths"].to_pylist(), batch["places"].to_pylist())):
                gone, copies, marks = None, [], []
                if paths or places:
                    total = totals(batch["text"].slice(i, 1))
                    gone = np.zeros(len(total) - 1, bool)
                    for path in paths or ():
                        a, b = path["start"], path["start"] + path["windows"] + window - 1
                        gone[a:b] = True
                        shift = path["source_start"] - a
                        power = pow(_BASE if shift >= 0 else inverse, abs(shift), 1 << 64)
                        copies.append({"start": a, "value": (int(total[b]) - int(total[a])) * power & _CHECK})
                    marks = [{"at": at, "value": int(total[at]) & _CHECK} for at in places or ()]
                n, sha, text = kept(data[offsets[i]:offsets[i + 1]].tobytes(), gone)
                rows.append((n, 0 if gone is None else int(gone.sum()), sha, text, copies, marks))
            fields = run.schema
            yield pa.record_batch([*(batch[c] for c in batch.schema.names[:-3]),
                                   *(pa.array([r[j] for r in rows], f.type) for j, f in enumerate(fields))],
                                  [*batch.schema.names[:-3], *(f.name for f in fields)])
    pair = [pa.list_(pa.struct([(name, pa.int64()), ("value", pa.int64())])) for name in ("start", "at")]
    run.schema = pa.schema([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()),
                            ("kept", pa.string()), ("copies", pair[0]), ("marks", pair[1])])
    return run


def _removed(docs: DataFrame, paths: DataFrame, window: int, texts: bool) -> DataFrame:
    """Documents without the words of their paths; a document's paths and source places are bounded by its length."""
    none = F.lit(None).cast("long")
    own = paths.select("key", F.struct("start", "windows", "source_start").alias("path"), none.alias("place"))
    places = paths.select(F.col("source").alias("key"), F.explode(F.array(
        "source_start", F.col("source_start") + F.col("windows") + (window - 1))).alias("place")).distinct()
    work = own.unionByName(places.select("key", F.lit(None).cast(own.schema["path"].dataType).alias("path"), "place")).groupBy(
        "key").agg(F.collect_list("path").alias("paths"), F.collect_list("place").alias("places"))
    return docs.join(work, "key", "left").select("key", "id", "text", "paths", "places").mapInArrow(
        _cut(window, texts), f"key long, id long, {_CUT}")


def _wrong(paths: DataFrame, found: DataFrame, window: int) -> DataFrame:
    """Paths whose words are not those at their source."""
    marks = found.select(F.col("key").alias("source"), F.inline("marks")).distinct()
    copies = found.select("key", F.inline("copies")).distinct().join(paths, ["key", "start"])
    ends = copies.withColumn("source_end", F.col("source_start") + F.col("windows") + (window - 1))
    first = marks.select("source", F.col("at").alias("source_start"), F.col("value").alias("before"))
    last = marks.select("source", F.col("at").alias("source_end"), F.col("value").alias("after"))
    return ends.join(first, ["source", "source_start"]).join(last, ["source", "source_end"]).where(
        F.pmod(F.col("after") - F.col("before"), F.lit(_CHECK + 1)) != F.col("value")).select("key", "start")


def remove_repeats(docs: DataFrame, key_col: str = "doc_id", text_col: str = "text", window: int = 13,
                   texts: bool = True) -> DataFrame:
    """Every document without the passages that a document with a smaller id holds.

    Words are runs of bytes other than ASCII white space.  A word goes if any
    ``window`` consecutive words around it also stand in a document with a
    smaller id; passages are judged on the whole input, not on what is left.
    Returns (``key_col``, n_words, n_removed, kept_sha256, kept), one row per
    row of ``docs``; ``kept`` is the text that is left, its words joined by one
    space, or null where ``texts`` is false.  A missing or empty text has no
    words.  Rows that share an id are no source of each other; rows without an
    id come after all others and are no source.
    """
    plain = docs.select(F.col(key_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # ids name the texts if no text lacks or shares one; they pack better than hashes
    shared = plain.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("id is null or n > 1")
    plain = plain.withColumn("key", F.col("id") if shared.isEmpty() else F.xxhash64("id", "text")).select("key", "id", "text")
    paths = cut_lineage(repeated_paths(plain, window))
    found = cut_lineage(_removed(plain, paths, window, texts))
    wrong = _wrong(paths, found, window)
    if not wrong.isEmpty():
        found = cut_lineage(_removed(plain, paths.join(wrong, ["key", "start"], "left_anti"), window, texts))
    return found.select(F.col("id").alias(key_col), "n_words", "n_removed", "kept_sha256", "kept")
