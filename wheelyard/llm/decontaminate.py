"""Benchmark passages in training texts, found by greedy string tiling.

A text leaks a benchmark item when tiles cover enough of the item's words.  A
tile is a run of at least five words that text and item share; each word lies
in one tile at most, and the order of the tiles does not matter, so reordered
passages are caught.

Texts and items meet in a join on their five-word seeds.  A Bloom filter of
fixed size keeps seeds that no item holds out of the shuffle; the join itself
is exact, so a benchmark too large for the filter costs time and no results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wheelyard.llm.words import comparable, lists, shingles, slices, word_hashes
from wheelyard.session import cut_lineage

FILTER_BITS = 22  # the filter has 2 ** 22 bits: half a megabyte


def _item_words(k: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                words, rows = word_hashes(part["text"])
                long = np.bincount(rows, minlength=n) >= k  # shorter items have no seed
                kept = long[rows]
                words, rows = words[kept], rows[kept]
                yield pa.RecordBatch.from_arrays(
                    [part["item"], lists(words, rows, n), lists(*shingles(words, rows, n, k), n)],
                    ["item", "words", "seeds"])
    return of_batches


def _filter(seeds: DataFrame) -> np.ndarray:
    """Bloom filter of two bits for each seed; at most 2 ** (FILTER_BITS - 6) rows reach the driver."""
    bits = F.explode(F.array(*[F.shiftrightunsigned(F.col("seed"), s).bitwiseAND((1 << FILTER_BITS) - 1)
                               for s in (0, 32)]))
    cells = seeds.select(bits.alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("set"))
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for cell in cells.collect():
        out[cell["cell"]] = cell["set"]
    return out.view(np.uint64)


def _inside(seeds: np.ndarray, known: np.ndarray) -> np.ndarray:
    hit = np.ones(len(seeds), bool)
    for shift in (0, 32):
        bit = (seeds >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
        hit &= (known[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
    return hit


def _suspects(k: int, known: np.ndarray):
    """Texts that hold a seed of the filter: the seeds, and the words under them with their places."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = part.num_rows
                words, rows = word_hashes(part["text"])
                long = (np.bincount(rows, minlength=n) >= k)[rows]
                words, rows = words[long], rows[long]
                found, of = shingles(words, rows, n, k)
                hit = _inside(found, known)
                if not hit.any():
                    continue
                start = np.flatnonzero(rows[:len(rows) - k + 1] == rows[k - 1:])[hit]  # first word of each seed
                under = np.zeros(len(words), bool)
                for j in range(k):
                    under[start + j] = True
                some = np.unique(of[hit])
                row = np.searchsorted(some, of[hit])
                place = np.flatnonzero(under)
                by = np.searchsorted(some, rows[place])
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(some)), lists(found[hit], row, len(some)),
                     lists(words[place], by, len(some)), lists(place.astype(np.uint64), by, len(some))],
                    ["id", "seeds", "words", "places"])
    return of_batches


def greedy_tiles(item: np.ndarray, text: np.ndarray, places: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(place in item, place in text, words) of the tiles: the longest common run of free words first.

    Windows of ``least`` words are hashed by a rolling sum over text and item
    (Karp-Rabin); equal windows are extended word by word.  ``places`` are the
    positions of the text's words; a gap ends a run.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles: list[tuple[int, int, int]] = []

    def windows(words: np.ndarray) -> np.ndarray:
        power = np.multiply.accumulate(np.full(least, 0x9E3779B97F4A7C15, np.uint64))
        return sum((words[j:len(words) - least + 1 + j] * power[j] for j in range(least)), np.uint64(0))

    if len(item) < least or len(text) < least:
        return tiles
    at = defaultdict(list)
    for i, h in enumerate(windows(item).tolist()):
        at[h].append(i)
    runs_on = np.append(np.diff(places) == 1, False)
    starts = [(i, t) for t, h in enumerate(windows(text).tolist()) if h in at for i in at[h]]
    while starts:
        matches, ends = [], {}
        for i, t in starts:
            if ends.get(i - t, -1) > t:  # inside the run that began earlier on this diagonal
                continue
            n = 0
            while (i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]
                   and free_item[i + n] and free_text[t + n]):
                n += 1
                if not runs_on[t + n - 1]:
                    break
            if n >= least:
                matches.append((-n, i, t))
                ends[i - t] = t + n - least + 1
        if not matches:
            break
        longest = min(matches)[0]
        for n, i, t in sorted(matches):
            if n != longest:
                break
            if free_item[i:i - n].all() and free_text[t:t - n].all():
                free_item[i:i - n] = free_text[t:t - n] = False
                tiles.append((i, t, -n))
        starts = [(i, t) for i, t in starts if free_item[i:i + least].all() and free_text[t:t + least].all()]
    return tiles


def _tile(k: int, coverage: float):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for r in range(batch.num_rows):
                item, text, places = (batch[c][r].values.to_numpy() for c in ("item_words", "words", "places"))
                tiles = greedy_tiles(item.view(np.uint64), text.view(np.uint64), places, k)
                share = sum(n for _, _, n in tiles) / len(item)
                if share >= coverage:
                    kept.append((batch["id"][r].as_py(), batch["item"][r].as_py(), share, len(tiles),
                                 int(min(places[t] for _, t, _ in tiles))))
            if kept:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*kept), (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int64()))],
                    ["id", "item", "coverage", "tiles", "place"])
    return of_batches


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", k: int = 5,
                    coverage: float = 0.5) -> DataFrame:
    """Texts that hold a benchmark item: (``id_col``, ``item_col``, coverage, tiles).

    ``coverage`` is the share of the item's words that tiles of at least ``k``
    words cover; pairs below the threshold are left out.  Words are compared
    without case and punctuation.  Items with fewer than ``k`` words, and null
    or empty texts, match nothing.  Repeated rows count once; rows without an
    id, and items without one, take no part.
    """
    item = cut_lineage(items.select(F.col(item_col).cast("long").alias("item"), comparable(F.col(item_text_col)).alias("text"))
                       .where("item is not null").distinct()
                       .mapInArrow(_item_words(k), "item long, words array<long>, seeds array<long>")
                       .where(F.size("words") > 0))
    seeds = item.select("item", F.size("words").alias("n"), F.explode("seeds").alias("seed"))
    suspects = cut_lineage(
        docs.select(F.col(id_col).cast("long").alias("id"), comparable(F.col(text_col)).alias("text")).where("id is not null")
        .mapInArrow(_suspects(k, _filter(seeds)), "id long, seeds array<long>, words array<long>, places array<long>"))
    shared = suspects.select("id", F.explode(F.array_distinct("seeds")).alias("seed")).join(seeds, "seed")
    # each seed of the item covers at most k of its words: fewer seeds than this can't reach the coverage
    pairs = shared.groupBy("id", "item").agg(F.count(F.lit(1)).alias("hits"), F.max("n").alias("n")).where(
        F.col("hits") * k >= F.col("n") * coverage).select("id", "item")
    tiled = pairs.join(item.select("item", F.col("words").alias("item_words")), "item").join(
        suspects.select("id", "words", "places"), "id").mapInArrow(
        _tile(k, coverage), "id long, item long, coverage double, tiles int, place long")
    return tiled.groupBy("id", "item").agg(F.max(F.struct("coverage", "tiles")).alias("best")).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.coverage", "best.tiles")
