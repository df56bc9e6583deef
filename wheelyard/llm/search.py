"""Ranked search for many queries over all documents, without random access (NRA).

Each task turns its documents into posting lists sorted by impact, the share of
a term in a document's score, and reads all lists of a query in step.  What has
been read is a document's lowest possible score; the impacts that the lists have
come to bound what its other terms may still add.  Reading goes on until no
document that could be among the best has an open score, so ranks, ties and
scores are exact.  The best of all tasks are merged.

A term is a run of ASCII letters, digits and non-ASCII characters; A-Z equal
a-z.  With N documents that hold a term, L terms in them and n terms in one, a
term that df documents hold, tf times this one, adds w * (10^9 tf div (1000 tf + 12 m))
where w = floor(1000 ln((2N + 2) / (2df + 1))) and m = 75 + 25 n N div L.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelyard.llm.words import lists, slices, word_hashes
from wheelyard.session import cut_lineage

_QUERY_BYTES = 4 << 20  # text of the queries that are searched together
_SHARD = 1 << 16  # documents whose posting lists are held together
_STEP = 1024  # postings read of each list at first; each later read is twice as long
_LAST = (1 << 63) - 1  # stands for a missing id


def _term_counts(vocabulary: np.ndarray):
    """Number of terms of every document, and how often it holds each term of a vocabulary of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (small for whole in batches for small in slices(whole, "text")):
            words, rows = word_hashes(batch["text"])
            n = np.bincount(rows, minlength=batch.num_rows)
            term = np.searchsorted(vocabulary, words)
            term[term == len(vocabulary)] = 0
            held = vocabulary[term] == words
            pair, tf = np.unique(rows[held] * len(vocabulary) + term[held], return_counts=True)
            row, term = np.divmod(pair, len(vocabulary))
            yield pa.record_batch([batch["id"], pa.array(n), lists(term, row, batch.num_rows), lists(tf, row, batch.num_rows)],
                                  ["id", "n", "terms", "tfs"])
    return run


def _document_counts(n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(n_terms, np.int64)
        for batch in batches:
            df += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        some = np.flatnonzero(df)
        yield pa.record_batch([pa.array(some), pa.array(df[some])], ["term", "df"])
    return run


def _best_of_lists(postings: list[tuple[np.ndarray, np.ndarray]], n: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents 0 to n - 1 that can be among the ``k`` best, and their scores.

    ``postings`` has each term's documents and impacts, greatest impact first;
    scores under ``floor`` are of no interest.
    """
    lower, read, step = np.zeros(n, np.int64), 0, _STEP
    while True:
        left, bounds = np.zeros(n, np.int64), 0
        for docs, impacts in postings:
            lower[docs[read:read + step]] += impacts[read:read + step]
            if read + step < len(docs):  # a document not met in this list may still get as much as the next posting
                bounds += int(impacts[read + step])
                left[docs[:read + step]] -= impacts[read + step]
        left += bounds
        kth = max(floor, int(np.partition(lower, n - k)[n - k])) if n >= k else floor
        hopeful = lower + left >= max(kth, 1)
        if not (left[hopeful] > 0).any():
            found = np.flatnonzero(hopeful)
            return found, lower[found]
        read, step = read + step, step * 2


def _search(queries: list[tuple[np.ndarray, np.ndarray]], item_ids: pa.Array, weights: np.ndarray,
            n_docs: int, n_terms: int, k: int):
    """The ``k`` best documents of a task for every query, a pair of terms and their repeats."""
    def shard(batch: pa.Table, best: list) -> None:
        n = batch.num_rows
        ids = batch["id"].fill_null(_LAST).to_numpy()
        m = 75 + 25 * batch["n"].to_numpy() * n_docs // max(n_terms, 1)
        terms, tf = (batch[c].combine_chunks().flatten().to_numpy() for c in ("terms", "tfs"))
        doc = np.repeat(np.arange(n), batch["terms"].combine_chunks().value_lengths().to_numpy())
        impact = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
        order = np.lexsort((-impact, terms))
        doc, impact = doc[order], impact[order]
        start = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        for i, (wanted, repeats) in enumerate(queries):
            postings = [(doc[start[t]:start[t + 1]], impact[start[t]:start[t + 1]] * r)
                        for t, r in zip(wanted, repeats) if start[t] < start[t + 1]]
            old_ids, old_scores = best[i]
            found, scores = _best_of_lists(postings, n, k, int(old_scores[-1]) if len(old_scores) == k else 0)
            new_ids, scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
            first = np.lexsort((new_ids, -scores))[:k]
            best[i] = new_ids[first], scores[first]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= _SHARD:
                shard(pa.Table.from_batches(held), best)
                held, n = [], 0
        if n:
            shard(pa.Table.from_batches(held), best)
        item = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids = np.concatenate([ids for ids, _ in best])
        yield pa.record_batch([item_ids.take(pa.array(item)), pa.array(ids, mask=ids == _LAST),
                               pa.array(np.concatenate([scores for _, scores in best]))], ["item", "id", "score"])
    return run


def rank_documents(docs: DataFrame, items: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item: (``item_col``, rank, ``key_col``, score).

    Equal scores follow the smaller id; documents without an id come last among
    them.  Repeated rows of ``items`` count once, and texts that share an item's id
    are one query.  Items and documents without text have no terms and no results.
    The queries are searched in blocks of about 4 MB of text, each in one pass.
    """
    plain = docs.select(F.col(key_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null").distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // _QUERY_BYTES) or 1
    item_type = items.schema[item_col].dataType
    found = None
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).groupBy("item").agg(
            F.concat_ws(" ", F.sort_array(F.collect_list("text"))).alias("text")).toArrow()
        best = _search_block(plain, part, item_type.simpleString(), k)
        found = best if found is None else found.unionByName(best)
    order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    # two steps, so that no task gets an item's best of all tasks at once
    dealt = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("item", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy(*order))).where(F.col("rank") <= k)
    return dealt.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(
        F.col("rank") <= k).select(F.col("item").alias(item_col), "rank", F.col("id").alias(key_col), "score")


def _search_block(plain: DataFrame, items: pa.Table, item_type: str, k: int) -> DataFrame:
    words, rows = word_hashes(items["text"].combine_chunks())
    vocabulary, terms = np.unique(words, return_inverse=True)
    result = f"item {item_type}, id long, score long"
    if not len(vocabulary):
        return plain.sparkSession.createDataFrame([], result)
    queries = [np.unique(terms[rows == i], return_counts=True) for i in range(items.num_rows)]
    counts = cut_lineage(plain.mapInArrow(_term_counts(vocabulary), "id long, n long, terms array<long>, tfs array<long>"))
    total = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for r in counts.select("terms").mapInArrow(_document_counts(len(df)), "term long, df long").groupBy("term").agg(
            F.sum("df").alias("df")).collect():  # one row per term of the block of queries
        df[r["term"]] = r["df"]
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * int(n) + 1))) for n in df], np.int64)
    return counts.mapInArrow(_search(queries, items["item"].combine_chunks(), weights, total["docs"], total["terms"], k), result)
