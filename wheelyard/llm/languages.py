"""Language identification with Bloom filters that answer for all languages at once.

The filter is bit-sliced: each of its cells holds one bit for every language,
so a look-up of a character n-gram returns the set of languages that use it.
A text is decided by the number of its n-grams that each language knows, after
the look-ups that a language would answer by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wheelyard.llm.words import mix, slices, text_bytes

N = 4  # bytes in an n-gram
CELLS = 1 << 18
_BLOCK = 1 << 20
# one byte for everything that is no letter, so that an n-gram can mark where a word begins or ends
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_FOLDED = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(n-gram, row) of every place that holds a letter, in blocks."""
    data, offsets = text_bytes(texts)
    a, end = int(offsets[0]), int(offsets[-1])
    while a < end:
        b = min(end, a + _BLOCK)
        folded = np.full(b - a + N, 32, np.uint32)
        upto = min(end, b + N)
        folded[:upto - a] = _FOLDED[data[a:upto]]
        gram = sum(folded[j:b - a + j] << np.uint32(8 * j) for j in range(N))
        ends = np.clip(offsets, a, b)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
        keep = gram != 0x20202020
        for j in range(1, N):  # n-grams that would run into the next text
            over = offsets[1:-1] - j - a
            keep[over[(over >= 0) & (over < b - a)]] = False
        keep[max(0, end - N + 1 - a):] = False
        yield gram[keep], row[keep]
        a = b


def _cells(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of an n-gram."""
    h = mix(gram.astype(np.uint64))
    return (h & np.uint64(CELLS - 1)).view(np.int64), ((h >> np.uint64(32)) & np.uint64(CELLS - 1)).view(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """Cells with one bit per language, and how often each language answers by chance.

    ``cells`` has a row of 64-bit words for every 64 languages.
    """

    languages: list[str]
    cells: np.ndarray
    by_chance: np.ndarray
    coverage: np.ndarray

    @classmethod
    def of(cls, profiles: dict[str, dict[int, int]]) -> LanguageFilter:
        """From the n-grams of each language, with their counts as share of 2 ** 32 of its text."""
        languages = sorted(profiles)
        cells = np.zeros((-(-len(languages) // 64), CELLS), np.uint64)
        for i, language in enumerate(languages):
            for at in _cells(np.array(list(profiles[language]), np.uint32)):
                cells[i // 64][at] |= np.uint64(1 << i % 64)
        filled = np.array([((cells[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
        shares = np.array([sum(profiles[x].values()) / 2 ** 32 for x in languages])
        return cls(languages, cells, filled ** 2, np.maximum(shares, 1e-9))

    def decide(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (share of the winner among all languages) of each text."""
        n = len(texts)
        if not self.languages:
            return ["und"] * n, np.zeros(n)
        known, total = np.zeros((n, len(self.languages))), np.zeros(n)
        for gram, row in _grams(texts):
            a, b = _cells(gram)
            both = [word[a] & word[b] for word in self.cells]
            start = np.flatnonzero(np.diff(row, prepend=-1))
            if len(start):
                total[row[start]] += np.diff(start, append=len(row))
                for i in range(len(self.languages)):
                    answers = (both[i // 64] >> np.uint64(i % 64)) & np.uint64(1)
                    known[row[start], i] += np.add.reduceat(answers, start)
        true = np.maximum(known - total[:, None] * self.by_chance, 0) / (1 - self.by_chance) / self.coverage
        best = true.argmax(axis=1)
        every = true.sum(axis=1)
        score = np.divide(true.max(axis=1), every, out=np.full(n, 1 / len(self.languages)), where=every > 0)
        return [self.languages[i] for i in best], score


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts of each language in a batch."""
    for batch in batches:
        for part in slices(batch, "text"):
            language, code = np.unique(part["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
            for gram, row in _grams(part["text"]):
                both, count = np.unique((code[row].astype(np.uint64) << np.uint64(32)) | gram, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(language[(both >> np.uint64(32)).astype(int)]),
                     pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(count)], ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample_rows: int = 20_000, grams: int = 2000) -> LanguageFilter:
    """Filter with the ``grams`` most frequent n-grams of each language.

    It learns from about ``sample_rows`` rows of each language (all, if
    fewer), chosen by a hash of the text.  Rows without a text or language are
    left out; without any other the model knows no language and answers ``und``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageFilter.of({})
    share = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, sample_rows / n)))])
    some = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    counts = some.mapInArrow(_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= grams)
    profiles: dict[str, dict[int, int]] = {}
    for r in top.collect():  # at most `grams` rows for each language
        profiles.setdefault(r["lang"], {})[r["gram"]] = int(r["n"] / totals[r["lang"]] * 2 ** 32)
    return LanguageFilter.of(profiles)


def identify_languages(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Language and score of every row: (``id_col``, lang_pred, score).

    The whole text counts.  A text that is null or has no letter gives ``und``
    and score 0.  The score is the share of the winner, from 0 to 1.
    """
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                language, score = model.decide(part["text"])
                yield pa.RecordBatch.from_arrays([part["id"], part["lettered"], pa.array(language, pa.string()), pa.array(score)],
                                                 ["id", "lettered", "lang", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(decide, f"id {kind}, lettered boolean, lang string, score double")
    return found.select(F.col("id").alias(id_col), F.when(F.col("lettered"), F.col("lang")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
