"""Text quality from an ensemble of short rules over text statistics.

Shallow trees are grown on labelled texts, and every path from a root becomes
a rule: a conjunction of bounds on statistics.  A logistic regression with a
lasso penalty weighs the rules and drops most of them.  What is left is
compiled to one Spark column, so scoring needs the statistics and no model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wheelyard.llm.words import slices, word_hashes
from wheelyard.session import cut_lineage

STATISTICS = ("chars", "word_length", "upper", "digit", "symbol", "bar", "space", "distinct_words", "distinct_lines",
              "line_words")
_BLOCK = 1 << 20
_KINDS = {"upper": range(65, 91), "digit": range(48, 58), "symbol": b"#$%&*+<=>@\\^_`{}~!", "bar": b"|/;", "space": b" \t\r\n"}


def _distinct_share(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((values, rows))
    v, r = values[order], rows[order]
    new = np.ones(len(v), bool)
    new[1:] = (v[1:] != v[:-1]) | (r[1:] != r[:-1])
    return np.bincount(r[new], minlength=n) / np.maximum(np.bincount(rows, minlength=n), 1)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Statistics of whole texts; null counts as empty, and shares of nothing are 0."""
    import pyarrow.compute as pc

    n = len(texts)
    raw = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), ""), pa.array([], pa.large_string())])
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[:n + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    size = np.diff(offsets)
    words, of = word_hashes(texts)
    n_words = np.bincount(of, minlength=n)
    out = {"chars": np.log1p(size)}
    kinds = np.zeros(256, np.uint8)
    for i, members in enumerate(_KINDS.values(), 1):
        kinds[list(members)] = i
    # a line is hashed by the sum of its bytes' hashes, weighted by their place in it
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1][size > 0], breaks[breaks + 1 < len(data)] + 1]))
    hashed, kind = np.zeros(len(starts), np.uint64), np.zeros(8 * n, np.int64)
    for a in range(0, len(data), _BLOCK):
        block = data[a:a + _BLOCK]
        b = a + len(block)
        row = np.repeat(np.arange(n), np.diff(np.clip(offsets, a, b)))
        kind += np.bincount(row * 8 + kinds[block], minlength=8 * n)
        lo, hi = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, b)
        at = np.maximum(starts[lo:hi], a)
        place = (np.arange(a, b) - np.repeat(starts[lo:hi], np.diff(at, append=b))).astype(np.uint64)
        hashed[lo:hi] += np.add.reduceat((block.astype(np.uint64) + np.uint64(1)) * (
            (place * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)), at - a)
    kind = kind.reshape(n, 8)
    for i, name in enumerate(_KINDS, 1):
        out[name] = kind[:, i] / np.maximum(size, 1)
    out["word_length"] = (size - kind[:, 3:6].sum(axis=1)) / np.maximum(n_words, 1)
    out["distinct_words"] = _distinct_share(words, of, n)
    of_line = np.searchsorted(offsets, starts, "right") - 1
    out["distinct_lines"] = _distinct_share(hashed, of_line, n)
    out["line_words"] = n_words / np.maximum(np.bincount(of_line, minlength=n), 1)
    return out


def with_statistics(docs: DataFrame, keep: list[Column], text_col: str) -> DataFrame:
    """The columns ``keep`` and the statistics of the whole text of every row."""
    rows = docs.select(*keep, F.col(text_col).alias("__text"))
    schema = rows.drop("__text").schema
    kept = schema.names[:]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                found = text_statistics(part["__text"])
                yield pa.RecordBatch.from_arrays(
                    [*(part[name] for name in kept), *(pa.array(found[s].astype(float)) for s in STATISTICS)],
                    [*kept, *STATISTICS])

    for name in STATISTICS:
        schema = schema.add(name, "double")
    return rows.mapInArrow(of_batches, schema)


Rule = tuple[tuple[str, str, float], ...]  # (statistic, "<=" or ">", bound), all of which must hold


def rules_of(forest_text: str) -> list[Rule]:
    """Every path from a root to an inner node or leaf of a printed forest, once."""
    rules, path = {}, []
    for line in forest_text.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if found:
            depth = len(found[1])
            path = [x for x in path if x[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3], float(found[4])))]
            rules[tuple(sorted(x for _, x in path))] = None
        elif line.lstrip().startswith("Tree"):
            path = []
    return list(rules)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and the intercept of their logistic score."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """Whether all bounds of a rule hold."""
    out = None
    for name, sign, bound in rule:
        test = F.col(name) <= bound if sign == "<=" else F.col(name) > bound
        out = test if out is None else out & test
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  sample_rows: int = 50_000, trees: int = 10, depth: int = 3, penalty: float = 0.0005) -> RuleEnsemble:
    """Fit the rules on about ``sample_rows`` labelled texts (all, if fewer), chosen by a hash of their id.

    Labels other than 0 and 1 are left out; an id with both counts as 0.  If
    all labels are equal, or no statistic tells them apart, the ensemble has no
    rule and gives the share of good texts.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where(
        "id is not null and label in (0, 1)").groupBy("id").agg(F.min("label").alias("label"))
    share = min(1.0, sample_rows / max(known.count(), 1))
    # the chosen ids are few and go to the texts, so that no text is moved
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)))
    some = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id")
    found = cut_lineage(with_statistics(some, [F.col("label")], "text").withColumn(
        "statistics", array_to_vector(F.array(*STATISTICS))))
    counts = found.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("good")).first()
    good = (counts["good"] or 0.0) * counts["n"]
    constant = RuleEnsemble([], float(np.log((good + 0.5) / (counts["n"] - good + 0.5))))
    if good in (0, counts["n"]):
        return constant
    forest = RandomForestClassifier(featuresCol="statistics", labelCol="label", numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="onethird", seed=5).fit(found)
    rules = rules_of(forest.toDebugString)
    if not rules:
        return constant
    # texts that fulfil the same rules are one weighted row
    held = found.groupBy("label", F.array(*[holds(r).cast("double") for r in rules]).alias("held")).agg(
        F.count(F.lit(1)).cast("double").alias("n"))
    lasso = LogisticRegression(featuresCol="rules", labelCol="label", weightCol="n", elasticNetParam=1.0, regParam=penalty,
                               standardization=False, maxIter=50).fit(
        cut_lineage(held.withColumn("rules", array_to_vector("held")).drop("held").coalesce(1)))
    weights = lasso.coefficients.toArray()
    return RuleEnsemble([(r, float(w)) for r, w in zip(rules, weights) if w], float(lasso.intercept))


def quality_scores(docs: DataFrame, model: RuleEnsemble, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, score) for the whole text of every row; null counts as an empty text."""
    return with_statistics(docs, [F.col(id_col).alias("__id")], text_col).select(
        F.col("__id").alias(id_col), model.score().alias("score"))


def drop_poor(docs: DataFrame, model: RuleEnsemble, least: float, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` whose quality score is at least ``least``, with all their columns."""
    return with_statistics(docs, [F.struct("*").alias("__row")], text_col).where(model.score() >= least).select("__row.*")
