"""Licence notices in texts, found by votes of word pairs on diagonals.

All word pairs of a text are joined to the places where licence templates hold
the same pair.  A pair votes for the diagonal (place in text minus place in
template), so the pairs of one notice meet on one diagonal.  Inserted or lost
words move a notice to a neighbouring diagonal; those are merged.  A span
counts when it covers enough of its template.  Short phrases have to stand
word for word: they need every vote of one diagonal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# a word: a run of digits, letters a-z and characters beyond ASCII
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words of a notice (two at least), its label, and whether it must stand word for word."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)
# opening words of common licence notices
NOTICES = (
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("cc", "this work is licensed under a creative commons attribution international license"),
)


def words_of(text: Column) -> Column:
    """The words of a whole text with A-Z lower-cased; none for null."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), 0)


def scan_licences(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES, id_col: str = "doc_id",
                  text_col: str = "text", coverage: float = 0.6, slack: int = 3) -> DataFrame:
    """Licence phrases and notices of every row's whole text.

    Returns (``id_col``, n_words, n_base, first_word, last_word, base_labels,
    labels, score).  ``n_base`` counts the places of exact phrases, and
    ``first_word`` and ``last_word`` are the smallest and largest of them,
    counted from 0 (null without any).  Label lists are distinct, sorted and
    joined by commas.  ``score`` is the covered share of the best template.
    Diagonals up to ``slack`` words apart belong to one span.

    A null text has no words.  Every row is a text of its own, also where rows
    share an id or have none.
    """
    spark = docs.sparkSession
    pairs = [(n, t.label, t.exact, len(w) - 1, i, w[i], w[i + 1])
             for n, t in enumerate(templates) for w in [t.text.split()] for i in range(len(w) - 1)]
    places = spark.createDataFrame(
        pairs, "template int, label string, exact boolean, length int, at int, t0 string, t1 string").withColumn(
        "hash", F.xxhash64("t0", "t1"))
    row = F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"))
    text = docs.select(row.alias("id"), words_of(F.col(text_col)).alias("words"))
    grams = text.select("id", F.size("words").alias("n_words"), F.posexplode_outer(
        F.arrays_zip(F.col("words").alias("w0"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("w1"))
    ).alias("pos", "gram")).select("id", "n_words", "pos", F.col("gram.w0").alias("w0"), F.col("gram.w1").alias("w1"))
    # the templates are an argument written out in code; one row of each text stays to report its words
    joined = grams.withColumn("hash", F.xxhash64("w0", "w1")).join(F.broadcast(places), "hash", "left")
    vote = F.coalesce((F.col("w0") == F.col("t0")) & (F.col("w1") == F.col("t1")), F.lit(False))
    votes = joined.withColumn("vote", vote).where(F.col("vote") | (F.coalesce("pos", F.lit(0)) == 0)).select(
        "id", "n_words", *[F.when(F.col("vote"), F.col(c)).alias(c) for c in ("template", "label", "exact", "length", "at", "pos")])

    # votes of one diagonal: each place of the template once
    diagonals = votes.groupBy("id", "template", "label", "exact", "length", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.max("n_words").alias("n_words"), F.collect_set("at").alias("at"), F.min("pos").alias("start"))
    along = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack), F.lit(True))
    spans = diagonals.withColumn("new", apart.cast("int")).withColumn("span", F.sum("new").over(along)).groupBy(
        "id", "template", "label", "exact", "length", "span").agg(
        F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"), F.min("start").alias("start"))
    share = F.size("at") / F.col("length")
    found = spans.withColumn("share", F.coalesce(share, F.lit(0.0))).withColumn(
        "holds", F.coalesce(F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= coverage), F.lit(False)))
    base = F.col("holds") & F.col("exact")

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(of, F.col("label")))), ",")

    scanned = found.groupBy("id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("holds")).alias("labels"),
        F.max(F.when(F.col("holds"), F.col("share")).otherwise(0.0)).alias("score"))
    return scanned.select(F.col("id.id").alias(id_col), *scanned.columns[1:])
