"""Sheet labels tested against a table of patterns of any size, and keys proposed for labels that no pattern knows.

Few patterns become literals of one scan.  Many are indexed: a pattern is filed
under a rare three-letter piece of the text that every match must hold, so a
label is only tested with the patterns filed under its own pieces.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wheelyard.functions.dims import bounded_broadcast
from wheelyard.session import cut_lineage

LITERAL_RULES = 200  # patterns that one scan tests without an index
_KNOWN_FORMS = 2000  # recognised labels that an unknown one is compared with at a time

# a quoted literal, an escape, a character class, a group opening or closing, or any one character; each with its quantifier
_PIECE = re.compile(r"(\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|.)([*?+]|\{\d*,?\d*\})?", re.S)


def required_text(pattern: str) -> str:
    """The longest text that every match of a regular expression holds, as far as a simple reading of it tells.

    Groups, classes and optional characters end a text; alternatives outside
    groups, quoting, nested classes and extended flags give no text at all.
    """
    if re.search(r"\\[QEcxupP0]|\(\?[a-zA-Z]*[xuU]|\[[^\]]*(\[|&&)", pattern):
        return ""
    best, text, depth = "", "", 0
    for piece, times in _PIECE.findall(pattern):
        if piece == "|" and not depth:
            return ""
        depth += (piece == "(") - (piece == ")")
        literal = piece[-1] if len(piece) == 1 and piece not in ".^$()|" or re.fullmatch(r"\\[^a-zA-Z0-9]", piece) else ""
        if depth or not literal or times[:1] in ("*", "?", "{"):
            text = ""
        else:
            text += literal
            best = max(best, text, key=len)
            if times:
                text = ""
    return best


@F.pandas_udf(StringType())
def _required(patterns: pd.Series) -> pd.Series:
    return patterns.map(required_text)


def _pieces(text: str) -> Column:
    return F.expr(f"CASE WHEN length({text}) < 3 THEN array() ELSE "
                  f"array_distinct(transform(sequence(1, length({text}) - 2), i -> substr({text}, i, 3))) END")


def rule_matches(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """(a, initial): every distinct label ``a`` with each distinct pattern ``initial`` that it matches."""
    labels = cut_lineage(labels.select("a", F.lower("a").alias("low")).where("a is not null").distinct())
    needs = cut_lineage(rules.select("initial").where("initial is not null").distinct().select(
        "initial", F.lower(_required("initial")).alias("needs")))
    filed = labels.select("a", "low", F.explode(_pieces("low")).alias("piece"))
    common = filed.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    rarest = needs.select("initial", "needs", F.explode(_pieces("needs")).alias("piece")).join(common, "piece", "left").groupBy(
        "initial", "needs").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "piece"))["piece"].alias("piece"))
    found = filed.join(rarest, "piece").where(F.contains("low", "needs")).where("a rlike initial").select("a", "initial")
    # a pattern without such a text may match anything
    anywhere = bounded_broadcast(needs.where("length(needs) < 3").select("initial"))
    return found.unionByName(labels.select("a").join(anywhere, F.expr("a rlike initial")))


def label_classify(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Every sheet row with the key of each rule (key, initial) whose pattern its label matches (NULL key if none).

    Rules may share a key or a pattern; each gives a row of its own.
    """
    some = rules.select("key", "initial").limit(LITERAL_RULES + 1).collect()
    if len(some) <= LITERAL_RULES:
        hits = [F.when(F.col("a").rlike(r["initial"]), F.array(F.lit(r["key"]))) for r in some if r["initial"] is not None]
        found = F.flatten(F.filter(F.array(*hits), lambda x: x.isNotNull())) if hits else F.array().cast("array<string>")
        return cells.select("source_file", "id", "a", F.explode_outer(found).alias("key"))
    keys = rule_matches(cells, rules).join(rules.select("key", "initial"), "initial").groupBy("a").agg(F.collect_list("key").alias("keys"))
    return cells.select("source_file", "id", "a").join(keys, "a", "left").select("source_file", "id", "a", F.explode_outer("keys").alias("key"))


def label_form(label: Column) -> Column:
    """A label in lower case, trimmed, with single spaces and ``#`` for every run of digits."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(label), r"\s+", " "), "[0-9]+", "#"))


def label_suggestions(cells: DataFrame, rules: DataFrame) -> DataFrame:
    """Forms of labels that no pattern recognises, with the key of the most similar recognised form.

    Similarity is the number of single characters to insert, delete or
    replace; equally near forms give the smallest key.
    """
    known = label_classify(cells.where(F.col("a").rlike(r"\S")), rules).groupBy("source_file", "id", "a").agg(
        F.min("key").alias("key"), F.count(F.lit(1)).alias("n"))
    forms = cut_lineage(known.groupBy(label_form(F.col("a")).alias("label"), "source_file").agg(
        F.min("key").alias("key"), F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("unknown")))
    unknown = forms.where("unknown is not null").groupBy("label").agg(
        F.sum("unknown").alias("occurrences"), F.count(F.lit(1)).alias("files"))
    recognised = forms.where("key is not null").groupBy("label").agg(F.min("key").alias("key"))
    # recognised forms come in blocks; a comparison stops where it can't beat the best one so far
    blocks = -(-recognised.count() // _KNOWN_FORMS)
    if not blocks:
        return unknown.select("label", "occurrences", "files", F.lit(None).cast("int").alias("distance"),
                              F.lit(None).cast("string").alias("key"))
    known_forms = recognised.groupBy(F.pmod(F.xxhash64("label"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct(F.col("label").alias("form"), "key")).alias("known"))
    nearest = F.expr("""aggregate(known, named_struct('distance', 2147483646, 'key', ''), (best, k) ->
        aggregate(array(levenshtein(label, k.form, best.distance)), best, (b, d) ->
            CASE WHEN d < 0 THEN b ELSE least(b, named_struct('distance', d, 'key', k.key)) END))""")
    return unknown.join(F.broadcast(known_forms)).select("label", "occurrences", "files", nearest.alias("best")).groupBy(
        "label", "occurrences", "files").agg(F.min("best").alias("best")).select("label", "occurrences", "files", "best.distance", "best.key")
