"""From raw documents to shards for training: quality, near-duplicates, benchmark leaks, mixture, sharding.

Every stage takes (session, documents, folder of tables) and returns the
documents it keeps; the last adds their shard and place.  The result of a stage
is written to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wheelyard.llm import queries as settings
from wheelyard.llm.decontaminate import benchmark_leaks
from wheelyard.llm.mixture import mix_sources
from wheelyard.llm.near_duplicates import near_duplicates
from wheelyard.llm.quality import drop_poor
from wheelyard.llm.shards import shard_by_metadata
from wheelyard.session import cut_lineage


def _key() -> Column:
    """Key of a document from its id and text: rows that share an id, or have none, are told apart by their texts."""
    return F.xxhash64("doc_id", "text")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return drop_poor(docs, settings.quality_model(spark, docs, folder), settings.GOOD)


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every class of near-duplicates.

    Of rows that repeat an id and text one stays.  A document without an id stays only if its class has none with one.
    """
    keyed = docs.withColumn("__key", _key())
    found = cut_lineage(near_duplicates(keyed, "__key"))
    linked = found.where("n_links > 0").select("__key", "class_id").distinct()
    first = linked.join(keyed.select("__key", "doc_id"), "__key").groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("bare"), "doc_id", "__key")).alias("first")).select("first.__key")
    kept = keyed.join(linked.join(first, "__key", "left_anti").select("__key"), "__key", "left_anti")
    repeated = found.groupBy("__key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__key")
    once = kept.join(repeated, "__key", "left_semi").dropDuplicates(["__key"])
    return kept.join(repeated, "__key", "left_anti").unionByName(once).select(docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = docs.withColumn("__key", _key())
    leaks = benchmark_leaks(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), "__key").select("__key").distinct()
    return keyed.join(leaks, "__key", "left_anti").select(docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the source mixture, each row at most once.

    Rows without an id, and different texts under one id, are documents of their own.
    """
    keyed = docs.withColumn("__key", _key())
    chosen = mix_sources(keyed, settings.source_tree(), settings.WEIGHTS, share=0.8, epochs=1, id_col="__key").groupBy(
        "__key").agg(F.count(F.lit(1)).alias("__n"))
    # of rows that repeat an id and text as many stay as were chosen
    turn = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return keyed.join(chosen, "__key").withColumn("__turn", turn).where("__turn <= __n").select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row with its ``shard`` and its place in it, ``slot``; columns of these names are replaced."""
    docs = docs.drop("shard", "slot")
    places = shard_by_metadata(docs, settings.shard_dimensions(), shards=8)
    key = F.xxhash64("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    of_key = places.groupBy(F.xxhash64("doc_id", "text_crc32").alias("__key")).agg(
        F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("__places"))
    placed = docs.withColumn("__key", key).join(of_key, "__key")
    # rows that repeat an id and text take the places of their key in turn
    turn = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    alone = placed.where(F.size("__places") == 1).withColumn("__turn", F.lit(1))
    several = placed.where(F.size("__places") > 1).withColumn("__turn", turn)
    return alone.unionByName(several).withColumn("__place", F.element_at("__places", F.col("__turn"))).select(
        *docs.columns, "__place.shard", "__place.slot")


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each_class),
    ("benchmark decontamination", without_leaks),
    ("mixing sources", mixture),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
