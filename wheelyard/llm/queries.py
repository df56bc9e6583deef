"""Named jobs over a folder of corpus tables: (session, folder) -> DataFrame.

The settings here are the ones used in production; the operators take others.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelyard.llm.archives import read_archives, write_archives
from wheelyard.llm.chat import conversation_digests, format_conversations, reply_chain
from wheelyard.llm.decontaminate import benchmark_leaks
from wheelyard.llm.languages import identify_languages, learn_languages
from wheelyard.llm.licences import scan_licences
from wheelyard.llm.mixture import mix_sources
from wheelyard.llm.near_duplicates import near_duplicates
from wheelyard.llm.neighbours import nearest_neighbours
from wheelyard.llm.quality import RuleEnsemble, learn_quality, quality_scores
from wheelyard.llm.repeats import remove_repeats
from wheelyard.llm.search import rank_documents
from wheelyard.llm.shards import shard_by_metadata
from wheelyard.session import ensure_checkpoint_dir

GOOD = 0.3  # texts with a lower quality score are rejected

# target weights in the tree of sources; branches that are not named weigh 1
WEIGHTS = {("crawled",): 0.6, ("edited",): 0.4, ("crawled", "en"): 3.0, ("edited", "en"): 3.0}


def source_tree() -> dict[str, Column]:
    """Levels of the tree of sources: collections 0 to 9 were crawled, the others are edited."""
    number = F.regexp_extract("source", r"(\d+)$", 1).try_cast("int")
    return {"domain": F.when(number < 10, "crawled").otherwise("edited"), "lang": F.col("lang"), "source": F.col("source")}


def shard_dimensions() -> dict[str, Column]:
    """Bytes of a text, and how many of them write characters beyond ASCII."""
    return {"bytes": F.octet_length("text"), "script": F.octet_length("text") - F.length("text")}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of a mixture of 80 % of all tokens, with up to four epochs of a source."""
    return mix_sources(_read(spark, folder, "documents"), source_tree(), WEIGHTS, share=0.8, epochs=4)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _read(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to compressed WARC archives, and what a reader finds there."""
    archives = os.path.join(ensure_checkpoint_dir(spark), f"archives-{uuid.uuid4().hex}")
    write_archives(_read(spark, folder, "pages"), archives)
    return read_archives(spark, archives, payloads=False)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(_read(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order."""
    return benchmark_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def conversation_round_trip(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, and digests of what is read back from the formatted texts."""
    return conversation_digests(format_conversations(reply_chain(conversations)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = _read(spark, folder, "documents")
    held_out = _fold(4) == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> RuleEnsemble:
    """Rules learnt from the labelled documents, a fifth of which is held out for testing."""
    return learn_quality(docs, _read(spark, folder, "labels").where(_fold(5) != 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents")
    found = quality_scores(docs, quality_model(spark, docs, folder))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates and number of links of every document."""
    return near_duplicates(_read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes over text length and script."""
    found = shard_by_metadata(_read(spark, folder, "documents"), shard_dimensions(), shards=8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that an earlier document holds."""
    return remove_repeats(_read(spark, folder, "documents"), texts=False).drop("kept")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that are most like each benchmark item, to find sources of leaks."""
    return rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=20)
