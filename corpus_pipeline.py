"""Turn a document table into a training corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, tables_dir)``, works on everything that the stage before kept, and
returns a DataFrame.  ``run`` writes each stage's result as Parquet to the shared checkpoint folder
and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, mixing, quality, sharding, simhash
from tillroll.llm.frames import free_name, store, word_count
from tillroll.llm.jobs import SHARD_TREE
from tillroll.session import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    return quality.keep_trusted_like(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words=3, reach=3)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixing.mix(docs, mixing.cycled_weights(docs), word_count(F.col("text")))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the number of the shard that they belong to."""
    return sharding.assign_shards(docs, SHARD_TREE, shard=free_name(docs, "shard"))


STAGES = [
    ("quality classifier", filter_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("mixing sources", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), "corpus")
    return docs
