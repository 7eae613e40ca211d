"""Exact duplicates by chunk recipes: long texts are compared as short lists of identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, row_identity, store

#: A chunk ends at the first sentence mark after 1,024 characters, or after 4,096 without one.
#: Where it ends depends only on the text near it, so an insertion changes few chunks.
CHUNK = r"(?s).{1024,4095}?[.!?。]|.{1,4096}"

#: White space that doesn't count when texts are compared.
BLANKS = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space; empty for null."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return F.coalesce(text, F.lit(""))


def _digest(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def chunk_store(docs: DataFrame, text: str = "text", identify=_digest) -> DataFrame:
    """Each distinct chunk of the texts once: ``chunk_id``, ``chunk``."""
    chunks = docs.select(F.explode(F.regexp_extract_all(without_blanks(F.col(text)), F.lit(CHUNK), F.lit(0))).alias("chunk"))
    return chunks.select(identify(F.col("chunk")).alias("chunk_id"), "chunk").distinct()


def recipes(docs: DataFrame, text: str = "text", recipe: str = "recipe", identify=_digest) -> DataFrame:
    """``docs`` with the ordered chunk identifiers of each text; an empty list for empty texts.

    Each distinct chunk is moved once to check that its identifier stands for one content.
    An identifier shared by two contents raises an error, as equal recipes would then no
    longer prove equal texts.
    """
    clash = chunk_store(docs, text, identify).groupBy("chunk_id").count().where("count > 1").limit(1)
    if not clash.isEmpty():
        raise ValueError("two different chunks share an identifier: use a longer digest")
    chunks = F.regexp_extract_all(without_blanks(F.col(text)), F.lit(CHUNK), F.lit(0))
    return docs.withColumn(recipe, F.transform(chunks, identify))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *extra: Column) -> DataFrame:
    """``key``, ``keep_id``, ``group_size`` and ``kept`` for each row, and the ``extra`` columns.

    Texts are equal when they agree after the removal of ASCII white space; null counts as
    empty.  Of equal texts the longest original stays, then the smallest key.  Rows that repeat
    the key of the row that stays count as that document and are kept too.
    """
    listed = store(recipes(docs, text).select(key, "recipe", F.coalesce(F.length(text), F.lit(0)).alias("_length"), *extra), "exact")
    best = F.min(F.struct((-F.col("_length")).alias("shorter"), F.col(key).isNull().alias("unnamed"), F.col(key).alias("id")))
    # stored, so that the join below shuffles both sides itself and Spark can split a large group
    groups = store(listed.groupBy("recipe").agg(best.alias("_best"), F.count("*").alias("group_size"))
                   .select("recipe", F.col("_best.id").alias("keep_id"), "group_size"), "exact")
    names = [c for c in listed.columns if c not in {key, "recipe", "_length"}]
    return (listed.join(groups, "recipe")
            .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), *names))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each distinct text."""
    row = free_name(docs, "_row")
    named = docs.withColumn(row, row_identity(key, text))
    kept = exact_duplicates(named, row, text).where("kept").select(row)
    return named.join(kept, row, "left_semi").dropDuplicates([row]).drop(row)
