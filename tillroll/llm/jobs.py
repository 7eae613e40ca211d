"""Jobs that run the operators over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, exact_dedup, language, mixing, personal_data, quality, sharding, simhash, toxicity, warc
from tillroll.llm.frames import word_count
from tillroll.session import read_table

#: 16 shards: two regions of two racks with four shards each.
SHARD_TREE = sharding.even_tree(2, 2, 4)
#: The same tree after a 17th shard was added in a region of its own.
GROWN_TREE = SHARD_TREE | {"region-2": {"rack-0": {"shard-0": (16, 1.0)}}}


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's perplexity, its language's limit, and whether the quality filter keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    scored = quality.score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "lang", "perplexity", "limit", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("kept"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's most covered benchmark item, and whether decontamination keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, read_table(spark, tables_dir, "benchmark"))
    coverage = F.coalesce("overlap.coverage", F.lit(0.0))
    return found.select("doc_id", "overlap.item_id", coverage.alias("coverage"), "overlap.tiles", (coverage < decontamination.MOST).alias("kept"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, the document of it that stays, and the text's digest."""
    digest = F.sha2(exact_dedup.without_blanks(F.col("text")), 256).alias("text_sha256")
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text", digest)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint of 3-word shingles and its group at up to 3 differing bits."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=3, reach=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from three quarters of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources, at weights 1, 2, 3 in turn, takes of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    planned = mixing.plan_copies(docs, mixing.cycled_weights(docs), F.col("size"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of 16, its slot there, and its shard once a 17th is added."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    placed = sharding.assign_shards(docs, SHARD_TREE).withColumn("grown_shard", sharding.shard_of(GROWN_TREE, F.col("doc_id")))
    return (sharding.number_slots(placed, "shard", "doc_id", "text_crc32")
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or terms that reveal it, and how much of each kind."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.disclosing_spans(docs)
    listed = F.col("spans")
    base = F.filter(listed, lambda s: s["kind"].isin(*personal_data.PATTERNS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(listed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(listed).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the names that three quarters of the documents carry; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    told = language.identify_language(docs.select("doc_id", "text"), docs.where(~held_out).select("lang", "text"), language.read_pieces())
    return told.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and list the records read back."""
    pages = warc.mark_revisits(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), "page_id", "html")
    records = warc.read_archives(warc.normalise_archives(warc.write_archives(pages, "page_id", "url", "html")))

    def number(uri: str) -> Column:
        return F.nullif(F.regexp_extract(uri, "^urn:page:(.*)$", 1), F.lit("")).cast("long")

    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
