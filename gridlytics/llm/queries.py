"""The operators with their production settings, applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.llm import (filter_audit, html_text, licenses, mixing, near_duplicates, packing, quality, repeats,
                            url_templates, warc)
from gridlytics.llm.common import join_small, materialise
from gridlytics.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its number of characters."""
    return html_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in the packed training sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many stand in repeated passages, and a checksum of the others."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its path template."""
    return url_templates.judge(_table(spark, folder, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word phrases."""
    return near_duplicates.components_of(_table(spark, folder, "documents"), width=3, percent=90)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Order and number of passes in which documents are read so that sources reach their weights."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).drop("text")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: places of the standard phrases, labels and freedom of use."""
    found = licenses.scan(_table(spark, folder, "documents"), LICENSE_PHRASES)
    return found.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"), F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"), F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it passes the quality rules of its language and source."""
    return quality.judge(_table(spark, folder, "documents")).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Size and checksum of every page's payload as read back from newly written archives, and where it is stored."""
    path = fresh_dir(spark, "archives")
    warc.write(_table(spark, folder, "pages"), path)
    payload = F.col("payload")
    records = materialise(warc.read(spark, path).select(
        "record_id", "record_type", "refers_to", F.length(payload).cast("long").alias("payload_bytes"), warc.base32_sha1(payload).alias("payload_digest")))
    revisits = records.where("refers_to IS NOT NULL").select("record_id", "record_type", "refers_to")
    # Only few records are referred to; every revisit takes the figures of the record that holds its payload.
    holders = records.join(revisits.select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi")
    holders = materialise(holders.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("payload_bytes"), F.max("payload_digest").alias("payload_digest")))
    found = records.where("refers_to IS NULL").unionByName(join_small(revisits, holders, "refers_to", "left"))
    page = lambda name: F.regexp_extract(name, "^<urn:page:(-?[0-9]+):", 1).try_cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove, and what good documents they cost, at every step of every order."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
