"""The text operators as named jobs over a folder of Parquet tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import checkpointed, work_folder
from .decontamination import benchmark_matches
from .exact_neighbours import exact_neighbours
from .language import identify_language
from .license_scan import find_licenses
from .near_duplicates import near_duplicate_classes
from .packing import pack_sequences
from .page_text import extract_pages
from .repeated_passages import remove_repeated_passages
from .secret_scan import find_secrets
from .warc import read_archives, write_archives


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items found."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack_sequences(_table(spark, folder, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets of each document."""
    found = find_secrets(_table(spark, folder, "documents"), work_folder(spark, "secret-ledger"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return identify_language(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and describe each record."""
    pages = _table(spark, folder, "pages")
    archive = work_folder(spark, "archive")
    records = read_archives(write_archives(pages, archive), archive)
    kind = pages.schema["page_id"].dataType
    records = checkpointed(records.select(F.col("page").cast(kind).alias("page_id"), F.length("payload").cast("long").alias("stored_bytes"), "payload_digest",
                                          "record_type", F.col("refers_to").cast(kind).alias("refers_to")))
    stored = records.where("record_type = 'response'").join(records.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi") \
        .select(F.col("page_id").alias("refers_to"), F.col("stored_bytes").alias("full_bytes")).distinct()
    return records.join(stored, "refers_to", "left").select(
        "page_id", F.coalesce("stored_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return extract_pages(_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    left = remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of each document."""
    found = find_licenses(_table(spark, folder, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.place").cast("long").alias("first_word"),
        F.array_max("base.place").cast("long").alias("last_word"), listed(F.col("base.label")).alias("base_labels"),
        listed(F.concat("base.label", "found.label")).alias("labels"),
        F.coalesce(F.array_max("found.confidence"), F.when(F.size("base") > 0, 0.5), F.lit(0.0)).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest inner products for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return exact_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
