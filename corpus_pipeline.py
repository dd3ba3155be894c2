"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``docs`` is what the stage
before it kept.  ``run`` writes every stage's result as Parquet to the session's shared
folder and reads it back, so a later stage never repeats earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farolkit.llm.decontamination import benchmark_matches
from farolkit.llm.jobs import default_tokenizer
from farolkit.llm.language import identify_language
from farolkit.llm.near_duplicates import near_duplicate_classes
from farolkit.llm.packing import pack_sequences
from farolkit.llm.secret_scan import redact_secrets
from farolkit.storage import work_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language could be told; rows without an id can't be followed further and go too."""
    accepted = identify_language(docs).where("accepted").select("doc_id")
    return docs.join(accepted, "doc_id", "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near-duplicates, once if its row is repeated."""
    originals = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(originals, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no benchmark item was found; rows that share an id are judged together."""
    found = benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked and their lengths counted anew."""
    masked = redact_secrets(docs, work_folder(spark, "secret-ledger"))
    return masked.selectExpr(*[f"cast(length(text) as bigint) as {c}" if c == "n_chars" else c for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences in pieces, with their tokens."""
    return pack_sequences(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        written = work_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
