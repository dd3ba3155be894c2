"""Tell, while holding lines stream in, when each file has all the lines its sender declared.

Lines are counted once: the stream keeps the line ids it has seen, spread over all tasks, so a
file that holds a large share of the lines is no burden.  Each micro-batch writes its new lines
(three small columns), then the files it touched: how many lines they have and, once the
declared number is reached, since when.  A batch that is replayed after a failure rewrites its
own folders, and a file that is complete is never looked at again, so each is signalled once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.stats import global_rank
from ..sources.tables import PortfolioTables
from ..storage import path_exists

FILE_PROGRESS = "extract_id bigint, lines bigint, complete_at timestamp_ntz, is_new boolean"


def _progress(spark: SparkSession, work_dir: str, before: int | None = None) -> DataFrame:
    """Lines and completion of each file that had lines, after all batches or those before one."""
    folder = os.path.join(work_dir, "progress")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], FILE_PROGRESS).drop("is_new")
    told = spark.read.schema(f"{FILE_PROGRESS}, batch bigint").parquet(folder)
    if before is not None:
        told = told.where(F.col("batch") < before)
    return told.groupBy("extract_id").agg(F.max("lines").alias("lines"), F.min("complete_at").alias("complete_at"))


def _reached(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """(extract_id, complete_at): when the ``missing``-th of a file's new lines landed."""
    ranked = global_rank(lines.join(wanted, "extract_id"), [F.col("loaded_at"), F.col("line_id")], keys=["extract_id"])
    return ranked.where(F.col("rank") == F.col("missing")).select("extract_id", F.col("loaded_at").alias("complete_at"))


def _count_batch(files: DataFrame, work_dir: str, lines: DataFrame, batch_id: int) -> None:
    spark = files.sparkSession
    landed = os.path.join(work_dir, "lines", f"batch={batch_id}")
    lines.write.mode("overwrite").parquet(landed)
    lines = spark.read.schema("extract_id bigint, line_id bigint, loaded_at timestamp_ntz").parquet(landed)
    before = _progress(spark, work_dir, batch_id).withColumnRenamed("lines", "had")
    counts = lines.groupBy("extract_id").agg(F.count(F.lit(1)).alias("new")).join(files, "extract_id").join(before, "extract_id", "left") \
        .withColumn("had", F.coalesce("had", F.lit(0)))
    now = F.col("had") + F.col("new")
    due = F.col("complete_at").isNull() & (F.col("declared_rows") > 0) & (now >= F.col("declared_rows"))
    reached = _reached(lines, counts.where(due).select("extract_id", (F.col("declared_rows") - F.col("had")).alias("missing")))
    counts.join(reached.withColumnRenamed("complete_at", "reached"), "extract_id", "left") \
        .select("extract_id", now.alias("lines"), F.coalesce("complete_at", "reached").alias("complete_at"), F.col("reached").isNotNull().alias("is_new")) \
        .write.mode("overwrite").parquet(os.path.join(work_dir, "progress", f"batch={batch_id}"))


def run_file_completion(tables: PortfolioTables, source_path: str, work_dir: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start or resume the stream; with ``available_now``, count what has landed and return.

    Lines have to arrive in the order of ``loaded_at``, except within a micro-batch.
    ``work_dir`` holds the checkpoint and what was counted.
    """
    reader = tables.spark.readStream.schema(tables.holding_rows.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_path).select("extract_id", "line_id", "loaded_at").dropDuplicates(["extract_id", "line_id"])
    files = tables.extract_files.where("delivery = 'rows'").select("extract_id", "declared_rows")
    writer = lines.writeStream.option("checkpointLocation", os.path.join(work_dir, "checkpoint")) \
        .foreachBatch(lambda batch, batch_id: _count_batch(files, work_dir, batch, batch_id))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def completion_signals(spark: SparkSession, work_dir: str) -> DataFrame:
    """(extract_id, complete_at, batch): one row for each file, from the batch that completed it."""
    told = spark.read.schema(f"{FILE_PROGRESS}, batch bigint").parquet(os.path.join(work_dir, "progress"))
    return told.where("is_new").select("extract_id", "complete_at", "batch")


def file_completion(tables: PortfolioTables, work_dir: str) -> DataFrame:
    """(extract_id, declared_rows, lines, complete_at) of every file delivered as rows, as of the last batch.

    A file that declares no lines is complete when it was uploaded; one that declares no number
    never is.
    """
    files = tables.extract_files.where("delivery = 'rows'").select("extract_id", "declared_rows", "uploaded_at")
    progress = _progress(tables.spark, work_dir)
    return files.join(progress, "extract_id", "left").select(
        "extract_id", "declared_rows", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.when(F.col("declared_rows") <= 0, F.col("uploaded_at")).otherwise(F.col("complete_at")).cast("timestamp_ntz").alias("complete_at"))
