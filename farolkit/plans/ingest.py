"""Ingest of uploaded files: typed lines of accepted files and a per-file report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import LINE_FIELDS
from ..operators.normalize import type_lines
from ..sources.tables import PortfolioTables
from ..sources.uploads import decode_upload_lines, data_lines
from .extracts import upload_file_status, upload_text_lines

INGEST_COLUMNS = ("extract_id", "line_no") + LINE_FIELDS


def upload_ingest(tables: PortfolioTables) -> DataFrame:
    """Typed product lines of every accepted upload file (all enforced fields have a header)."""
    files = tables.extract_files.where(F.col("delivery") == "upload")
    lines = upload_text_lines(tables, files)
    return type_lines(lines).select(*INGEST_COLUMNS)


def upload_ingest_report(tables: PortfolioTables) -> DataFrame:
    """Per upload file: whether it is accepted, the enforced fields it lacks, its data
    lines and whether it holds a header and no data line."""
    status = upload_file_status(tables)
    counts = data_lines(decode_upload_lines(tables.upload_lines)).groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("data_lines"))
    return status.join(counts, "extract_id", "left").select(
        "extract_id", "layout_id", "delimiter",
        (F.size("missing_enforced") == 0).alias("accepted"),
        "missing_enforced",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("long").alias("data_lines"),
        (F.col("header_fields").isNotNull() & F.col("data_lines").isNull()).alias("header_only"),
    )


def write_upload_ingest(tables: PortfolioTables, lines_path: str, report_path: str) -> None:
    """Write typed lines (partitioned by file) and the per-file report."""
    upload_ingest(tables).write.mode("overwrite").partitionBy("extract_id").parquet(lines_path)
    upload_ingest_report(tables).write.mode("overwrite").parquet(report_path)
