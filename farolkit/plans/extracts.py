"""Which files a monthly run uses, and their lines as logical text fields.

Row-delivered lines come from `holding_rows`, whose columns layout 1 names.  Uploaded
files are decoded and split with their own delimiter and header, and each logical field
is read from the position of its layout's header.  Everything per-file (headers,
layouts, the catalog) is one small row per file, broadcast when the catalog size proves
it small, so the large line tables are never shuffled to be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import ENFORCED_FIELDS, LINE_FIELDS
from ..functions import na_to_null
from ..operators.column_map import apply_column_map, layout_mapping, layout_maps
from ..sources.tables import PortfolioTables
from ..sources.uploads import data_lines, decode_upload_lines, split_fields, upload_headers

ROWS_LAYOUT = 1
# Fields a line carries: the client-table fields plus the contract start date.
EXTRACT_FIELDS = LINE_FIELDS + ("contract_start_date",)


def upload_file_status(tables: PortfolioTables) -> DataFrame:
    """One row per upload file of the catalog: delimiter, header fields, layout map and
    the sorted enforced fields that have no header (all of them when the file has no
    header line)."""
    return tables.memo(("upload_file_status",), lambda: _upload_file_status(tables))


def _upload_file_status(tables: PortfolioTables) -> DataFrame:
    files = tables.extract_files.where(F.col("delivery") == "upload").select("extract_id", "layout_id")
    headers = upload_headers(decode_upload_lines(tables.upload_lines))
    maps = F.broadcast(layout_maps(tables.field_layouts))
    joined = files.join(headers, "extract_id", "left").join(maps, "layout_id", "left")
    enforced = F.array(*[F.lit(f) for f in ENFORCED_FIELDS])

    def lacks(f):
        src = F.try_element_at(F.col("layout_map"), f)
        return src.isNull() | ~F.coalesce(F.array_contains(F.col("header_fields"), src), F.lit(False))

    return joined.select(
        "extract_id", "layout_id", "delimiter", "header_fields", "layout_map", "has_bom",
        F.array_sort(F.filter(enforced, lacks)).alias("missing_enforced"),
    )


def _catalog(tables: PortfolioTables, months=None) -> DataFrame:
    files = tables.extract_files
    if months:
        files = files.where(F.col("ref_date").isin(*[F.lit(m).cast("date") for m in months]))
    return files


def effective_extracts(tables: PortfolioTables, months=None) -> DataFrame:
    """Files nobody replaces that are row deliveries or accepted uploads.

    A replacement of a replacement resolves the same way: only files that no catalog row
    names in `replaces_extract_id` remain.
    """
    return tables.memo(("effective_extracts", _months_key(months)), lambda: _effective_extracts(tables, months))


def _months_key(months):
    return tuple(sorted(str(m) for m in months)) if months else None


def _effective_extracts(tables: PortfolioTables, months=None) -> DataFrame:
    replaced = (
        tables.extract_files.where(F.col("replaces_extract_id").isNotNull())
        .select(F.col("replaces_extract_id").alias("extract_id"))
        .distinct()
    )
    rejected = upload_file_status(tables).where(F.size("missing_enforced") > 0).select("extract_id")
    return (
        _catalog(tables, months)
        .join(replaced, "extract_id", "left_anti")
        .join(rejected, "extract_id", "left_anti")
        .select(
            "extract_id", "branch_code", "ref_date", "delivery", "layout_id",
            F.col("replaces_extract_id").alias("replaced_file"),
        )
    )


def row_lines(tables: PortfolioTables, files: DataFrame | None = None) -> DataFrame:
    """holding_rows lines of the given files (default: effective row files) as logical text.

    Copies of a line are kept; the operators that count lines de-duplicate by line_id.
    """
    if files is None:
        files = effective_extracts(tables).where(F.col("delivery") == "rows")
    files = files.select("extract_id", "branch_code", "ref_date")
    mapping = layout_mapping(tables.field_layouts, ROWS_LAYOUT)
    rows = apply_column_map(
        tables.holding_rows, mapping, fields=EXTRACT_FIELDS, keep=("line_id", "extract_id", "line_no"),
    )
    return rows.join(files, "extract_id")


def upload_text_lines(tables: PortfolioTables, files: DataFrame | None = None) -> DataFrame:
    """Data lines of the given accepted upload files as logical text fields."""
    if files is None:
        files = effective_extracts(tables).where(F.col("delivery") == "upload")
    status = upload_file_status(tables).where(F.size("missing_enforced") == 0).select(
        "extract_id", "delimiter", "header_fields", "layout_map",
    )
    # Where each field stands is worked out once per file.
    per_file = files.select("extract_id", "branch_code", "ref_date").join(status, "extract_id").select(
        "extract_id", "branch_code", "ref_date", "delimiter",
        *[F.array_position("header_fields", F.try_element_at("layout_map", F.lit(f))).cast("int").alias(f"_at_{f}") for f in EXTRACT_FIELDS],
    )
    lines = data_lines(decode_upload_lines(tables.upload_lines)).select("extract_id", "line_no", "text")
    # The split is staged once per line; the field reads below only index into it.
    joined = lines.join(per_file, "extract_id").withColumn("_fields", split_fields(F.col("text"), F.col("delimiter")))
    fields = F.col("_fields")

    def field(f):
        return na_to_null(F.when(F.col(f"_at_{f}") > 0, F.try_element_at(fields, F.col(f"_at_{f}")))).alias(f)

    return joined.select(
        F.lit(None).cast("long").alias("line_id"), "extract_id", "line_no", "branch_code", "ref_date",
        *[field(f) for f in EXTRACT_FIELDS],
    )


def effective_lines(tables: PortfolioTables, months=None) -> DataFrame:
    """All lines of a run's effective files, both deliveries, as logical text fields with
    branch_code and ref_date of their file."""
    return tables.memo(("effective_lines", _months_key(months)), lambda: _effective_lines(tables, months))


def _effective_lines(tables: PortfolioTables, months=None) -> DataFrame:
    eff = effective_extracts(tables, months)
    rows = row_lines(tables, eff.where(F.col("delivery") == "rows"))
    uploads = upload_text_lines(tables, eff.where(F.col("delivery") == "upload"))
    cols = ["line_id", "extract_id", "line_no", "branch_code", "ref_date", *EXTRACT_FIELDS]
    return rows.select(*cols).unionByName(uploads.select(*cols))
