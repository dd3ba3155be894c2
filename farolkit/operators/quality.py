"""Data-quality checks on delivered extract files and their lines.

Line-level checks work on each distinct line_id (copies are identical, so the first
aggregation on the line key both de-duplicates and pre-aggregates); per-file results are
one row per file and are joined back to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import DATE_FIELDS, FLAG_FIELDS, LINE_FIELDS, NUMBER_FIELDS
from ..functions import canonical_client_id, fold_text, is_na, ustrip
from ..plans.extracts import EXTRACT_FIELDS, ROWS_LAYOUT, effective_extracts, row_lines, upload_file_status, upload_text_lines
from ..sources.tables import PortfolioTables
from ..storage import write_version
from ..sources.uploads import decode_upload_lines, upload_headers
from .column_map import apply_column_map, layout_mapping
from .normalize import normalize_dates, normalize_numbers, normalize_text
from .stats import top_n_per_group


def _source_names(tables: PortfolioTables) -> dict[str, str]:
    """Source column of each logical field in row-delivered files."""
    return layout_mapping(tables.field_layouts, ROWS_LAYOUT)


def _mapped_rows(tables: PortfolioTables, keep=("line_id", "extract_id", "line_no", "loaded_at")) -> DataFrame:
    return apply_column_map(tables.holding_rows, _source_names(tables), fields=EXTRACT_FIELDS, keep=keep)


def effective_row_lines(tables: PortfolioTables) -> DataFrame:
    """Distinct line_ids of effective row files, logical text fields, branch and month."""
    files = effective_extracts(tables).where(F.col("delivery") == "rows").select("extract_id", "branch_code", "ref_date")
    rows = _mapped_rows(tables, keep=("line_id", "extract_id", "line_no")).dropDuplicates(["line_id"])
    return rows.join(files, "extract_id")


def _with_parse_flags(lines: DataFrame) -> DataFrame:
    """Add bad_date / bad_number / null_id flags: text present (not null, not a token)
    but typed to null."""
    raw = lines.withColumns({f"_raw_{f}": F.col(f) for f in DATE_FIELDS + NUMBER_FIELDS})
    typed = normalize_numbers(normalize_dates(raw), delay_default=None)
    def rejected(f):
        return ~is_na(F.col(f"_raw_{f}")) & F.col(f).isNull()
    bad_date = F.lit(False)
    for f in DATE_FIELDS:
        bad_date = bad_date | rejected(f)
    bad_number = F.lit(False)
    for f in NUMBER_FIELDS:
        bad_number = bad_number | rejected(f)
    return typed.select(
        "*",
        bad_date.alias("_bad_date"),
        bad_number.alias("_bad_number"),
        is_na(F.col("client_id")).alias("_null_id"),
    )


def extract_validation(tables: PortfolioTables) -> DataFrame:
    """One validation row per catalog file: line counts, repeats, parse failures, the
    sender's declared count, missing enforced fields and whether it is superseded."""
    rows = _with_parse_flags(_mapped_rows(tables))
    per_line = rows.groupBy("extract_id", "line_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("_bad_date").alias("_bad_date"),
        F.max("_bad_number").alias("_bad_number"),
        F.max("_null_id").alias("_null_id"),
    )
    row_stats = per_line.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("_copies") - 1).alias("repeated_lines"),
        F.count_if("_bad_date").alias("bad_dates"),
        F.count_if("_bad_number").alias("bad_numbers"),
        F.count_if("_null_id").alias("null_client_id"),
    )
    uploads = tables.extract_files.where(F.col("delivery") == "upload")
    up = _with_parse_flags(upload_text_lines(tables, uploads))
    up_stats = up.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.lit(0).cast("long").alias("repeated_lines"),
        F.count_if("_bad_date").alias("bad_dates"),
        F.count_if("_bad_number").alias("bad_numbers"),
        F.count_if("_null_id").alias("null_client_id"),
    )
    stats = row_stats.unionByName(up_stats)
    missing = upload_file_status(tables).select("extract_id", F.col("missing_enforced").alias("_missing"))
    replaced = tables.extract_files.where(F.col("replaces_extract_id").isNotNull()).select(
        F.col("replaces_extract_id").alias("extract_id")).distinct().withColumn("_superseded", F.lit(True))
    cat = tables.extract_files.join(stats, "extract_id", "left") \
        .join(missing, "extract_id", "left") \
        .join(replaced, "extract_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    return cat.select(
        "extract_id", "branch_code", "ref_date", "delivery",
        lines.alias("lines"),
        F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("long").alias("repeated_lines"),
        "declared_rows",
        (F.col("declared_rows").isNotNull() & (F.col("declared_rows") != lines)).alias("count_mismatch"),
        F.coalesce(F.col("_missing"), F.array().cast("array<string>")).alias("missing_enforced"),
        F.coalesce(F.col("bad_dates"), F.lit(0)).cast("long").alias("bad_dates"),
        F.coalesce(F.col("bad_numbers"), F.lit(0)).cast("long").alias("bad_numbers"),
        F.coalesce(F.col("null_client_id"), F.lit(0)).cast("long").alias("null_client_id"),
        F.coalesce(F.col("_superseded"), F.lit(False)).alias("superseded"),
    )


def blocked_months(validation: DataFrame) -> DataFrame:
    """Branch months that must not be published: some file of theirs was rejected."""
    return validation.where(F.size("missing_enforced") > 0).select("branch_code", "ref_date").distinct()


QUARANTINE_REASONS = ("repeated_line", "superseded_file", "missing_client_id")


def screened_lines(tables: PortfolioTables) -> DataFrame:
    """All holding copies with `copy_no` and the first `reason` that keeps them out of the
    client table, null for clean lines: a repeat of a line already seen, a line of a
    superseded file, a missing client id."""
    from pyspark.sql import Window
    replaced = tables.extract_files.where(F.col("replaces_extract_id").isNotNull()).select(
        F.col("replaces_extract_id").alias("extract_id")).distinct().withColumn("_superseded", F.lit(True))
    mapping = _source_names(tables)
    client_col = mapping["client_id"]
    # Copies of a line are identical, so numbering them in any order gives the same rows.
    numbered = tables.holding_rows.withColumn("copy_no", F.row_number().over(Window.partitionBy("line_id").orderBy("loaded_at")).cast("int"))
    flagged = numbered.join(replaced, "extract_id", "left")
    reason = (
        F.when(F.col("copy_no") >= 2, F.lit(QUARANTINE_REASONS[0]))
        .when(F.coalesce(F.col("_superseded"), F.lit(False)), F.lit(QUARANTINE_REASONS[1]))
        .when(is_na(F.col(client_col)), F.lit(QUARANTINE_REASONS[2]))
    )
    return flagged.withColumn("reason", reason).drop("_superseded")


def quarantine_bad_lines(tables: PortfolioTables) -> DataFrame:
    """The holding copies that must not reach the client table, each with its reason."""
    return screened_lines(tables).where("reason is not null").select("line_id", "copy_no", "extract_id", "reason")


def write_screened_lines(tables: PortfolioTables, quarantine_path: str, clean_path: str) -> tuple[str, str]:
    """Write new versions of the quarantined copies (one folder per reason) and of the clean
    lines, which a monthly run can read as its `holding_rows`; returns both folders."""
    clean = screened_lines(tables).where("reason is null").select(*tables.holding_rows.columns)
    return write_version(quarantine_bad_lines(tables), quarantine_path, partition_by=["reason"]), write_version(clean, clean_path)


def repeated_product_lines(tables: PortfolioTables) -> DataFrame:
    """(file, client, product) held by two or more distinct line ids; nulls group together."""
    lines = normalize_text(effective_row_lines(tables), ["client_id", "product_name"])
    grouped = lines.groupBy("extract_id", "client_id", "product_name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sort_array(F.collect_list(F.col("line_no").cast("long"))).alias("line_nos"),
    )
    return grouped.where(F.col("lines") >= 2)


def client_id_variants(tables: PortfolioTables) -> DataFrame:
    """Client ids of one branch and month that differ only by surrounding spaces or
    leading zeros."""
    lines = normalize_text(effective_row_lines(tables), ["client_id"]).where(F.col("client_id").isNotNull())
    grouped = lines.groupBy("branch_code", "ref_date", canonical_client_id(F.col("client_id")).alias("canonical")).agg(
        F.sort_array(F.collect_set("client_id")).alias("variants"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )
    return grouped.where(F.size("variants") >= 2)


_MICROS_PER_DAY = 86_400_000_000


def late_line_report(tables: PortfolioTables, grace_days: float = 7) -> DataFrame:
    """Per row-delivered file with lines: distinct lines, lines landed more than
    `grace_days` after the file, and the largest lateness in fractional days."""
    files = tables.extract_files.where(F.col("delivery") == "rows").select("extract_id", "uploaded_at")
    rows = tables.holding_rows.select("extract_id", "line_id", "loaded_at").join(
        files, "extract_id")
    micros = F.timestamp_diff("MICROSECOND", F.col("uploaded_at"), F.col("loaded_at"))
    per_line = rows.groupBy("extract_id", "line_id").agg(F.max(micros).alias("_late_us"))
    return per_line.groupBy("extract_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("_late_us") > F.lit(float(grace_days) * _MICROS_PER_DAY)).cast("long").alias("late_lines"),
        (F.max("_late_us") / F.lit(float(_MICROS_PER_DAY))).alias("max_lateness_days"),
    )


def field_fill_rates(tables: PortfolioTables) -> DataFrame:
    """Per month and logical field: lines, lines missing after typing, and the share.

    Copies of a line are counted once.  Each line is shortened to one bit per field before its
    copies are brought together, so the texts are neither shuffled nor sorted.
    """
    lines = row_lines(tables)
    flags_raw = lines.withColumns({f"_raw_{f}": F.col(f) for f in FLAG_FIELDS})
    typed = normalize_numbers(normalize_dates(normalize_text(flags_raw)), delay_default=None)
    def missing(f):
        if f in FLAG_FIELDS:
            t = ustrip(F.col(f"_raw_{f}"))
            return is_na(F.col(f"_raw_{f}")) | t.isNull() | (t == "") | is_na(t)
        return F.col(f).isNull()
    bits = sum((F.when(missing(f), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, f in enumerate(LINE_FIELDS)), F.lit(0).cast("long"))
    per_line = typed.select("line_id", "ref_date", bits.alias("_missing")).groupBy("line_id").agg(
        F.first("ref_date").alias("ref_date"), F.first("_missing").alias("_missing"))
    counts = per_line.groupBy("ref_date").agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.sum(F.getbit("_missing", F.lit(i))).alias(f"_m_{f}") for i, f in enumerate(LINE_FIELDS)],
    )
    rows = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_m_{f}").alias("missing")) for f in LINE_FIELDS]))
    return counts.select("ref_date", "_lines", rows).select(
        "ref_date", "field", F.col("_lines").cast("long").alias("lines"), F.col("missing").cast("long").alias("missing"),
        (F.col("missing") / F.col("_lines")).alias("missing_share"),
    )


def _date_sources(tables: PortfolioTables) -> list[tuple[str, str]]:
    mapping = _source_names(tables)
    return [(f, mapping[f]) for f in DATE_FIELDS if f in mapping]


def date_format_profile(tables: PortfolioTables) -> DataFrame:
    """Lines per (date column, textual shape with digits as 9, parses or not)."""
    lines = effective_row_lines(tables)
    sources = _date_sources(tables)
    raw = lines.withColumns({f"_raw_{f}": F.col(f) for f, _ in sources})
    typed = normalize_dates(raw, [f for f, _ in sources])
    def shape(f):
        t = ustrip(F.col(f"_raw_{f}"))
        return F.when(is_na(t), F.lit("missing")).otherwise(F.regexp_replace(t, "[0-9]", "9"))
    entries = F.explode(F.array(*[
        F.struct(F.lit(src).alias("field"), shape(f).alias("shape"), F.col(f).isNotNull().alias("valid"))
        for f, src in sources
    ]))
    return typed.select(entries.alias("e")).groupBy("e.field", "e.shape", "e.valid").agg(
        F.count(F.lit(1)).cast("long").alias("lines")).select("field", "shape", "valid", "lines")


CLIENT_LEVEL_TEXT = ("client_name", "employment_link", "account_type", "score_band", "final_stage", "portfolio")


def inconsistent_client_attributes(tables: PortfolioTables) -> DataFrame:
    """Client-level text fields whose lines in one file disagree, with the value the
    first-line rule keeps."""
    lines = normalize_text(effective_row_lines(tables), ["client_id", *CLIENT_LEVEL_TEXT])
    first = F.min(F.struct(F.col("line_no").alias("l"), *[F.col(f) for f in CLIENT_LEVEL_TEXT]))
    agg = lines.groupBy("extract_id", "client_id").agg(
        first.alias("_first"), *[F.sort_array(F.collect_set(f)).alias(f"_v_{f}") for f in CLIENT_LEVEL_TEXT])
    entries = F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"_v_{f}").alias("values"), F.col(f"_first.{f}").alias("chosen"))
        for f in CLIENT_LEVEL_TEXT
    ]))
    return agg.select("extract_id", "client_id", entries).where(F.size("values") >= 2)


def product_name_variants(tables: PortfolioTables) -> DataFrame:
    """Product spellings that fold (decomposed, marks removed, lower-cased, spaces
    collapsed) to the same name.  Folding runs on distinct spellings only."""
    lines = normalize_text(effective_row_lines(tables), ["product_name"]).where(F.col("product_name").isNotNull())
    spellings = lines.groupBy("product_name").agg(F.count(F.lit(1)).alias("_lines"))
    folded = spellings.withColumn("folded", fold_text(F.col("product_name")))
    grouped = folded.where(F.col("folded") != "").groupBy("folded").agg(
        F.sort_array(F.collect_list("product_name")).alias("spellings"),
        F.sum("_lines").cast("long").alias("lines"),
    )
    return grouped.where(F.size("spellings") >= 2)


def unparseable_values(tables: PortfolioTables, n: int = 20) -> DataFrame:
    """Per date or number column, the n raw texts typing rejects most often."""
    lines = effective_row_lines(tables)
    mapping = _source_names(tables)
    fields = [f for f in NUMBER_FIELDS + DATE_FIELDS if f in mapping]
    raw = lines.withColumns({f"_raw_{f}": F.col(f) for f in fields})
    typed = normalize_numbers(normalize_dates(raw), delay_default=None)
    entries = F.explode(F.array(*[
        F.struct(F.lit(mapping[f]).alias("field"), F.col(f"_raw_{f}").alias("raw_text"),
                 (~is_na(F.col(f"_raw_{f}")) & F.col(f).isNull()).alias("rejected"))
        for f in fields
    ]))
    rejected = typed.select(entries.alias("e")).where("e.rejected").select("e.field", "e.raw_text")
    counts = rejected.groupBy("field", "raw_text").agg(F.count(F.lit(1)).cast("long").alias("lines"))
    order = [F.col("lines").desc(), F.col("raw_text").asc()]
    return top_n_per_group(counts, ["field"], order, n, salt_on=["raw_text"]).select("field", "raw_text", "lines", "rank")


def upload_encoding_issues(tables: PortfolioTables) -> DataFrame:
    """Per uploaded file: detected delimiter against the declared one, byte order mark,
    lines with bytes that are not well-formed UTF-8, and lines ending in a carriage return."""
    decoded = decode_upload_lines(tables.upload_lines)
    per_file = decoded.groupBy("extract_id").agg(
        F.count_if(~F.col("valid_utf8")).cast("long").alias("invalid_lines"),
        F.count_if("has_cr").cast("long").alias("crlf_lines"),
    )
    headers = upload_headers(decoded).select("extract_id", "delimiter", "has_bom")
    declared = tables.extract_files.select("extract_id", "declared_delimiter")
    joined = per_file.join(headers, "extract_id", "left") \
        .join(declared, "extract_id", "left")
    return joined.select(
        "extract_id",
        F.coalesce(F.col("delimiter"), F.lit(";")).alias("detected_delimiter"),
        "declared_delimiter",
        (F.col("declared_delimiter").isNotNull() & (F.col("declared_delimiter") != F.coalesce(F.col("delimiter"), F.lit(";")))).alias("delimiter_mismatch"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
        "invalid_lines", "crlf_lines",
    )
