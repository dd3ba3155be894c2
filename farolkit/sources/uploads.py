"""Raw uploaded extract files, one row per physical line of bytes.

Decoding keeps every well-formed UTF-8 sequence and drops the other bytes, removes a
trailing carriage return and the byte order mark of the header line.  The delimiter of a
file is the most frequent of comma, semicolon, tab and pipe outside double quotes in its
header (semicolon when none occurs); fields follow the usual double-quote rules.  All of
it is per-row JVM expressions, so files of any size split across tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import na_to_null

# Candidate delimiters, in tie-break order.
DELIMITERS = (",", ";", "\t", "|")
DEFAULT_DELIMITER = ";"

_REPLACEMENT_CHAR = "�"
_BOM = "﻿"


def _raw_text(b: Column) -> Column:
    """Bytes reinterpreted as a string without validation (UTF-8 byte semantics)."""
    return b.cast("string")


def well_formed(text: Column) -> Column:
    """The text without the bytes that aren't well-formed UTF-8.

    Spark marks such bytes with the replacement character.  A text that has this character
    itself carries it through as a control sequence.
    """
    valid = lambda c: F.regexp_replace(F.make_valid_utf8(c), _REPLACEMENT_CHAR, "")
    swap = lambda c, old, new: F.replace(c, F.lit(old), F.lit(new))
    escaped = swap(swap(text, "\x1a", "\x1a0"), _REPLACEMENT_CHAR, "\x1a1")
    kept = swap(swap(valid(escaped), "\x1a1", _REPLACEMENT_CHAR), "\x1a0", "\x1a")
    return F.when(F.contains(text, F.lit(_REPLACEMENT_CHAR)), kept).otherwise(valid(text))


def decode_upload_lines(upload_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add `has_cr`, `is_blank`, `valid_utf8`, `has_bom` and the decoded `text` of each line.

    `is_blank` is judged on the bytes after removing a trailing carriage return, so a line
    of undecodable bytes is not blank.
    """
    b = F.col("line_bytes")
    staged = upload_lines.select(
        "extract_id", "line_no", *keep, "line_bytes",
        _raw_text(b).endswith("\r").alias("has_cr"),
    ).withColumn(
        "_body", F.when(F.col("has_cr"), F.expr("substr(line_bytes, 1, octet_length(line_bytes) - 1)")).otherwise(b)
    ).withColumn(
        "_text", well_formed(_raw_text(F.col("_body")))
    )
    text = F.when(F.col("line_no") == 0, F.regexp_replace(F.col("_text"), "^" + _BOM, "")).otherwise(F.col("_text"))
    return staged.select(
        "extract_id",
        "line_no",
        *keep,
        "has_cr",
        (F.octet_length("_body") == 0).alias("is_blank"),
        F.is_valid_utf8(_raw_text(b)).alias("valid_utf8"),
        (_raw_text(b).startswith(_BOM) & (F.octet_length(b) >= 3)).alias("has_bom"),
        text.alias("text"),
    )


def with_delimiter(df: DataFrame, header_col: str, out_col: str = "delimiter") -> DataFrame:
    """Add the detected delimiter of a header column: the most frequent candidate outside
    double quotes, ties to the earlier candidate, semicolon when none occurs."""
    staged = df.withColumn("_outside", F.regexp_replace(F.col(header_col), r'"[^"]*+(?:"|$)', ""))
    staged = staged.withColumn("_olen", F.length("_outside"))
    scored = [
        F.struct(
            (F.col("_olen") - F.length(F.replace(F.col("_outside"), F.lit(d), F.lit("")))).alias("n"),
            F.lit(len(DELIMITERS) - i).alias("rank"),
            F.lit(d).alias("d"),
        )
        for i, d in enumerate(DELIMITERS)
    ]
    staged = staged.withColumn("_best", F.array_max(F.array(*scored)))
    staged = staged.withColumn(out_col, F.when(F.col("_best.n") > 0, F.col("_best.d")).otherwise(F.lit(DEFAULT_DELIMITER)))
    return staged.drop("_outside", "_olen", "_best")


def detect_delimiter(header: Column) -> Column:
    """Column form of `with_delimiter`, for single use."""
    outside = F.regexp_replace(header, r'"[^"]*+(?:"|$)', "")
    scored = [
        F.struct(
            (F.length(outside) - F.length(F.replace(outside, F.lit(d), F.lit("")))).alias("n"),
            F.lit(len(DELIMITERS) - i).alias("rank"),
            F.lit(d).alias("d"),
        )
        for i, d in enumerate(DELIMITERS)
    ]
    best = F.array_max(F.array(*scored))
    return F.when(best["n"] > 0, best["d"]).otherwise(F.lit(DEFAULT_DELIMITER))


def _field_pattern(delimiter: str) -> str:
    d = re.escape(delimiter) if delimiter != "\t" else r"\t"
    # A delimiter, then a quoted field (doubled quotes inside) or an unquoted run.
    return d + r'("[^"]*+(?:""[^"]*+)*+"|[^' + d + r"]*+)"


def split_fields(text: Column, delimiter: Column) -> Column:
    """Array of unquoted field texts of a line, for one of the candidate delimiters.

    A line without quotes is cut at its delimiters.  In others a delimiter is put in front, so
    that every field, the first included, is one non-empty regex match.
    """
    quoted = text.contains('"')
    branches = F
    for d in DELIMITERS:
        parts = F.regexp_extract_all(F.concat(F.lit(d), text), F.lit(_field_pattern(d)), 1)
        branches = branches.when((delimiter == d) & quoted, F.transform(parts, _unquote)) \
            .when(delimiter == d, F.split(text, re.escape(d)))
    return branches


def _unquote(x: Column) -> Column:
    """Remove the surrounding quotes of a quoted field and undouble the quotes inside."""
    quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(x)


def upload_headers(decoded: DataFrame) -> DataFrame:
    """One row per file that has a header line: delimiter, header fields and BOM flag."""
    header = decoded.where(F.col("line_no") == 0).select(
        "extract_id", F.col("text").alias("header_text"), "has_bom"
    )
    header = with_delimiter(header, "header_text")
    return header.withColumn("header_fields", split_fields(F.col("header_text"), F.col("delimiter")))


def data_lines(decoded: DataFrame) -> DataFrame:
    """Lines after the header that are not blank once a trailing carriage return is removed."""
    return decoded.where((F.col("line_no") >= 1) & ~F.col("is_blank"))


def read_delimited_upload(upload_lines: DataFrame) -> DataFrame:
    """One row per field of each data line: (extract_id, line_no, field_no, header, value).

    `value` is null for missing-value tokens and otherwise untrimmed; `header` is null past
    the header's last field.
    """

    decoded = decode_upload_lines(upload_lines)
    headers = upload_headers(decoded).select("extract_id", "delimiter", "header_fields")
    lines = data_lines(decoded).select("extract_id", "line_no", "text").join(headers, "extract_id")
    fields = lines.select(
        "extract_id", "line_no", "header_fields",
        F.posexplode(split_fields(F.col("text"), F.col("delimiter"))).alias("pos", "raw"),
    )
    return fields.select(
        "extract_id",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("field_no"),
        F.try_element_at(F.col("header_fields"), (F.col("pos") + 1).cast("int")).alias("header"),
        na_to_null(F.col("raw")).alias("value"),
    )


def input_profile(upload_lines: DataFrame) -> DataFrame:
    """Per uploaded file: data lines, header columns and whether it is empty.

    One aggregation pass: the header text rides along as the value at line 0.
    """
    decoded = decode_upload_lines(upload_lines)
    per_file = decoded.groupBy("extract_id").agg(
        F.count_if((F.col("line_no") >= 1) & ~F.col("is_blank")).alias("rows"),
        F.max(F.when(F.col("line_no") == 0, F.col("text"))).alias("header_text"),
    )
    per_file = with_delimiter(per_file, "header_text")
    columns = F.coalesce(F.size(split_fields(F.col("header_text"), F.col("delimiter"))), F.lit(0))
    return per_file.select(
        "extract_id",
        F.col("rows").cast("long").alias("rows"),
        F.when(F.col("header_text").isNull(), F.lit(0)).otherwise(columns).cast("int").alias("columns"),
        (F.col("rows") == 0).alias("is_empty"),
    )
