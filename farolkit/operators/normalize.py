"""Typing of extract lines: text, dates, numbers and flags, then age and recency.

Each field is typed by one expression over its text, without helper columns, so the optimizer
merges all steps into a single projection and a line's columns are copied once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..constants import DATE_FIELDS, FLAG_FIELDS, NUMBER_FIELDS, TEXT_FIELDS
from ..functions import age_years, as_of_column, months_since, na_to_null, parse_day_first, parse_decimal, parse_flag


def _present(df: DataFrame, fields) -> list[str]:
    return [f for f in fields if f in df.columns]


def normalize_text(df: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """Text as written, missing-value tokens to null; no trimming or case change."""
    return df.withColumns({f: na_to_null(F.col(f).cast("string")) for f in _present(df, fields)})


def normalize_dates(df: DataFrame, fields=DATE_FIELDS) -> DataFrame:
    """Day-first dates of any accepted shape to timestamp_ntz; the rest to null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({f: parse_day_first(F.col(f), types[f]) for f in _present(df, fields)})


def normalize_numbers(df: DataFrame, fields=NUMBER_FIELDS, delay_default: float | None = 0.0) -> DataFrame:
    """Decimal-point numbers to finite doubles; a missing largest delay counts as zero."""
    out = {f: parse_decimal(F.col(f)) for f in _present(df, fields)}
    if delay_default is not None and "max_delay_days" in out:
        out["max_delay_days"] = F.coalesce(out["max_delay_days"], F.lit(delay_default))
    return df.withColumns(out)


def normalize_flags(df: DataFrame, fields=FLAG_FIELDS) -> DataFrame:
    """Yes/no spellings to booleans; missing is false, never null."""
    return df.withColumns({f: parse_flag(F.col(f)) for f in _present(df, fields)})


def type_lines(df: DataFrame) -> DataFrame:
    """All four typing steps over the logical text fields of extract lines."""
    return normalize_flags(normalize_numbers(normalize_dates(normalize_text(df))))


def _as_of(df: DataFrame, as_of) -> Column:
    return as_of_column(as_of, F.col("ref_date") if "ref_date" in df.columns else None)


def derive_age(df: DataFrame, as_of=None) -> DataFrame:
    """age = whole elapsed days since birth_date over 365.25 at the reference instant."""
    return df.withColumn("age", age_years(F.col("birth_date"), _as_of(df, as_of)))


def derive_recency(df: DataFrame, as_of=None) -> DataFrame:
    """Months (whole elapsed days over 30.4375) since last movement and income update."""
    ref = _as_of(df, as_of)
    return df.withColumns({
        "months_since_movement": months_since(F.col("last_movement_date"), ref),
        "months_since_income_update": months_since(F.col("income_date"), ref),
    })
