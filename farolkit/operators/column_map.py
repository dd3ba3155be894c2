"""Binding of a file's headers to logical fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..constants import ENFORCED_FIELDS, LINE_FIELDS


class UnmappedFieldsError(ValueError):
    """Raised once, naming every enforced field that has no header."""

    def __init__(self, missing):
        self.missing = list(missing)
        super().__init__("unmapped enforced fields: " + ", ".join(self.missing))


def layout_mapping(field_layouts: DataFrame, layout_id: int) -> dict[str, str]:
    """logical field -> source header of one layout.

    The layout catalog is a fixed set of about a hundred rows, so binding it on the driver
    is reading a schema, not data.
    """
    rows = (
        field_layouts.where(F.col("layout_id") == layout_id)
        .select("logical_field", "source_header")
        .distinct()
        .collect()
    )
    return {r["logical_field"]: r["source_header"] for r in rows}


def layout_maps(field_layouts: DataFrame) -> DataFrame:
    """One row per layout: map of logical field -> source header."""
    entries = field_layouts.select("layout_id", "logical_field", "source_header").distinct()
    return entries.groupBy("layout_id").agg(
        F.map_from_entries(F.collect_list(F.struct("logical_field", "source_header"))).alias("layout_map")
    )


def missing_enforced(mapping: dict[str, str], columns=None) -> list[str]:
    """Enforced fields without a header (or whose header is not among `columns`)."""
    present = None if columns is None else set(columns)
    return [
        f for f in ENFORCED_FIELDS
        if not mapping.get(f) or (present is not None and mapping[f] not in present)
    ]


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def apply_column_map(df: DataFrame, mapping: dict[str, str], fields=LINE_FIELDS, keep=()) -> DataFrame:
    """Project source headers onto logical fields as text, one header possibly feeding two.

    Unmapped optional fields become null; any unmapped enforced field raises one
    `UnmappedFieldsError` naming them all, before any job runs.
    """
    missing = missing_enforced(mapping, df.columns)
    if missing:
        raise UnmappedFieldsError(missing)
    present = set(df.columns)
    cols = []
    for f in fields:
        header = mapping.get(f)
        if header and header in present:
            cols.append(F.col(_quoted(header)).cast("string").alias(f))
        else:
            cols.append(F.lit(None).cast("string").alias(f))
    return df.select(*keep, *cols)
