"""Roll-up of typed product lines to one row per branch, month and client.

Every rule is written as a mergeable partial aggregate (minimum of an (order, value)
struct for first-row and first-non-null, max/min, any, set union for products), so the
same expressions serve the batch roll-up and the streaming state.  Spark runs them as a
partial aggregate before the shuffle and a final one after it: one shuffle, and no client's
lines are ever collected in one place.

Exact copies of a line (same line_id) leave every rule unchanged, so the roll-up needs no
de-duplication shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_KEYS = ("branch_code", "ref_date", "client_id")

# Fields taken from the first line of the client, even when null there.
FIRST_ROW_FIELDS = ("client_name", "employment_link", "account_type", "score_band", "final_stage", "portfolio")
# Fields taken from the first line where they are not null.
FIRST_VALUE_FIELDS = ("income_value", "income_date", "potential_pct", "avg_balance")
FLAGS = {
    "has_restrictive": "has_restrictive_flag",
    "is_in_loss": "is_in_loss_flag",
    "has_valid_contact": "has_valid_contact",
    "agency_is_main": "agency_is_main",
}

CLIENT_COLUMNS = (
    "branch_code", "ref_date", "client_id", "client_name", "birth_date", "age", "income_value",
    "income_date", "months_since_income_update", "employment_link", "last_movement_date",
    "months_since_movement", "account_type", "has_restrictive", "is_in_loss", "score_band",
    "final_stage", "max_delay_days", "has_valid_contact", "agency_is_main", "portfolio",
    "potential_pct", "avg_balance", "products_count", "products_list",
)


def line_order(extract_col: str = "extract_id", line_col: str = "line_no") -> Column:
    """Order of lines within a client: file, then position in the file."""
    return F.struct(F.col(extract_col).alias("e"), F.col(line_col).alias("l"))


def partial_rollup(lines: DataFrame, keys=GROUP_KEYS, order: Column | None = None) -> DataFrame:
    """Mergeable roll-up state per group (the shape `finalize_rollup` takes)."""
    o = (order if order is not None else line_order()).alias("o")
    first_values = [
        F.min(F.when(F.col(f).isNotNull(), F.struct(o, F.col(f).alias("v")))).alias("_fv_" + f)
        for f in FIRST_VALUE_FIELDS
    ]
    return lines.groupBy(*keys).agg(
        F.min(F.struct(o, *[F.col(f) for f in FIRST_ROW_FIELDS])).alias("_first_row"),
        F.min(F.when(F.col("birth_date").isNotNull(), F.struct(o, "birth_date", "age"))).alias("_fv_birth"),
        *first_values,
        F.max("last_movement_date").alias("last_movement_date"),
        F.max("max_delay_days").alias("max_delay_days"),
        F.min("months_since_movement").alias("months_since_movement"),
        F.min("months_since_income_update").alias("months_since_income_update"),
        *[F.bool_or(src).alias(dst) for dst, src in FLAGS.items()],
        F.collect_set(F.coalesce(F.col("product_name"), F.lit(""))).alias("_products"),
    )


def finalize_rollup(partials: DataFrame, keys=GROUP_KEYS) -> DataFrame:
    """Client rows from roll-up state: keys that the client table lacks, then its columns in order."""
    products = F.col("_products")
    listed = F.sort_array(F.filter(products, lambda p: (p != "") & (F.lower(p) != "nan")))
    cols = {
        "client_name": F.col("_first_row.client_name"),
        "birth_date": F.col("_fv_birth.birth_date"),
        "age": F.col("_fv_birth.age"),
        **{f: F.col(f"_fv_{f}.v") for f in FIRST_VALUE_FIELDS},
        **{f: F.col(f"_first_row.{f}") for f in FIRST_ROW_FIELDS if f != "client_name"},
        "products_count": F.size(products).cast("long"),
        "products_list": listed,
    }
    out = [F.col(c) for c in keys if c not in CLIENT_COLUMNS]
    for c in CLIENT_COLUMNS:
        if c in keys:
            out.append(F.col(c))
        elif c in cols:
            out.append(cols[c].alias(c))
        else:
            out.append(F.col(c))
    return partials.select(*out)


def client_rollup(lines: DataFrame, keys=GROUP_KEYS, order: Column | None = None) -> DataFrame:
    """One row per (branch_code, ref_date, client_id) from typed lines with age and recency.

    First line (by extract_id, line_no), even if null: name, employment, account type,
    band, stage, portfolio.  First non-null: birth date with its age, income, income date,
    potential, balance.  Maximum: last movement, largest delay.  Minimum: both month
    counts.  Any true: the four flags.  Products: distinct names, a missing name counting
    as one more.  All null client ids of a branch and month form one row.
    """
    return finalize_rollup(partial_rollup(lines, keys, order), keys)


def product_holdings(clients: DataFrame, keys=GROUP_KEYS) -> DataFrame:
    return clients.select(*keys, "products_count", "products_list")
