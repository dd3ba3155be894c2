"""What was delivered, what is missing, and what later deliveries changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import na_to_null
from ..plans.extracts import effective_lines, row_lines, upload_file_status, upload_text_lines
from ..plans.portfolio import build_portfolio
from ..sources.tables import PortfolioTables
from ..sources.uploads import data_lines, decode_upload_lines, split_fields
from .normalize import derive_age, derive_recency, type_lines
from .rollup import GROUP_KEYS, client_rollup

# Client fields compared between a re-sent file and the one it replaces.
COMPARED_FIELDS = (
    "client_name", "birth_date", "income_value", "income_date", "employment_link", "last_movement_date",
    "account_type", "has_restrictive", "is_in_loss", "score_band", "final_stage", "max_delay_days",
    "has_valid_contact", "agency_is_main", "portfolio", "potential_pct", "avg_balance", "products_list",
)


def missing_deliveries(tables: PortfolioTables) -> DataFrame:
    """Open branches without client rows in a month of the catalog, with the number of files
    they did send and the latest earlier month that has their clients.

    Any usable line makes a client row, so lines are neither typed nor rolled up here.
    """
    keys = ["branch_code", "ref_date"]
    months = tables.extract_files.select("ref_date").where("ref_date is not null").distinct()
    span = months.agg(F.min("ref_date").alias("first"), F.max("ref_date").alias("last")).first()
    month_of = lambda d: F.trunc(d, "month").cast("date")
    first, last = (month_of(F.lit(d).cast("date")) for d in span)
    # Every month a branch was open in, matched with the catalog's months.
    opened = tables.branches.withColumns({"_from": F.greatest(month_of(F.col("opened_on")), first), "_to": last}) \
        .where("opened_on is not null and _from <= _to") \
        .withColumn("_month", F.explode(F.expr("sequence(_from, _to, interval 1 month)")))
    expected = opened.join(months.withColumn("_month", month_of(F.col("ref_date"))), "_month") \
        .where("opened_on <= ref_date and (closed_on is null or closed_on > ref_date)")
    present = effective_lines(tables).select(*keys).distinct()
    reported = present.groupBy("branch_code").agg(F.collect_set("ref_date").alias("_reported"))
    files = tables.extract_files.groupBy(*keys).agg(F.count(F.lit(1)).alias("files"))
    return expected.join(reported, "branch_code", "left").join(files, keys, "left") \
        .where(~F.coalesce(F.array_contains("_reported", F.col("ref_date")), F.lit(False))) \
        .select(*keys, "branch_name", "region", F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                F.array_max(F.filter("_reported", lambda d: d < F.col("ref_date"))).alias("last_ref_date"))


def upload_line_quarantine(tables: PortfolioTables) -> DataFrame:
    """Upload lines that must not reach the client table, with the first reason that applies:
    their file is rejected or superseded, the client id is missing, or the line has more
    fields than the header."""
    superseded = tables.extract_files.where("replaces_extract_id is not null").select(
        F.col("replaces_extract_id").alias("extract_id")).distinct().withColumn("_superseded", F.lit(True))
    files = upload_file_status(tables).join(superseded, "extract_id", "left").select(
        "extract_id", F.coalesce("delimiter", F.lit(";")).alias("delimiter"),
        F.when(F.col("header_fields").isNull(), 0).otherwise(F.size("header_fields")).alias("header_fields"),
        F.array_position("header_fields", F.try_element_at("layout_map", F.lit("client_id"))).cast("int").alias("_id_at"),
        (F.size("missing_enforced") > 0).alias("_rejected"), "_superseded")
    lines = data_lines(decode_upload_lines(tables.upload_lines)).select("extract_id", "line_no", "text").join(files, "extract_id") \
        .withColumn("_fields", split_fields(F.col("text"), F.col("delimiter")))
    client = na_to_null(F.when(F.col("_id_at") > 0, F.try_element_at("_fields", F.col("_id_at"))))
    reason = F.when(F.col("_rejected"), "rejected_file").when(F.col("_superseded"), "superseded_file") \
        .when(client.isNull(), "missing_client_id").when(F.size("_fields") > F.col("header_fields"), "too_many_fields")
    return lines.select("extract_id", "line_no", reason.alias("reason"), F.size("_fields").alias("fields"), "header_fields").where("reason is not null")


def arrived_by_close(tables: PortfolioTables, close_days: int) -> PortfolioTables:
    """The tables with only the files and lines that had landed `close_days` days after the
    end of their month."""
    close = F.date_add("ref_date", close_days).cast("timestamp_ntz")
    files = tables.extract_files.where(F.col("uploaded_at").cast("timestamp_ntz") < close)
    closes = files.select("extract_id", close.alias("_close"))
    rows = tables.holding_rows.join(closes, "extract_id").where(F.col("loaded_at").cast("timestamp_ntz") < F.col("_close"))
    return tables.replaced(extract_files=files, holding_rows=rows.select(*tables.holding_rows.columns), upload_lines=tables.upload_lines,
                           field_layouts=tables.field_layouts)


def restated_clients(tables: PortfolioTables, close_days: int = 10) -> DataFrame:
    """Clients whose class at month close differs from what is known now, or that only one
    of the two has."""
    def side(source: PortfolioTables, name: str) -> DataFrame:
        return build_portfolio(source).select(*GROUP_KEYS, F.lit(name).alias("side"), F.struct("farol", "credit_priority_score").alias("r"))

    # Grouping matches null client ids with each other, which a join wouldn't.
    both = side(arrived_by_close(tables, close_days), "close").union(side(tables, "now"))
    of = lambda name: F.max(F.when(F.col("side") == name, F.col("r"))).alias(name)
    return both.groupBy(*GROUP_KEYS).agg(of("close"), of("now")).where(~F.col("close.farol").eqNullSafe(F.col("now.farol"))).select(
        *GROUP_KEYS, F.col("close.farol").alias("farol_at_close"), F.col("close.credit_priority_score").alias("score_at_close"),
        F.col("now.farol").alias("farol_now"), F.col("now.credit_priority_score").alias("score_now"))


def resend_changes(tables: PortfolioTables) -> DataFrame:
    """For each re-sent file and client field, how many clients it changed against the file
    it replaces, and how many clients it removed and added."""
    files = tables.extract_files
    rejected = upload_file_status(tables).where(F.size("missing_enforced") > 0).select("extract_id")
    usable = files.join(rejected, "extract_id", "left_anti").select("extract_id", "branch_code", "ref_date", "delivery", "replaces_extract_id")
    pairs = usable.where("replaces_extract_id is not null").select("extract_id", F.col("replaces_extract_id").alias("replaced_file")) \
        .join(usable.select(F.col("extract_id").alias("replaced_file")), "replaced_file")
    sides = pairs.select("extract_id", "replaced_file", F.explode(F.array(
        F.struct(F.col("replaced_file").alias("file"), F.lit("before").alias("side")),
        F.struct(F.col("extract_id").alias("file"), F.lit("after").alias("side")))).alias("s")).select("extract_id", "replaced_file", "s.*")
    compared = usable.join(sides.select(F.col("file").alias("extract_id")).distinct(), "extract_id", "left_semi")
    columns = row_lines(tables, compared.where("delivery = 'rows'"))
    lines = columns.unionByName(upload_text_lines(tables, compared.where("delivery = 'upload'")).select(*columns.columns))
    clients = client_rollup(derive_recency(derive_age(type_lines(lines))), keys=("extract_id", *GROUP_KEYS))
    told = clients.select(F.col("extract_id").alias("file"), "client_id", F.struct(*COMPARED_FIELDS).alias("r")).join(sides, "file")
    of = lambda name: F.max(F.when(F.col("side") == name, F.col("r"))).alias(name)
    matched = told.groupBy("extract_id", "client_id").agg(of("before"), of("after"))
    in_both = F.col("before").isNotNull() & F.col("after").isNotNull()
    counts = matched.groupBy("extract_id").agg(
        F.count_if(in_both).alias("clients"), F.count_if(F.col("after").isNull()).alias("removed"), F.count_if(F.col("before").isNull()).alias("added"),
        *[F.count_if(in_both & ~F.col(f"before.{f}").eqNullSafe(F.col(f"after.{f}"))).alias(f"_{f}") for f in COMPARED_FIELDS])
    fields = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.coalesce(f"_{f}", F.lit(0)).alias("changed")) for f in COMPARED_FIELDS]))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return pairs.join(counts, "extract_id", "left").select("extract_id", "replaced_file", number("clients"), number("removed"), number("added"), fields) \
        .select("extract_id", "field", "replaced_file", "clients", "changed", "removed", "added")
