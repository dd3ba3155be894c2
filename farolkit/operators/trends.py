"""Month-over-month views of the enriched client table.

A client's consecutive months are paired with `lag` over a window partitioned by
(branch_code, client_id): one shuffle, and each window partition holds at most one row
per month of one client, however skewed branches are.  Null client ids are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import constants as K
from .reports import delay_bucket_counts, delay_bucket_rows
from .rules import drop_rule_helpers, with_rule_inputs

CLIENT = ["branch_code", "client_id"]


def _client_window():
    return Window.partitionBy(*CLIENT).orderBy("ref_date")


def previous_month_end(ref_date):
    return F.last_day(F.add_months(ref_date, -1))


def consecutive_pairs(rows: DataFrame, columns) -> DataFrame:
    """Rows at month m that also have a row at the month end just before m, with
    `prev_<column>` holding that earlier row's values."""
    w = _client_window()
    named = rows.where(F.col("client_id").isNotNull())
    paired = named.withColumns({"_prev_ref": F.lag("ref_date").over(w), **{f"prev_{c}": F.lag(c).over(w) for c in columns}})
    return paired.where(F.col("_prev_ref") == previous_month_end(F.col("ref_date"))).drop("_prev_ref")


def farol_transitions(rows: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(rows, ["farol"])
    return pairs.groupBy("ref_date", F.col("prev_farol").alias("from_farol"), F.col("farol").alias("to_farol")).agg(
        F.count(F.lit(1)).cast("long").alias("clients"))


def newly_green_clients(rows: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(rows, ["farol", "farol_motivos"])
    return pairs.where((F.col("farol") == K.GREEN) & (F.col("prev_farol") != K.GREEN)).select(
        "branch_code", "ref_date", "client_id",
        F.col("prev_farol").alias("previous_farol"),
        F.col("prev_farol_motivos").alias("previous_motivos"),
        "credit_priority_score",
    )


def clients_turned_lost(rows: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(rows, ["months_since_movement"])
    prev = F.col("prev_months_since_movement")
    return pairs.where((F.col("months_since_movement") > 18) & prev.isNotNull() & (prev <= 18)).select(
        "branch_code", "ref_date", "client_id",
        prev.alias("previous_months"), F.col("months_since_movement").alias("months_now"), "portfolio",
    )


def score_band_migration(rows: DataFrame) -> DataFrame:
    banded = drop_rule_helpers(with_rule_inputs(rows).withColumn("band", F.col("_score_strict")))
    pairs = consecutive_pairs(banded, ["band"])
    return pairs.groupBy("ref_date", F.col("prev_band").alias("from_band"), F.col("band").alias("to_band")).agg(
        F.count(F.lit(1)).cast("long").alias("clients"))


def priority_score_drift(rows: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(rows, ["credit_priority_score", "farol"])
    return pairs.select(
        "branch_code", "ref_date", "client_id",
        F.col("prev_credit_priority_score").alias("previous_score"),
        F.col("credit_priority_score").alias("score"),
        (F.col("credit_priority_score") - F.col("prev_credit_priority_score")).alias("delta"),
        (F.col("farol") != F.col("prev_farol")).alias("class_changed"),
    )


def dormant_reactivation(rows: DataFrame) -> DataFrame:
    pairs = consecutive_pairs(rows, ["months_since_movement"])
    prev, now = F.col("prev_months_since_movement"), F.col("months_since_movement")
    return pairs.where((prev.isNull() | (prev > 6)) & now.isNotNull() & (now <= 6)).select(
        "branch_code", "ref_date", "client_id", prev.alias("previous_months"), now.alias("months_now"), "farol",
    )


def client_class_history(rows: DataFrame) -> DataFrame:
    """Periods of unchanged class over consecutive months, one row per period.

    The run boundaries and the run numbering are windows over the same (branch, client)
    partitioning, and the per-period aggregate reuses it, so the whole history costs one
    shuffle.
    """
    w = _client_window()
    named = rows.where(F.col("client_id").isNotNull()).select(*CLIENT, "ref_date", "farol")
    starts = named.withColumn(
        "_start",
        (F.lag("ref_date").over(w).isNull()
         | (F.lag("ref_date").over(w) != previous_month_end(F.col("ref_date")))
         | (F.lag("farol").over(w) != F.col("farol"))).cast("int"),
    )
    runs = starts.withColumns({
        "_period": F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "_last": F.max("ref_date").over(Window.partitionBy(*CLIENT)),
    })
    return runs.groupBy(*CLIENT, "_period").agg(
        F.min("ref_date").alias("valid_from"),
        F.max("ref_date").alias("valid_to"),
        F.first("farol").alias("farol"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.max("_last").alias("_last"),
    ).select(*CLIENT, "valid_from", "valid_to", "farol", "months", (F.col("valid_to") == F.col("_last")).alias("is_current"))


def class_history_snapshots(history: DataFrame, months: list) -> DataFrame:
    """The class history as it stood at each of `months`, from the history of all rows.

    A period is cut at the snapshot's date and is current until the client's next one
    begins, so no snapshot needs the client rows again.
    """
    following = F.lead("valid_from").over(Window.partitionBy(*CLIENT).orderBy("valid_from"))
    dates = F.array(*[F.lit(m).cast("date") for m in months]).cast("array<date>")
    seen = history.withColumn("_next", following).withColumn("snapshot_date", F.explode(F.filter(dates, lambda d: d >= F.col("valid_from"))))
    until = F.least("valid_to", "snapshot_date")
    month_number = lambda d: F.year(d) * 12 + F.month(d)
    return seen.select(
        "snapshot_date", *CLIENT, "valid_from", until.alias("valid_to"), "farol",
        (month_number(until) - month_number(F.col("valid_from")) + 1).cast("int").alias("months"),
        (F.col("_next").isNull() | (F.col("_next") > F.col("snapshot_date"))).alias("is_current"))


def advance_periods(open_periods: DataFrame, month: DataFrame) -> DataFrame:
    """Apply one new month to the open periods of a class history.

    Returns the periods that are open now (`is_current`) and those that the month closed.
    A client without a row in the month keeps its open period as it is.
    """
    new = month.where(F.col("client_id").isNotNull()).select(*CLIENT, F.col("ref_date").alias("_m"), F.col("farol").alias("_f"))
    joined = open_periods.select(*CLIENT, "valid_from", "valid_to", "farol", "months").join(new, CLIENT, "full_outer")
    holds = F.coalesce((F.col("valid_to") == previous_month_end(F.col("_m"))) & (F.col("_f") == F.col("farol")), F.lit(False))
    period = lambda start, end, farol, months, current: F.struct(
        start.alias("valid_from"), end.alias("valid_to"), farol.alias("farol"), months.cast("int").alias("months"), F.lit(current).alias("is_current"))
    old = [F.col(c) for c in ("valid_from", "valid_to", "farol", "months")]
    opened = period(F.col("_m"), F.col("_m"), F.col("_f"), F.lit(1), True)
    periods = F.when(F.col("_m").isNull(), F.array(period(*old, True))) \
        .when(holds, F.array(period(F.col("valid_from"), F.col("_m"), F.col("farol"), F.col("months") + 1, True))) \
        .when(F.col("valid_from").isNull(), F.array(opened)) \
        .otherwise(F.array(period(*old, False), opened))
    return joined.select(*CLIENT, F.inline(periods))


def delay_bucket_trend(rows: DataFrame) -> DataFrame:
    """Green clients per delay bucket for every month with rows; five buckets each."""
    d = F.coalesce(F.col("max_delay_days"), F.lit(0.0))
    green_d = F.when(F.col("farol") == K.GREEN, d)
    counts = rows.groupBy("ref_date").agg(*delay_bucket_counts(green_d))
    return counts.select("ref_date", delay_bucket_rows()).select(
        "ref_date", "bucket_atraso", F.col("position").cast("int"), "clientes")
