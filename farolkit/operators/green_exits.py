"""Clients who stop being green: the risk for each of them, and how long green lasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import constants as K
from ..storage import checkpointed
from .rules import parse_score_band
from .trends import CLIENT, previous_month_end

#: What the client's row says now; changes since the last row are added for the measures.
MEASURES = ("credit_priority_score", "months_since_movement", "months_since_income_update", "max_delay_days", "income_value", "avg_balance")
STATE = ("age", "potential_pct", "products_count", "score_strict")
TRAINING_ROWS = 1_000_000


def next_month_end() -> Column:
    return F.last_day(F.add_months("ref_date", 1))


def green_months(rows: DataFrame) -> DataFrame:
    """One row for each green client and month, with what was known of the client then.

    ``left`` tells whether the client's next row, if it is of the next month end, is no longer
    green; it is null where there is no such row.  All other columns come from the client's
    rows up to that month: measures, their changes since the row before, how many rows the
    client had, and how many of these were green.
    """
    so_far = Window.partitionBy(*CLIENT).orderBy("ref_date")
    until = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    green = F.col("farol") == K.GREEN
    followed = F.lead("ref_date").over(so_far) == next_month_end()
    known = parse_score_band(rows.where("client_id is not null")).withColumns({
        "left": F.when(followed, F.lead("farol").over(so_far) != K.GREEN),
        "months_known": F.count(F.lit(1)).over(until),
        "months_green": F.count_if(green).over(until),
        "was_green": F.lag(green).over(so_far).cast("int"),
        **{f"{c}_change": F.col(c) - F.lag(c).over(so_far) for c in MEASURES},
    })
    return known.where(green).select(*CLIENT, "ref_date", "left", *MEASURES, *STATE, "months_known", "months_green", "was_green", *[f"{c}_change" for c in MEASURES])


def green_exit_model(rows: DataFrame, last_training: str = "2024-08-31", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(branch_code, ref_date, client_id, p_exit): the probability that a green client isn't green next month.

    Boosted trees learn from the months up to ``last_training`` and judge the later ones.  They
    are fitted on about ``training_rows`` examples at most, drawn by client; everything else
    covers all rows.  Where the examples have only one outcome, its share (0 or 1) is returned;
    without examples, 0.5.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    months = checkpointed(green_months(rows))  # read by every step of the fit
    inputs = [c for c in months.columns if c not in (*CLIENT, "ref_date", "left")]
    # Trees split a missing value off by itself when it lies below all others.
    filled = months.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(-1e6)) for c in inputs})
    features = VectorAssembler(inputCols=inputs, outputCol="features").transform(filled)
    is_training = F.col("ref_date") <= F.lit(last_training).cast("date")
    examples = features.where(is_training & F.col("left").isNotNull()).withColumn("label", F.col("left").cast("double"))
    count, share = examples.agg(F.count(F.lit(1)), F.avg("label")).first()
    later = features.where(~is_training)
    if share in (None, 0.0, 1.0):
        return later.select("branch_code", "ref_date", "client_id", F.lit(0.5 if share is None else share).alias("p_exit"))
    if count > training_rows:
        part = F.pmod(F.xxhash64(*CLIENT), F.lit(1_000_000))
        examples = examples.where(part < int(1_000_000 * training_rows / count))
    trees = GBTClassifier(maxIter=30, maxDepth=4, stepSize=0.15, subsamplingRate=0.8, seed=5).fit(examples.select("features", "label"))
    return trees.transform(later).select("branch_code", "ref_date", "client_id", vector_to_array("probability")[1].alias("p_exit"))


def green_periods(rows: DataFrame) -> DataFrame:
    """(branch_code, client_id, band, months, has_exit): green periods whose beginning was seen.

    A period is a run of green rows at consecutive month ends.  Its beginning was seen if it
    isn't in the first month of all rows and the client has a row of another class just before
    it, or none before at all.  It has an exit if the client has a row at the month end after it.
    """
    by_month = Window.partitionBy(*CLIENT).orderBy("ref_date")
    before, after = F.lag("ref_date").over(by_month), F.lead("ref_date").over(by_month)
    green, follows = F.col("farol") == K.GREEN, F.coalesce(before == previous_month_end(F.col("ref_date")), F.lit(False))
    known = parse_score_band(rows.where("client_id is not null")).select(*CLIENT, "ref_date", "farol", F.col("score_strict").alias("band"))
    marked = known.withColumns({
        "begins": ~follows | (F.lag("farol").over(by_month) != F.col("farol")),
        "was_seen": follows | before.isNull(),
        "goes_on": F.coalesce(after == next_month_end(), F.lit(False)),
    })
    runs = marked.withColumn("run", F.count_if("begins").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where(green)
    periods = runs.groupBy(*CLIENT, "run").agg(
        F.min("ref_date").alias("valid_from"), F.min_by(F.struct("band", "was_seen"), "ref_date").alias("start"),
        F.count(F.lit(1)).cast("int").alias("months"), F.max_by("goes_on", "ref_date").alias("has_exit"))
    first_month = rows.agg(F.min("ref_date")).scalar()
    return periods.where(F.col("start.was_seen") & (F.col("valid_from") > first_month)).select(*CLIENT, "start.band", "months", "has_exit")


def green_survival(rows: DataFrame) -> DataFrame:
    """(band, t, at_risk, exits, censored, survival): the share of green periods that last beyond t months.

    Periods that run until the client's rows stop count as long as they were watched (the
    product-limit estimate).  ``band`` is the strict risk band at the start.
    """
    ends = green_periods(rows).groupBy("band", F.col("months").alias("t")).agg(
        F.count_if("has_exit").alias("exits"), F.count_if(~F.col("has_exit")).alias("censored"))
    # From here on there is one row for each band and month.
    every = ends.groupBy("band").agg(F.max("t").alias("longest")).select("band", F.explode(F.sequence(F.lit(1), "longest")).alias("t"))
    counted = every.alias("e").join(ends.alias("n"), F.expr("e.band <=> n.band and e.t = n.t"), "left").select(
        "e.band", "e.t", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("exits", "censored")])
    by_month = Window.partitionBy("band").orderBy("t")
    at_risk = F.sum(F.col("exits") + F.col("censored")).over(by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stays = F.product(1 - F.col("exits") / F.col("at_risk")).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.withColumn("at_risk", at_risk).withColumn("survival", stays).select("band", "t", "at_risk", "exits", "censored", "survival")
