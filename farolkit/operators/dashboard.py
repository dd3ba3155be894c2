"""All headlines and distributions of a month's clients for every branch at once.

The figures are those of `reports`, worked out side by side: one pass for the headline
figures, one for everything that is counted by label and one for the histograms, whatever
the number of branches and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import constants as K
from ..functions import ustrip
from ..storage import checkpointed
from .reports import delay_bucket_counts
from .stats import exact_quantiles

COLUMNS = ["branch_code", "report", "item", "value", "bin_start", "bin_end"]
#: Reports that list only their most frequent labels.
TOP_REPORTS = ("top_employment_links", "top_red_reasons")


def branch_dashboard(clients: DataFrame, top: int = 12, nbins: int = 20, score_bins: int = 24) -> DataFrame:
    """One row per branch, report and item: a headline figure, a label's count or a bin's count.

    `item` is the figure's name, the label (null where clients have none) or the bin's
    number; only bins have `bin_start` and `bin_end`.  A branch without any value for a
    histogram has no bins there.
    """
    used = checkpointed(clients.select(
        "branch_code", "farol", "farol_motivos", "portfolio", "employment_link", "score_band", "max_delay_days", "income_value", "age",
        "months_since_movement", "products_count", "credit_eligible", "credit_priority_score"))
    bare = _headlines(used).unionByName(_label_counts(used, top)).withColumns({c: F.lit(None).cast("double") for c in ("bin_start", "bin_end")})
    return bare.unionByName(_histograms(used, nbins, score_bins)).select(COLUMNS)


def _headlines(clients: DataFrame) -> DataFrame:
    """executive_kpis, credit_kpis and delay_buckets, one row per figure."""
    green = F.col("farol") == K.GREEN
    delay = F.when(green, F.coalesce("max_delay_days", F.lit(0.0)))
    figures = clients.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(green).alias("verde"), F.count_if(F.col("farol") == K.RED).alias("vermelho"),
        F.count_if(F.col("farol") == K.GREY).alias("cinza"), F.avg("products_count").alias("mean_products"),
        F.count_if(green & F.col("credit_eligible")).alias("eligible"), F.avg(F.when(green, F.col("credit_priority_score"))).alias("mean_score"),
        *delay_bucket_counts(delay))
    medians = exact_quantiles(clients, ["branch_code"], "income_value", [0.5], midpoint_mean=True) \
        .select(F.col("branch_code").alias("_branch"), F.col("value").alias("median_income"))
    figures = figures.join(medians, F.col("branch_code").eqNullSafe(F.col("_branch")), "left") \
        .withColumn("green_clients", F.col("verde")).withColumn("eligible_share", F.coalesce(F.try_divide("eligible", "verde"), F.lit(0.0)))
    named = [("executive_kpis", c, c) for c in ("clients", "verde", "vermelho", "cinza", "median_income", "mean_products")]
    named += [("credit_kpis", c, c) for c in ("green_clients", "eligible", "eligible_share", "mean_score")]
    named += [("delay_buckets", label, f"_b{number}") for number, (label, _, _) in enumerate(K.DELAY_BUCKETS)]
    return figures.select("branch_code", F.inline(F.array(*[
        F.struct(F.lit(report).alias("report"), F.lit(item).alias("item"), F.col(column).cast("double").alias("value")) for report, item, column in named])))


def _label_counts(clients: DataFrame, top: int) -> DataFrame:
    """Every report that counts clients by label, from one grouping of (branch, report, label)."""
    green, missing = F.col("farol") == K.GREEN, F.lit(K.NOT_INFORMED)

    def entry(report, label, among=None):
        one = F.struct(F.lit(report).alias("report"), label.alias("item"))
        return one if among is None else F.when(among, one)

    single = F.array_compact(F.array(
        entry("farol_distribution", F.col("farol")), entry("clients_by_portfolio", F.col("portfolio")),
        entry("green_by_portfolio", F.col("portfolio"), green), entry("top_employment_links", ustrip(F.coalesce("employment_link", missing))),
        entry("score_band_distribution", ustrip(F.upper(F.coalesce("score_band", missing))), green)))
    reasons = F.when(F.size("farol_motivos") > 0, F.col("farol_motivos")).otherwise(F.array(F.lit(K.NO_REASON)))
    red = F.when(F.col("farol") == K.RED, F.transform(reasons, lambda reason: entry("top_red_reasons", reason))).otherwise(F.array())
    counts = clients.select("branch_code", F.inline(F.concat(single, red))).groupBy("branch_code", "report", "item").agg(F.count(F.lit(1)).alias("clients"))
    place = F.row_number().over(Window.partitionBy("branch_code", "report").orderBy(F.col("clients").desc(), "item"))
    return counts.withColumn("place", place).where(~F.col("report").isin(*TOP_REPORTS) | (F.col("place") <= top)) \
        .select("branch_code", "report", "item", F.col("clients").cast("double").alias("value"))


def _histograms(clients: DataFrame, nbins: int, score_bins: int) -> DataFrame:
    """Equal-width bins between each branch's own bounds, empty bins included."""
    measures = [("age_histogram", F.col("age"), nbins), ("income_histogram", F.col("income_value"), nbins),
                ("recency_histogram", F.col("months_since_movement"), nbins),
                ("credit_score_histogram", F.when(F.col("farol") == K.GREEN, F.col("credit_priority_score")), score_bins)]
    values = clients.select("branch_code", F.inline(F.array(*[
        F.struct(F.lit(report).alias("report"), F.lit(bins).alias("bins"), value.cast("double").alias("x")) for report, value, bins in measures]))).where("x is not null")
    # Counted by value first, so a branch with very many clients is no larger than its distinct values.
    values = values.groupBy("branch_code", "report", "bins", "x").agg(F.count(F.lit(1)).alias("clients"))
    bounds = values.groupBy("branch_code", "report", "bins").agg(F.min("x").alias("lo"), F.max("x").alias("hi")).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    near = bounds.select(F.col("branch_code").alias("_branch"), F.col("report").alias("_report"), "lo", "width")
    same = F.col("branch_code").eqNullSafe(F.col("_branch")) & (F.col("report") == F.col("_report"))
    bin_of = F.when(F.col("width") == 0, 0).otherwise(F.least(F.floor(F.try_divide(F.col("x") - F.col("lo"), F.col("width"))), F.col("bins") - 1)).cast("int")
    filled = values.join(near, same).select("branch_code", "report", bin_of.alias("bin"), "clients")
    empty = bounds.select("branch_code", "report", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"), F.lit(0).cast("long").alias("clients"))
    counts = filled.unionByName(empty).groupBy("branch_code", "report", "bin").agg(F.sum("clients").cast("double").alias("value"))
    return counts.join(near, same).select(
        "branch_code", "report", F.col("bin").cast("string").alias("item"), "value", (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"))
