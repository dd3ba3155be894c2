"""Reports over a month's filtered, enriched clients: KPIs, distributions and histograms.

Each report is a small aggregate over the (persistable) enriched table; ties are broken
by the group key so results do not depend on physical order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import constants as K
from ..functions import ustrip
from ..storage import checkpointed
from .stats import exact_quantiles, histogram


def executive_kpis(clients: DataFrame) -> DataFrame:
    """Clients, clients per class, exact median income and mean products per client."""
    clients = checkpointed(clients.select("farol", "income_value", "products_count"))
    counts = clients.agg(
        F.count(F.lit(1)).alias("clients"),
        F.count_if(F.col("farol") == K.GREEN).alias("verde"),
        F.count_if(F.col("farol") == K.RED).alias("vermelho"),
        F.count_if(F.col("farol") == K.GREY).alias("cinza"),
        F.avg("products_count").alias("mean_products"),
    ).withColumn("_g", F.lit(0))
    median = exact_quantiles(clients, [], "income_value", [0.5], midpoint_mean=True).select(
        F.lit(0).alias("_g"), F.col("value").alias("median_income"))
    return counts.join(median, "_g", "left").select(
        *[F.col(c).cast("long").alias(c) for c in ("clients", "verde", "vermelho", "cinza")],
        "median_income", "mean_products",
    )


def farol_distribution(clients: DataFrame) -> DataFrame:
    """Count and share per class present, positioned Verde 1, Vermelho 2, Cinza 3."""
    counts = clients.groupBy("farol").agg(F.count(F.lit(1)).alias("clients"))
    position = F.when(F.col("farol") == K.GREEN, 1).when(F.col("farol") == K.RED, 2).when(F.col("farol") == K.GREY, 3)
    return counts.select(
        "farol",
        F.col("clients").cast("long"),
        (F.col("clients") / F.sum("clients").over(Window.partitionBy())).alias("share"),
        position.cast("int").alias("position"),
    ).orderBy("position")


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).asc(), F.col(key).asc_nulls_first())


def clients_by_portfolio(clients: DataFrame) -> DataFrame:
    """Clients per exact portfolio value, missing included, smallest first."""
    return _count_by(clients, "portfolio", "clientes")


def green_by_portfolio(clients: DataFrame) -> DataFrame:
    """Green clients per portfolio, missing included, smallest first."""
    return _count_by(clients.where(F.col("farol") == K.GREEN), "portfolio", "clientes_verde")


def age_histogram(clients: DataFrame, nbins: int = 20) -> DataFrame:
    return histogram(clients, "age", nbins)


def income_histogram(clients: DataFrame, nbins: int = 20) -> DataFrame:
    return histogram(clients, "income_value", nbins)


def recency_histogram(clients: DataFrame, nbins: int = 20) -> DataFrame:
    return histogram(clients, "months_since_movement", nbins)


def credit_score_histogram(clients: DataFrame, nbins: int = 24) -> DataFrame:
    return histogram(clients.where(F.col("farol") == K.GREEN), "credit_priority_score", nbins)


def _top(counts: DataFrame, label: str, count: str, n: int) -> DataFrame:
    # At most one row per distinct label; the top-n is a TakeOrderedAndProject.
    top = counts.orderBy(F.col(count).desc(), F.col(label).asc()).limit(n)
    return top.orderBy(F.col(count).asc(), F.col(label).asc())


def top_employment_links(clients: DataFrame, n: int = 12) -> DataFrame:
    """The n most frequent trimmed employment links, missing shown as 'Não informado'."""
    label = ustrip(F.coalesce(F.col("employment_link"), F.lit(K.NOT_INFORMED)))
    counts = clients.groupBy(label.alias("employment_link")).agg(F.count(F.lit(1)).cast("long").alias("clientes"))
    return _top(counts, "employment_link", "clientes", n)


def top_red_reasons(clients: DataFrame, n: int = 12) -> DataFrame:
    """Most frequent reasons among red clients, one count per reason occurrence."""
    reasons = F.when(F.size("farol_motivos") > 0, F.col("farol_motivos")).otherwise(F.array(F.lit(K.NO_REASON)))
    exploded = clients.where(F.col("farol") == K.RED).select(F.explode(reasons).alias("motivo"))
    counts = exploded.groupBy("motivo").agg(F.count(F.lit(1)).cast("long").alias("qtde"))
    return _top(counts, "motivo", "qtde", n)


def credit_kpis(clients: DataFrame) -> DataFrame:
    """Green clients, eligible ones, the eligible share (0 without green) and mean score."""
    green = clients.where(F.col("farol") == K.GREEN)
    agg = green.agg(
        F.count(F.lit(1)).alias("green_clients"),
        F.count_if(F.col("credit_eligible")).alias("eligible"),
        F.avg("credit_priority_score").alias("mean_score"),
    )
    return agg.select(
        F.col("green_clients").cast("long"),
        F.col("eligible").cast("long"),
        F.coalesce(F.try_divide(F.col("eligible").cast("double"), F.col("green_clients")), F.lit(0.0)).alias("eligible_share"),
        "mean_score",
    )


def delay_bucket_counts(d):
    """count_if per delay bucket, in bucket order (left-open, right-closed ranges)."""
    return [F.count_if((d > lo) & (d <= hi)).alias(f"_b{i}") for i, (_, lo, hi) in enumerate(K.DELAY_BUCKETS)]


def delay_bucket_rows(prefix_cols=()):
    """Unpivot of the bucket counts into (bucket_atraso, position, clientes) rows."""
    return F.inline(F.array(*[
        F.struct(F.lit(label).alias("bucket_atraso"), F.lit(i + 1).alias("position"),
                 F.col(f"_b{i}").cast("long").alias("clientes"))
        for i, (label, _, _) in enumerate(K.DELAY_BUCKETS)
    ]))


def delay_buckets(clients: DataFrame) -> DataFrame:
    """Green clients per delay bucket; all five buckets, in order, zeros included."""
    d = F.coalesce(F.col("max_delay_days"), F.lit(0.0))
    counts = clients.where(F.col("farol") == K.GREEN).agg(*delay_bucket_counts(d))
    return counts.select(delay_bucket_rows()).select(
        "bucket_atraso", F.col("position").cast("int"), "clientes"
    ).orderBy("position")


def score_band_distribution(clients: DataFrame) -> DataFrame:
    """Green clients per risk band upper-cased and trimmed, missing as 'NÃO INFORMADO'."""
    label = ustrip(F.upper(F.coalesce(F.col("score_band"), F.lit(K.NOT_INFORMED))))
    green = clients.where(F.col("farol") == K.GREEN)
    return green.groupBy(label.alias("score")).agg(F.count(F.lit(1)).cast("long").alias("clientes")).orderBy(
        F.col("clientes").asc(), F.col("score").asc()
    )
