"""The global client filters and the portfolio options they offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..constants import CLASSES
from ..functions import ustrip


def portfolio_options(clients: DataFrame) -> DataFrame:
    """Distinct portfolios that are present and not blank, untrimmed, in code-point order.

    The distinct set is small (one row per label), so numbering it in one window is cheap.
    """
    labels = clients.select("portfolio").where(F.col("portfolio").isNotNull() & (ustrip(F.col("portfolio")) != "")).distinct()
    return labels.select("portfolio", F.row_number().over(Window.orderBy("portfolio")).cast("int").alias("position"))


def portfolio_options_by_branch(clients: DataFrame) -> DataFrame:
    """The options of each branch and month, numbered in code-point order within them."""
    keys = ["branch_code", "ref_date"]
    labels = clients.where(F.col("portfolio").isNotNull() & (ustrip(F.col("portfolio")) != "")).select(*keys, "portfolio").distinct()
    return labels.withColumn("position", F.row_number().over(Window.partitionBy(*keys).orderBy("portfolio")).cast("int"))


def filter_clients(
    clients: DataFrame,
    classes=CLASSES,
    portfolios=(),
    min_income: float = 0.0,
    only_main: bool = False,
) -> DataFrame:
    """Keep rows whose class is listed (an empty list keeps nothing), whose portfolio is
    listed when any is (None selects missing portfolios), whose income (missing read as
    0) reaches `min_income`, and, if `only_main`, whose main account is at the branch."""
    cond = F.col("farol").isin(*classes) if classes else F.lit(False)
    if portfolios:
        named = [p for p in portfolios if p is not None]
        pc = F.col("portfolio").isin(*named) if named else F.lit(False)
        if any(p is None for p in portfolios):
            pc = pc | F.col("portfolio").isNull()
        cond = cond & F.coalesce(pc, F.lit(False))
    cond = cond & (F.coalesce(F.col("income_value"), F.lit(0.0)) >= F.lit(float(min_income)))
    if only_main:
        cond = cond & F.coalesce(F.col("agency_is_main"), F.lit(False))
    return clients.where(cond)
