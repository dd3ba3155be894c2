"""Credit eligibility and the 0-100 credit priority score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import constants as K
from .rules import _wage, drop_rule_helpers, with_rule_inputs

COMPONENTS = (
    "risk_pts", "stage_pts", "income_pts", "link_pts", "recency_pts", "delay_pts", "potential_pts", "gap_pts",
)


def _clip(x: Column, lo: float, hi: float) -> Column:
    # least/greatest skip nulls, so inputs are filled before clipping.
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def eligibility_expr() -> Column:
    false = F.lit(False)
    return F.coalesce(
        (F.col("farol") == K.GREEN)
        & ~F.coalesce(F.col("has_restrictive"), false)
        & ~F.coalesce(F.col("is_in_loss"), false)
        & (F.coalesce(F.col("max_delay_days"), F.lit(0.0)) < 60)
        & (F.coalesce(F.col("months_since_income_update"), F.lit(10000.0)) <= 48)
        & (F.coalesce(F.col("months_since_movement"), F.lit(10000.0)) <= 6)
        & F.coalesce(F.col("has_valid_contact"), false),
        false,
    )


def credit_eligibility(clients: DataFrame) -> DataFrame:
    """Green, no restriction or loss, delay below 60, income within 48 months, movement
    within 6 months and a valid contact; null inputs read as false, 0 and 10000."""
    return clients.withColumn("credit_eligible", eligibility_expr())


def component_exprs(min_wage: float = K.DEFAULT_MIN_WAGE) -> dict[str, Column]:
    """Point columns; they read the helper columns of `with_rule_inputs`."""
    lenient = F.col("_score_lenient")
    risk = (
        F.when(lenient.isin(1.0, 2.0), 30.0)
        .when(lenient.isin(3.0, 4.0), 22.0)
        .when(lenient.isin(5.0, 6.0), 12.0)
        .when(lenient.isin(7.0, 8.0, 9.0), 5.0)
        .otherwise(8.0)
    )
    stage = F.col("_stage")
    stage_pts = F.when(stage.isin("01", "1"), 15.0).when(stage.isin("02", "2"), 10.0).otherwise(3.0)
    income = F.coalesce(F.col("income_value"), F.lit(0.0))
    income_pts = _clip((income / (_wage(min_wage) * F.lit(10.0))) * F.lit(20.0), 0.0, 20.0)
    link = F.lower(F.col("employment_link"))
    link_pts = F.when(F.coalesce(link.rlike("ativo|clt|servidor|aposent"), F.lit(False)), 10.0).otherwise(6.0)
    rec = F.coalesce(F.col("months_since_movement"), F.lit(999.0))
    recency_pts = _clip(F.lit(20.0) - rec * F.lit(3.0), 0.0, 20.0)
    d = F.col("_delay")
    delay_pts = (
        F.when(d == 0, 15.0)
        .when((d > 0) & (d <= 15), 10.0)
        .when((d > 15) & (d <= 30), 6.0)
        .when((d > 30) & (d < 60), 2.0)
        .otherwise(0.0)
    )
    pot = F.coalesce(F.col("potential_pct"), F.lit(0.0))
    potential_pts = _clip(pot / F.lit(10.0), 0.0, 10.0)
    products = F.coalesce(F.col("products_count"), F.lit(0)).cast("double")
    gap_pts = _clip(F.lit(8.0) - products, 0.0, 8.0)
    return {
        "risk_pts": risk, "stage_pts": stage_pts, "income_pts": income_pts, "link_pts": link_pts,
        "recency_pts": recency_pts, "delay_pts": delay_pts, "potential_pts": potential_pts, "gap_pts": gap_pts,
    }


def with_components(clients: DataFrame, min_wage: float = K.DEFAULT_MIN_WAGE, prefix: str = "") -> DataFrame:
    staged = with_rule_inputs(clients).withColumn("_delay", F.coalesce(F.col("max_delay_days"), F.lit(0.0)))
    staged = staged.withColumns({prefix + k: v.cast("double") for k, v in component_exprs(min_wage).items()})
    return staged.drop("_delay")


def credit_score_components(clients: DataFrame, min_wage: float = K.DEFAULT_MIN_WAGE) -> DataFrame:
    """The eight point columns of the priority score, for clients of every class."""
    return drop_rule_helpers(with_components(clients, min_wage))


def scored(clients: DataFrame, min_wage: float = K.DEFAULT_MIN_WAGE) -> DataFrame:
    """Priority score added; helper columns kept."""
    staged = with_components(clients, min_wage, prefix="_")
    total = F.col("_" + COMPONENTS[0])
    for name in COMPONENTS[1:]:
        total = total + F.col("_" + name)
    staged = staged.withColumn("_total", total)
    staged = staged.withColumn("_total", F.when(F.coalesce(F.col("has_restrictive"), F.lit(False)),
                                                F.col("_total") * F.lit(0.3)).otherwise(F.col("_total")))
    staged = staged.withColumn("_total", F.when(F.coalesce(F.col("is_in_loss"), F.lit(False)),
                                                F.col("_total") * F.lit(0.1)).otherwise(F.col("_total")))
    staged = staged.withColumn("credit_priority_score", _clip(F.col("_total"), 0.0, 100.0))
    return staged.drop("_total", *["_" + c for c in COMPONENTS])


def credit_priority_score(clients: DataFrame, min_wage: float = K.DEFAULT_MIN_WAGE) -> DataFrame:
    """Component sum, times 0.3 when restricted, then times 0.1 when in loss, clipped to
    0..100; not rounded."""
    return drop_rule_helpers(scored(clients, min_wage))
