"""Traffic-light classification with ordered, byte-exact reasons.

The cleaned band and stage texts and both readings of the band are staged once as
helper columns (`_band`, `_stage`, `_score_strict`, `_score_lenient`) that the rules and
the score read by name; public operators drop them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import constants as K
from ..functions import ustrip
from ..functions.numbers import decimal_or_null, finite_or_null

RULE_HELPERS = ("_band", "_stage", "_strict_txt", "_lenient_txt", "_lenient_raw", "_score_strict", "_score_lenient")


def with_rule_inputs(df: DataFrame) -> DataFrame:
    """Stage the helper columns the rules and the score read (idempotent)."""
    if "_score_lenient" in df.columns:
        return df
    stage = ustrip(F.col("final_stage")) if "final_stage" in df.columns else F.lit(None).cast("string")
    df = df.withColumns({"_band": F.upper(ustrip(F.col("score_band"))), "_stage": stage})
    df = df.withColumns({
        # Strict: 'N', optional white space, optional sign and digits.
        "_strict_txt": F.regexp_extract(F.col("_band"), r"^N(?U)\s*([+-]?[0-9]+)$", 1),
        # Lenient: every 'N' removed, then read as a decimal number.
        "_lenient_txt": ustrip(F.replace(F.col("_band"), F.lit("N"), F.lit(""))),
    })
    df = df.withColumns({
        "_score_strict": F.when(F.col("_strict_txt") != "", F.col("_strict_txt").try_cast("int")),
        "_lenient_raw": decimal_or_null(F.col("_lenient_txt")),
    })
    return df.withColumn("_score_lenient", finite_or_null(F.col("_lenient_raw")))


def drop_rule_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*RULE_HELPERS)


def parse_score_band(df: DataFrame) -> DataFrame:
    """score_strict (for the qualification rule) and score_lenient (for the score)."""
    staged = with_rule_inputs(df)
    return drop_rule_helpers(staged.withColumns({
        "score_strict": F.col("_score_strict"), "score_lenient": F.col("_score_lenient"),
    }))


def blocks_expr() -> Column:
    m = F.col("months_since_movement")
    elderly = (F.col("age") > 75) & (F.col("income_value") < 10000) & (F.col("avg_balance") < 50000)
    return F.array_compact(F.array(
        F.when(m > 18, F.lit(K.BLOCK_LOST)),
        F.when(F.coalesce(F.col("is_in_loss"), F.lit(False)), F.lit(K.BLOCK_LOSS)),
        F.when(F.coalesce(F.col("has_restrictive"), F.lit(False)), F.lit(K.BLOCK_RESTRICTION)),
        F.when(elderly, F.lit(K.BLOCK_ELDERLY)),
    ))


def _wage(min_wage) -> Column:
    """The minimum wage as a column: a number, or a column holding one per row."""
    return min_wage if isinstance(min_wage, Column) else F.lit(float(min_wage))


def _fails_unless(ok: Column, reason: str) -> Column:
    return F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason))


def fails_expr(min_wage: float = K.DEFAULT_MIN_WAGE) -> Column:
    """Needs the helper columns of `with_rule_inputs`."""
    m = F.col("months_since_movement")
    movement = (
        F.when((m > 6) & (m <= 18), F.lit(K.FAIL_INACTIVE))
        .when(m.isNull() | (m > 18), F.lit(K.FAIL_NO_MOVEMENT))
    )
    return F.array_compact(F.array(
        movement,
        _fails_unless(F.lower(F.col("account_type")).contains("corrente"), K.FAIL_NOT_CURRENT_ACCOUNT),
        _fails_unless(F.col("months_since_income_update") <= 48, K.FAIL_STALE_INCOME),
        _fails_unless(F.col("income_value") > _wage(min_wage), K.FAIL_LOW_INCOME),
        _fails_unless(F.col("_score_strict").between(1, 4), K.FAIL_SCORE_BAND),
        _fails_unless(F.col("_stage").isin("01", "1", "02", "2"), K.FAIL_STAGE),
        F.when(F.coalesce(F.col("max_delay_days") >= 60, F.lit(False)), F.lit(K.FAIL_DELAY)),
        _fails_unless(F.col("has_valid_contact"), K.FAIL_CONTACT),
        _fails_unless(F.col("agency_is_main"), K.FAIL_MAIN_BRANCH),
    ))


def blocking_reasons(clients: DataFrame) -> DataFrame:
    """`blocks`: the blocking rules a client triggers, in rule order (empty when none)."""
    return clients.withColumn("blocks", blocks_expr())


def qualification_failures(clients: DataFrame, min_wage: float = K.DEFAULT_MIN_WAGE) -> DataFrame:
    """`fails`: the qualification rules a client fails, judged without the blocking rules."""
    return drop_rule_helpers(with_rule_inputs(clients).withColumn("fails", fails_expr(min_wage)))


def classified(clients: DataFrame, min_wage: float = K.DEFAULT_MIN_WAGE) -> DataFrame:
    """Class columns added, helper columns kept for the score."""
    staged = with_rule_inputs(clients).withColumns({"_blocks": blocks_expr(), "_fails": fails_expr(min_wage)})
    blocks, fails = F.col("_blocks"), F.col("_fails")
    staged = staged.withColumns({
        "farol": F.when(F.size(blocks) > 0, F.lit(K.GREY)).when(F.size(fails) > 0, F.lit(K.RED)).otherwise(F.lit(K.GREEN)),
        "farol_motivos": F.when(F.size(blocks) > 0, blocks).when(F.size(fails) > 0, fails)
                          .otherwise(F.array(F.lit(K.GREEN_REASON))),
    })
    return staged.withColumns({
        "is_encarteiravel": F.col("farol") == K.GREEN,
        "is_impedido": F.col("farol") == K.GREY,
    }).drop("_blocks", "_fails")


def classify_farol(clients: DataFrame, min_wage: float = K.DEFAULT_MIN_WAGE) -> DataFrame:
    """Grey with the blocking reasons only; else red with the failures; else green."""
    return drop_rule_helpers(classified(clients, min_wage))
