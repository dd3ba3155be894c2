"""Value-level parsing of dates, numbers, flags, score bands and names (all made up for
the test)."""

import datetime as dt

from pyspark.sql import functions as F

from farolkit.functions import mask_name, parse_day_first, parse_decimal, parse_flag, canonical_client_id
from farolkit.constants import DATE_FIELDS, FLAG_FIELDS, NUMBER_FIELDS, TEXT_FIELDS
from farolkit.functions.text import ustrip
from farolkit.operators.normalize import type_lines
from farolkit.operators.rules import parse_score_band


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_day_first_and_iso(spark):
    got = one_col(spark, ["03/04/2024", "3/4/2024", "2024-04-03", "03-04-2024", "03.04.2024", " 03/04/2024 "], parse_day_first)
    assert got == [dt.datetime(2024, 4, 3)] * 6


def test_dates_with_time_and_invalid(spark):
    got = one_col(spark, ["03/04/2024 10:05", "03/04/2024 7:05:09", "31/02/2024", "00/00/0000", "31/12/9999",
                          "abc", None, "", "03/04-2024", "03/04/2024 24:00", "01/01/1600"], parse_day_first)
    assert got[0] == dt.datetime(2024, 4, 3, 10, 5)
    assert got[1] == dt.datetime(2024, 4, 3, 7, 5, 9)
    assert got[2:] == [None] * 9


def test_dates_of_other_shapes_are_rejected(spark):
    got = one_col(spark, ["2024", "2024-04", "2024-04-03T10:05", "2024-04-03 10:05Z", "2024-04-03 10", "3/4/20245", "2024-04-03 10:5",
                          "31/12/1676", "01/01/2263"], parse_day_first)
    assert got == [None] * 9
    assert one_col(spark, ["1/1/1677", "2262-12-31 23:59:59"], parse_day_first) == [dt.datetime(1677, 1, 1), dt.datetime(2262, 12, 31, 23, 59, 59)]


def test_trimming_takes_the_same_white_space_as_a_unicode_pattern(spark):
    texts = spark.range(1, 0xD800).select(F.decode(F.unhex(F.lpad(F.hex("id"), 4, "0")), "UTF-16BE").alias("c")) \
        .select(F.concat("c", F.lit(" a b"), "c").alias("v"))
    assert texts.where(ustrip(F.col("v")) != F.regexp_replace("v", r"(?U)^\s+|\s+$", "")).count() == 0


def test_numbers(spark):
    got = one_col(spark, ["1234.5", "1e3", "-7", " 5 ", ".5", "1.234,56", "R$ 10", "50%", "1d", "NaN", "inf", "1e400", None, ""],
                  parse_decimal)
    assert got == [1234.5, 1000.0, -7.0, 5.0, 0.5] + [None] * 9


def test_flags(spark):
    truthy = ["1", "2", "true", "Sim", "S", "yes", "x"]
    falsy = [None, "0", "0.0", "-0", "false", "N", "Não", "nao", "NO", "", "NULL", "nan", "  "]
    assert one_col(spark, truthy + falsy, parse_flag) == [True] * len(truthy) + [False] * len(falsy)


def test_unusual_white_space_around_values(spark):
    assert one_col(spark, ["\xa05\n", "7\x85", "5 0"], parse_decimal) == [5.0, 7.0, None]
    assert one_col(spark, ["\u2003n\xc3O\n", "\xa0NULL", "0\x85", "n o", "1e-400", "1e400"], parse_flag) == [False, False, False, True, False, True]
    assert one_col(spark, ["03/04/2024\n", "\u200303/04/2024", "03/ 4/2024"], parse_day_first) == [dt.datetime(2024, 4, 3)] * 2 + [None]


def test_typing_copies_each_line_once(spark):
    fields = [*TEXT_FIELDS, *DATE_FIELDS, *NUMBER_FIELDS, *FLAG_FIELDS]
    lines = spark.range(1).select(*[F.col("id").cast("string").alias(f) for f in fields]).repartition(2)
    plan = type_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan[:plan.index("Repartition")].count("Project") == 1


def test_score_band_readings(spark):
    df = spark.createDataFrame([(v,) for v in ["N03", "N 04", "N10", "3", "N0_1", "N3.0", None, " n02 "]], "score_band string")
    rows = parse_score_band(df).collect()
    assert [r["score_strict"] for r in rows] == [3, 4, 10, None, None, None, None, 2]
    assert [r["score_lenient"] for r in rows] == [3.0, 4.0, 10.0, 3.0, None, 3.0, None, 2.0]


def test_mask_names(spark):
    got = one_col(spark, ["Ana Maria Souza", "Ana", "   ", None, "  Lociano   Mourança ", "Tavânia Sabelo"], mask_name)
    assert got == ["Ana S.", "Ana .", "", "", "Lociano M.", "Tavânia S."]


def test_canonical_ids(spark):
    got = one_col(spark, ["00012", " 12 ", "12", "000", None], canonical_client_id)
    assert got == ["12", "12", "12", "0", None]
