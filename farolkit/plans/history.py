"""The stored class history: one folder per month, written once and never changed.

A month's folder holds the periods that were open at its end and those that it closed.  The
history at any month is what all folders up to it closed, plus what its own has open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.trends import advance_periods
from ..storage import latest_version, numbered_folders, write_version

PERIODS = "branch_code string, client_id string, valid_from date, valid_to date, farol string, months int, is_current boolean"


def _month_number(ref_date) -> int:
    return int(str(ref_date).replace("-", ""))


def _finished_months(spark: SparkSession, path: str) -> dict[int, str]:
    found = {month: latest_version(spark, folder) for month, folder in numbered_folders(spark, path, "month").items()}
    return {month: folder for month, folder in found.items() if folder}


def _periods(spark: SparkSession, folders: list[str]) -> DataFrame:
    stored = f"{PERIODS}, month int"
    return spark.read.schema(stored).parquet(*folders) if folders else spark.createDataFrame([], stored)


def add_month(month_rows: DataFrame, path: str, ref_date: str) -> None:
    """Extend the history under `path` by one month's client rows.

    Months are added in order.  Adding one again is an error, so that the history told for
    a past month stays as it was; a write that was cut short can be repeated.
    """
    spark, number = month_rows.sparkSession, _month_number(ref_date)
    months = _finished_months(spark, path)
    last = max(months, default=0)
    if number <= last:
        raise ValueError(f"the class history already reaches {last}; {ref_date} can't be added")
    open_periods = _periods(spark, [months[last]] if last else []).where("is_current")
    write_version(advance_periods(open_periods, month_rows).withColumn("month", F.lit(number)), f"{path}/month={number}")


def read_history(spark: SparkSession, path: str, ref_date: str) -> DataFrame:
    """The class history as it stood at the end of a month."""
    months = {m: folder for m, folder in _finished_months(spark, path).items() if m <= _month_number(ref_date)}
    periods = _periods(spark, list(months.values()))
    return periods.where(~F.col("is_current") | (F.col("month") == max(months, default=0))).drop("month")
