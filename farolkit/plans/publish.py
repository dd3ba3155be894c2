"""Publishing a month: validate its files, hold back what is incomplete, write the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..constants import DEFAULT_MIN_WAGE
from ..operators.dashboard import branch_dashboard
from ..operators.filters import filter_clients
from ..operators.quality import blocked_months, extract_validation
from ..sources.tables import PortfolioTables
from ..storage import latest_version, write_version
from .portfolio import month_rows


def publishable(rows: DataFrame, validation: DataFrame) -> DataFrame:
    """Client rows of the branches and months of which no file was rejected."""
    return rows.join(blocked_months(validation), ["branch_code", "ref_date"], "left_anti")


def publish_month(tables: PortfolioTables, path: str, ref_date: str, min_wage: float = DEFAULT_MIN_WAGE) -> DataFrame:
    """Write the validation of all files, then the month's client rows without the branches
    that it blocks, and return those rows.

    Both are written as new versions, under `validation` and `clients/<month>`, so a rerun
    of a month leaves other months alone and readers never see half a month.
    """
    validation = tables.spark.read.parquet(write_version(extract_validation(tables), f"{path}/validation"))
    rows = publishable(month_rows(tables, ref_date, min_wage=min_wage), validation)
    return tables.spark.read.parquet(write_version(rows, f"{path}/clients/{ref_date}"))


def read_published(spark: SparkSession, path: str, ref_date: str) -> DataFrame | None:
    """The client rows last published for a month, or None when it never was."""
    folder = latest_version(spark, f"{path}/clients/{ref_date}")
    return None if folder is None else spark.read.parquet(folder)


def publish_dashboard(tables: PortfolioTables, path: str, ref_date: str, min_wage: float = DEFAULT_MIN_WAGE, **choices) -> DataFrame:
    """Work out a month's figures of every branch, under the filters that `filter_clients`
    takes, store them as the newest version of that month and return them.  Other months
    keep theirs."""
    figures = branch_dashboard(filter_clients(month_rows(tables, ref_date, min_wage=min_wage), **choices))
    return tables.spark.read.parquet(write_version(figures, f"{path}/dashboard/{ref_date}"))


def read_dashboard(spark: SparkSession, path: str, ref_date: str) -> DataFrame | None:
    """The figures last stored for a month, or None when there are none."""
    folder = latest_version(spark, f"{path}/dashboard/{ref_date}")
    return None if folder is None else spark.read.parquet(folder)
