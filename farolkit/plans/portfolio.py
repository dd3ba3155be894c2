"""The monthly run: extract lines to one enriched row per branch, month and client."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..constants import DEFAULT_MIN_WAGE
from ..operators.normalize import derive_age, derive_recency, type_lines
from ..operators.rollup import CLIENT_COLUMNS, client_rollup
from ..operators.rules import classified
from ..operators.scoring import credit_eligibility, scored
from ..sources.tables import PortfolioTables
from .extracts import _months_key, effective_lines

ENRICHED_COLUMNS = CLIENT_COLUMNS + (
    "farol", "farol_motivos", "is_encarteiravel", "is_impedido", "credit_eligible", "credit_priority_score",
)


def typed_lines(tables: PortfolioTables, months=None, as_of=None) -> DataFrame:
    """Effective lines typed by the normalize rules, with age and recency at `as_of`
    (default: midnight after each line's ref_date)."""
    def build():
        lines = type_lines(effective_lines(tables, months))
        return derive_recency(derive_age(lines, as_of), as_of)
    return tables.memo(("typed_lines", _months_key(months), str(as_of)), build)


def client_table(tables: PortfolioTables, months=None, as_of=None) -> DataFrame:
    """client_rollup over the effective lines of the given months (default: all)."""
    return tables.memo(("client_table", _months_key(months), str(as_of)),
                       lambda: client_rollup(typed_lines(tables, months, as_of)))


def enrich(clients: DataFrame, min_wage=DEFAULT_MIN_WAGE, keep=()) -> DataFrame:
    """Class, reasons, eligibility and priority score, each computed from the row alone.

    `min_wage` is a number or a column (one wage per row, for what-if scenarios).
    """
    out = scored(credit_eligibility(classified(clients, min_wage)), min_wage)
    return out.select(*keep, *ENRICHED_COLUMNS)


def build_portfolio(tables: PortfolioTables, months=None, as_of=None, min_wage: float = DEFAULT_MIN_WAGE) -> DataFrame:
    """Enriched client rows of the given months (default: all)."""
    return tables.memo(("build_portfolio", _months_key(months), str(as_of), float(min_wage)),
                       lambda: enrich(client_table(tables, months, as_of), min_wage))


def month_rows(tables: PortfolioTables, ref_date: str, as_of=None, min_wage: float = DEFAULT_MIN_WAGE) -> DataFrame:
    """Enriched rows of one month; the month filter reaches the file catalog, so only that
    month's files are read into the roll-up."""
    return build_portfolio(tables, [ref_date], as_of, min_wage)


def run_monthly_build(
    tables: PortfolioTables,
    output_path: str,
    months=None,
    as_of=None,
    min_wage: float = DEFAULT_MIN_WAGE,
) -> DataFrame:
    """Write the enriched table partitioned by ref_date.

    Partitions are overwritten dynamically, so rerunning a month replaces that month only,
    and a rerun after a stop rewrites the same rows: the result depends only on the input
    tables and parameters, never on line order or partitioning.
    """
    df = build_portfolio(tables, months, as_of, min_wage)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ref_date")
        .parquet(output_path)
    )
    return tables.spark.read.parquet(output_path).select(*ENRICHED_COLUMNS)
