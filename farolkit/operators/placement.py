"""Places green clients without a portfolio into the portfolios of their branch."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import constants as K
from ..functions import ustrip
from ..storage import checkpointed
from .stats import exact_quantiles


def portfolio_rooms(green: DataFrame) -> DataFrame:
    """(branch_code, portfolio, typical_income, room) for (branch_code, portfolio, income_value) rows of green clients.

    All portfolios of a branch may hold equally many of its green clients, rounded up; ``room``
    is what is left of that.  ``typical_income`` is the median of those who hold it.
    """
    holders = green.where("portfolio is not null")
    held = holders.groupBy("branch_code", "portfolio").agg(F.count(F.lit(1)).alias("held"))
    branches = green.groupBy("branch_code").agg(F.count(F.lit(1)).alias("clients")).join(held.groupBy("branch_code").agg(F.count(F.lit(1)).alias("portfolios")), "branch_code")
    incomes = exact_quantiles(holders, ["branch_code", "portfolio"], "income_value", [0.5], midpoint_mean=True)
    return held.join(branches, "branch_code").join(incomes.select("branch_code", "portfolio", F.col("value").alias("typical_income")), ["branch_code", "portfolio"], "left") \
        .select("branch_code", "portfolio", "typical_income", F.greatest(F.ceil(F.col("clients") / F.col("portfolios")) - F.col("held"), F.lit(0)).alias("room"))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let clients choose in turn; a branch's first row brings its portfolios, whose room is kept between batches."""
    branch, rooms = None, {}
    for batch in batches:
        chosen = []
        for row in batch.to_pylist():
            if row["branch_code"] != branch:
                branch = row["branch_code"]
                rooms = {p["portfolio"]: p["room"] for p in row["portfolios"] or ()}
                typical = [(p["portfolio"], p["typical_income"]) for p in row["portfolios"] or ()]
            income = row["income_value"]
            # Portfolios are unordered where an income is unknown, so they come last, by name.
            far = lambda other: float("inf") if income is None or other is None else abs(other - income)
            nearest = sorted((far(other), name) for name, other in typical)
            choice = next((place for place, (_, name) in enumerate(nearest) if rooms[name] > 0), None)
            if choice is None:
                chosen.append((None, None))
            else:
                rooms[nearest[choice][1]] -= 1
                chosen.append((nearest[choice][1], choice + 1))
        if chosen:
            names, places = zip(*chosen)
            yield pa.RecordBatch.from_arrays([batch["branch_code"], batch["client_id"], pa.array(names, pa.string()), pa.array(places, pa.int32())],
                                             ["branch_code", "client_id", "portfolio", "choice"])


def portfolio_placement(rows: DataFrame) -> DataFrame:
    """(branch_code, client_id, portfolio, choice) for each green client of a month without a portfolio.

    The best credit opportunities choose first (then the smaller client id).  Each takes, of the
    branch's portfolios with room, the one whose median income is nearest the client's own, by
    label where equally near.  ``choice`` tells which of the client's wishes that was, full
    portfolios included.  Both are null in a branch without portfolios.

    Who chooses later depends on who chose before, so a branch's clients pass through one task:
    as a sorted stream, of which the task keeps only the rooms of the branch's portfolios.
    """
    green = checkpointed(rows.where((F.col("farol") == K.GREEN) & F.col("client_id").isNotNull()).select(
        "branch_code", "client_id", F.when(ustrip(F.col("portfolio")) != "", F.col("portfolio")).alias("portfolio"), "income_value", "credit_priority_score"))
    listed = portfolio_rooms(green).groupBy("branch_code").agg(F.collect_list(F.struct("portfolio", "typical_income", "room")).alias("portfolios"))
    seekers = green.where("portfolio is null").drop("portfolio").join(listed, "branch_code", "left")
    in_turn = seekers.repartition("branch_code").sortWithinPartitions("branch_code", F.desc("credit_priority_score"), "client_id")
    return in_turn.mapInArrow(_place, "branch_code string, client_id string, portfolio string, choice int")
