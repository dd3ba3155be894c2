"""Class counts for publication, with small groups hidden so that totals don't give them away."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import checkpointed

#: From the whole to the parts; each level is counted within the ones before it.
LEVELS = ("bank", "region", "branch", "portfolio")
PLACES = ("region", "branch_code", "portfolio")
CELL = ("ref_date", "farol")


def _group(depth: int):
    """A level's group as one value: equal structs join even where a name in them is null."""
    return F.struct(*CELL, *PLACES[:depth])


def publishable_class_counts(rows: DataFrame, branches: DataFrame, min_count: int = 5) -> DataFrame:
    """(ref_date, farol, level, region, branch_code, portfolio, clients), null ``clients`` being hidden.

    Counts below ``min_count`` are hidden.  If that leaves exactly one hidden count among a group
    and its parts, the others would give it away, so the smallest part still shown (the first by
    name) is hidden too.  This goes from the bank down to the branches, so what is hidden at one
    level is protected at the next.
    """
    placed = rows.join(branches.select("branch_code", "region").distinct(), "branch_code", "left")
    # Clients are counted once; all that follows works on these counts.
    cells = checkpointed(placed.groupBy(*CELL, *PLACES).agg(F.count(F.lit(1)).alias("clients")))
    above, levels = None, []
    for depth, level in enumerate(LEVELS):
        counts = cells.groupBy(*CELL, *PLACES[:depth]).agg(F.sum("clients").alias("clients"))
        groups = counts.withColumn("hidden", F.col("clients") < min_count)
        if above is not None:
            whole = above.select(_group(depth - 1).alias("whole"), F.col("hidden").alias("whole_hidden"))
            parts = Window.partitionBy("whole")
            groups = groups.withColumn("whole", _group(depth - 1)).join(whole, "whole")
            alone = F.count_if("hidden").over(parts) + F.col("whole_hidden").cast("int") == 1
            smallest = F.row_number().over(parts.orderBy("hidden", "clients", F.asc_nulls_first(PLACES[depth - 1]))) == 1
            groups = groups.withColumn("hidden", F.col("hidden") | (alone & smallest)).drop("whole", "whole_hidden")
        above = checkpointed(groups)
        finer = [F.lit(None).cast("string").alias(place) for place in PLACES[depth:]]
        levels.append(above.select(*CELL, F.lit(level).alias("level"), *PLACES[:depth], *finer, F.when(~F.col("hidden"), F.col("clients")).alias("clients")))
    release = levels[0]
    for level in levels[1:]:
        release = release.unionByName(level)
    return release
