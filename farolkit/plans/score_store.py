"""Stored summaries of credit priority scores, from which quantiles of any branches and months follow.

Each branch and month has one sketch of a few kilobytes.  Sketches merge, so a question about a
region's quarter reads these and no client rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keeps ranks within about a third of a percent; twice the size halves that.
SKETCH_SIZE = 1000


def store_scores(rows: DataFrame, path: str) -> DataFrame:
    """Summarize each branch and month of ``rows`` under ``path``, replacing only the months given, and return all that is stored."""
    scores = rows.groupBy("branch_code", "ref_date").agg(F.kll_sketch_agg_double("credit_priority_score", SKETCH_SIZE).alias("scores"))
    scores.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ref_date").parquet(path)
    return rows.sparkSession.read.schema("branch_code string, scores binary, ref_date date").parquet(path)


def score_quantiles(stored: DataFrame, *groups: str | Column, qs=(0.1, 0.5, 0.9)) -> DataFrame:
    """(*groups, q, value, n): actual scores at the given shares of each group's stored summaries.

    Choose branches and months by filtering ``stored``.  The rank of ``value`` is off by less
    than one percent of the ``n`` scores.
    """
    merged = stored.where("scores is not null").groupBy(*groups).agg(F.kll_merge_agg_double("scores", SKETCH_SIZE).alias("_all"))
    named = [c for c in merged.columns if c != "_all"]
    counted = merged.withColumn("n", F.kll_sketch_get_n_double("_all")).where("n > 0")
    values = F.explode(F.array(*[F.struct(F.lit(float(q)).alias("q"), F.kll_sketch_get_quantile_double("_all", F.lit(float(q))).alias("value")) for q in qs]))
    return counted.select(*named, "n", values.alias("_v")).select(*named, "_v.q", "_v.value", "n")
