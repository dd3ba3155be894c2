"""Laws of the enriched table and of the distributed helpers, on sample tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farolkit import constants as K
from farolkit import jobs


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    return jobs.client_portfolio_build(spark, sf001).cache()


def test_enriched_laws(enriched):
    agg = enriched.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("farol").isin(*K.CLASSES)).alias("classed"),
        F.count_if(F.size("farol_motivos") == 0).alias("empty"),
        F.min("credit_priority_score").alias("lo"), F.max("credit_priority_score").alias("hi"),
        F.count_if(F.col("credit_eligible") != F.col("is_encarteiravel")).alias("elig_mismatch"),
    ).first()
    assert agg["n"] == agg["classed"] > 0
    assert agg["empty"] == 0
    assert 0 <= agg["lo"] and agg["hi"] <= 100
    assert agg["elig_mismatch"] == 0
    keys = enriched.groupBy("branch_code", "ref_date", "client_id").count().where("count > 1").count()
    assert keys == 0


def test_result_ignores_physical_order(spark, sf001, enriched):
    from farolkit.sources.tables import load_tables
    from farolkit.plans import portfolio
    t = load_tables(spark, sf001)
    t._cache["holding_rows"] = t.holding_rows.repartition(7).sortWithinPartitions(F.rand(3))
    again = portfolio.build_portfolio(t)
    cols = ["branch_code", "ref_date", "client_id", "client_name", "farol", "credit_priority_score", "products_count"]
    a = sorted(tuple(r) for r in enriched.select(*cols).fillna("").collect())
    b = sorted(tuple(r) for r in again.select(*cols).fillna("").collect())
    assert a == b
