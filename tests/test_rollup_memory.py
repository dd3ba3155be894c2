"""The roll-up keeps the clients of a task in memory instead of sorting their lines."""

from pyspark.sql import functions as F

from farolkit.constants import LINE_FIELDS
from farolkit.operators.normalize import derive_age, derive_recency, type_lines
from farolkit.operators.rollup import client_rollup
from farolkit.sources.tables import load_tables


def _tasks_that_sorted(plan):
    own = plan.metrics().get("numTasksFallBacked")
    children = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(_tasks_that_sorted(children.apply(i)) for i in range(children.size()))


def test_many_clients_without_sorting_lines(spark, tmp_path):
    load_tables(spark, str(tmp_path))
    fields = [F.col("id").cast("string").alias("client_id"), *[F.lit("1").alias(f) for f in LINE_FIELDS if f != "client_id"]]
    lines = spark.range(500).coalesce(1).select(
        F.lit("0001").alias("branch_code"), F.lit("2024-12-31").cast("date").alias("ref_date"),
        F.lit(1).alias("extract_id"), F.col("id").alias("line_no"), *fields)
    clients = client_rollup(derive_recency(derive_age(type_lines(lines))))
    assert len(clients.collect()) == 500
    assert _tasks_that_sorted(clients._jdf.queryExecution().executedPlan()) == 0
