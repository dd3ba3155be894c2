"""Helpers that must hold when the data outgrows one task."""

from farolkit import jobs
from farolkit.operators.components import connected_components
from farolkit.operators.filters import portfolio_options_by_branch
from farolkit.sources.tables import load_tables


def test_components_of_long_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(1, 150)]
    star = [(1000, k) for k in range(1001, 1100)]
    edges = spark.createDataFrame(chain + star + [(5, 5), (7, None), (2000, 2001), (2001, 2000)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {**{k: 1 for k in range(1, 151)}, **{k: 1000 for k in range(1000, 1100)}, 2000: 2000, 2001: 2000}
    assert connected_components(edges.where("a < 0"), "a", "b").count() == 0


def test_options_are_numbered_within_branch_and_month(spark):
    rows = [("1", "2024-01-31", "b"), ("1", "2024-01-31", " a"), ("1", "2024-01-31", "b"), ("1", "2024-01-31", "  "), ("2", "2024-01-31", None), ("2", "2024-02-29", "c")]
    found = portfolio_options_by_branch(spark.createDataFrame(rows, "branch_code string, ref_date string, portfolio string"))
    assert sorted(map(tuple, found.collect())) == [("1", "2024-01-31", " a", 1), ("1", "2024-01-31", "b", 2), ("2", "2024-02-29", "c", 1)]


def test_jobs_take_another_month_order_and_filter(spark, sf0001):
    rows = jobs.action_list(spark, sf0001, month="2024-06-30", sort_by="recency", classes=["Verde", "Vermelho"]).toPandas()
    whole = jobs.farol_distribution(spark, sf0001, month="2024-06-30").toPandas().set_index("farol")
    assert len(rows) == whole.drop("Cinza").iloc[:, 0].sum() and sorted(rows["rank"]) == list(range(1, len(rows) + 1))


def test_long_stages_run_in_methods_that_the_jvm_compiles(spark, sf0001):
    limit = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(limit)
    for given, expected in ((65535, 8000), (4000, 4000)):
        spark.conf.set(limit, given)
        load_tables(spark, sf0001)
        assert int(spark.conf.get(limit)) == expected
    spark.conf.set(limit, before)


def test_fill_rates_shuffle_no_texts(spark, sf0001):
    plan = jobs.field_fill_rates(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
