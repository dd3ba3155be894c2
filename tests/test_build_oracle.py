"""The monthly build over row-delivered files agrees with independent DuckDB SQL."""

import os

import pytest
from pyspark.sql import functions as F

from compare import differences
from farolkit.operators.normalize import derive_age, derive_recency, type_lines
from farolkit.operators.rollup import client_rollup
from farolkit.plans.extracts import effective_extracts, row_lines
from farolkit.plans.portfolio import enrich
from farolkit.sources.tables import load_tables
from farolkit.sql import reference_sql


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_row_build_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    t = load_tables(spark, folder)
    files = effective_extracts(t).where(F.col("delivery") == "rows")
    clients = client_rollup(derive_recency(derive_age(type_lines(row_lines(t, files)))))
    n_spark, n_sql, only_spark, only_sql = differences(enrich(clients), folder, reference_sql("row_client_portfolio"))
    assert n_spark == n_sql
    assert only_spark == [] and only_sql == []
