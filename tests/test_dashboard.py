"""The dashboard of every branch against the single reports, and product pairs counted by hand,
on small sets of clients made up for the tests."""

import pytest

from client_rows import client_rows, told
from farolkit.operators import reports
from farolkit.operators.affinity import product_affinity
from farolkit.operators.dashboard import branch_dashboard
from farolkit.plans.publish import publish_dashboard, read_dashboard
from farolkit.sources.tables import load_tables

V, R, C = "Verde", "Vermelho", "Cinza"
LABELS = {"farol_distribution": ("farol", "clients"), "clients_by_portfolio": ("portfolio", "clientes"), "green_by_portfolio": ("portfolio", "clientes_verde"),
          "top_employment_links": ("employment_link", "clientes"), "top_red_reasons": ("motivo", "qtde"), "delay_buckets": ("bucket_atraso", "clientes"),
          "score_band_distribution": ("score", "clientes")}


@pytest.fixture(scope="module")
def clients(spark):
    rows = [dict(branch_code=("0001", "0002", None)[k % 3], client_id=str(k), farol=(V, V, R, C, V)[k % 5], portfolio=("A", None, " ")[k % 7 % 3],
                 income_value=None if k % 4 == 0 else 100.0 * (k % 11), age=float(20 + k), products_count=k % 4, credit_eligible=k % 2 == 0,
                 credit_priority_score=k * 1.7, max_delay_days=(None, 0.0, 15.0, 60.0)[k % 4], score_band=(" n01", None, "N02")[k % 3 - 1],
                 farol_motivos=[] if k % 10 == 2 else [f"reason {k % 17}", "usual"], employment_link=f" link {k % 14}" if k % 6 else None) for k in range(60)]
    # A branch without any green client, income or age.
    return client_rows(spark, *rows, dict(branch_code="0003", client_id="x", farol=R))


@pytest.mark.parametrize("branch", ["0001", None, "0003"])
def test_each_branch_has_the_figures_of_the_single_reports(clients, branch):
    found = {(r.report, r.item): (r.value, r.bin_start, r.bin_end) for r in branch_dashboard(clients).collect() if r.branch_code == branch}
    own = clients.where(clients.branch_code.eqNullSafe(branch))
    expected = {}
    for report in ("executive_kpis", "credit_kpis"):
        expected |= {(report, item): (value, None, None) for item, value in getattr(reports, report)(own).first().asDict().items()}
    for report, (label, count) in LABELS.items():
        expected |= {(report, item): (value, None, None) for item, value in told(getattr(reports, report)(own), label, count)}
    for report in ("age_histogram", "income_histogram", "recency_histogram", "credit_score_histogram"):
        expected |= {(report, str(r.bin)): (r["count"], r.bin_start, r.bin_end) for r in getattr(reports, report)(own).collect()}
    assert found == expected


def test_dashboard_of_nobody_is_empty(clients):
    assert told(branch_dashboard(clients.where("false"))) == []


def test_a_rerun_replaces_its_month_only(spark, sf0001, tmp_path):
    tables = load_tables(spark, sf0001)
    november = publish_dashboard(tables, str(tmp_path), "2024-11-30").count()
    whole = publish_dashboard(tables, str(tmp_path), "2024-12-31").count()
    green = publish_dashboard(tables, str(tmp_path), "2024-12-31", classes=[V])
    assert 0 < green.count() < whole
    assert sorted(told(read_dashboard(spark, str(tmp_path), "2024-12-31")), key=str) == sorted(told(green), key=str)
    assert read_dashboard(spark, str(tmp_path), "2024-11-30").count() == november
    assert read_dashboard(spark, str(tmp_path), "2024-10-31") is None


def test_products_held_together(spark):
    held = [["Crédito", "CONTA", "conta "], ["credito", "Conta"], ["Conta", "Seguro", "  "], [], None, ["Seguro"]]
    rows = [dict(client_id=str(k), products_list=products) for k, products in enumerate(held)] + [dict(client_id=None, products_list=["Conta", "Credito"])]
    assert sorted(told(product_affinity(client_rows(spark, *rows)))) == [("conta", "credito", 6, 3, 2, 2, 2.0), ("conta", "seguro", 6, 3, 2, 1, 1.0)]
    assert told(product_affinity(client_rows(spark, *rows).where("false"))) == []
