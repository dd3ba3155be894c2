"""Filters, month reports and lists on small sets of clients made up for the tests; expected
rows are worked out by hand."""

import pytest

from client_rows import client_rows, told
from farolkit.operators import filters, reports

V, R, C = "Verde", "Vermelho", "Cinza"


@pytest.fixture(scope="module")
def month(spark):
    return client_rows(
        spark,
        dict(client_id="1", client_name="Ana Maria Souza", farol=V, portfolio="A", income_value=100.0, products_count=1, credit_eligible=True,
             credit_priority_score=80.0, max_delay_days=None, score_band=" n01 ", employment_link=" CLT", agency_is_main=True, potential_pct=5.0),
        dict(client_id="2", client_name="Rui", farol=V, portfolio=None, income_value=300.0, products_count=3, credit_eligible=False,
             credit_priority_score=90.0, max_delay_days=15.0, score_band="N01", employment_link="CLT", potential_pct=9.0),
        dict(client_id="3", farol=R, portfolio="A", income_value=None, products_count=2, farol_motivos=["x", "y"], max_delay_days=15.5,
             credit_priority_score=80.0, agency_is_main=False, months_since_movement=2.0),
        dict(client_id="4", farol=R, portfolio=" ", income_value=200.0, products_count=2, farol_motivos=["y"], credit_priority_score=None,
             agency_is_main=True, months_since_movement=1.0),
        dict(client_id=None, farol=C, portfolio="B", income_value=400.0, products_count=4, farol_motivos=["z"], employment_link="Não informado"),
        dict(client_id="6", farol=V, portfolio="A", income_value=500.0, products_count=0, credit_eligible=True, credit_priority_score=80.0,
             max_delay_days=60.0, score_band=None, employment_link=""),
    )


@pytest.fixture(scope="module")
def nobody(month):
    return month.where("false")


def test_portfolio_options_leave_out_blank_ones(month, nobody):
    assert sorted(told(filters.portfolio_options(month))) == [("A", 1), ("B", 2)]
    assert told(filters.portfolio_options(nobody)) == []


@pytest.mark.parametrize("choices, kept", [
    ({}, {"1", "2", "3", "4", None, "6"}),
    ({"classes": []}, set()),
    ({"classes": [R]}, {"3", "4"}),
    ({"portfolios": ["A"]}, {"1", "3", "6"}),
    ({"portfolios": [None]}, {"2"}),
    ({"portfolios": ["B", None]}, {"2", None}),
    ({"min_income": 200}, {"2", "4", None, "6"}),
    ({"only_main": True}, {"1", "4"}),
    ({"classes": [V], "portfolios": ["A"], "min_income": 100.5}, {"6"}),
])
def test_filters(month, choices, kept):
    assert {r.client_id for r in filters.filter_clients(month, **choices).collect()} == kept


def test_headline_figures(month, nobody):
    assert told(reports.executive_kpis(month)) == [(6, 3, 2, 1, 300.0, 2.0)]
    assert told(reports.executive_kpis(month.where("client_id in ('1', '2')"))) == [(2, 2, 0, 0, 200.0, 2.0)]
    assert told(reports.executive_kpis(nobody)) == [(0, 0, 0, 0, None, None)]


def test_credit_figures_count_green_clients_only(month, nobody):
    (green, eligible, share, score), = told(reports.credit_kpis(month))
    assert (green, eligible) == (3, 2) and share == pytest.approx(2 / 3) and score == pytest.approx(250 / 3)
    assert told(reports.credit_kpis(nobody)) == [(0, 0, 0.0, None)]


def test_clients_by_class_and_portfolio(month, nobody):
    assert told(reports.farol_distribution(month), "farol", "clients", "position") == [(V, 3, 1), (R, 2, 2), (C, 1, 3)]
    assert sum(r.share for r in reports.farol_distribution(month).collect()) == pytest.approx(1)
    assert told(reports.clients_by_portfolio(month)) == [(None, 1), (" ", 1), ("B", 1), ("A", 3)]
    assert told(reports.green_by_portfolio(month)) == [(None, 1), ("A", 2)]
    assert told(reports.farol_distribution(nobody)) == told(reports.clients_by_portfolio(nobody)) == []


def test_most_frequent_links_and_reasons(month, nobody):
    # Missing links and those that say so count together; an empty text is a label of its own.
    assert told(reports.top_employment_links(month)) == [("", 1), ("CLT", 2), ("Não informado", 3)]
    assert told(reports.top_employment_links(month, n=1)) == [("Não informado", 3)]
    assert told(reports.top_red_reasons(month)) == [("x", 1), ("y", 2)]
    assert told(reports.top_red_reasons(nobody)) == []


def test_green_clients_by_delay_and_band(month, nobody):
    assert told(reports.delay_buckets(month)) == [("0", 1, 1), ("1-15", 2, 1), ("16-30", 3, 0), ("31-59", 4, 0), ("60+", 5, 1)]
    assert [r[2] for r in told(reports.delay_buckets(nobody))] == [0] * 5
    assert told(reports.score_band_distribution(month)) == [("NÃO INFORMADO", 1), ("N01", 2)]
