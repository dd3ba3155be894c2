"""Month-over-month and bank-wide views on clients made up for the tests."""

import datetime as dt

import pytest

from client_rows import client_rows, told
from farolkit.operators import trends
from farolkit.plans.history import add_month, read_history

V, R, C = "Verde", "Vermelho", "Cinza"
JAN, FEB, MAR, APR = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)


@pytest.fixture(scope="module")
def year(spark):
    row = lambda client, month, farol, **more: dict(client_id=client, ref_date=month, farol=farol, **more)
    return client_rows(
        spark,
        row("1", JAN, R, months_since_movement=None, credit_priority_score=50.0, score_band="N05", farol_motivos=["x"]),
        row("1", FEB, V, months_since_movement=1.0, credit_priority_score=70.0, score_band="N02", max_delay_days=20.0),
        row("1", MAR, V, months_since_movement=18.0, credit_priority_score=65.0, score_band="N02"),
        row("1", APR, C, months_since_movement=18.5, credit_priority_score=10.0, score_band="N02", portfolio="A"),
        row("2", JAN, R, months_since_movement=7.0),
        row("2", MAR, V, months_since_movement=6.0),  # no row in February: no consecutive months
        row(None, JAN, R), row(None, FEB, V),
        row("1", FEB, R, branch_code="0002"),
    )


def test_consecutive_months_only(year):
    assert sorted(told(trends.farol_transitions(year))) == [(FEB, R, V, 1), (MAR, V, V, 1), (APR, V, C, 1)]
    assert told(trends.newly_green_clients(year)) == [("0001", FEB, "1", R, ["x"], 70.0)]
    assert told(trends.clients_turned_lost(year)) == [("0001", APR, "1", 18.0, 18.5, "A")]
    assert told(trends.dormant_reactivation(year)) == [("0001", FEB, "1", None, 1.0, V)]
    drift = sorted(told(trends.priority_score_drift(year), "ref_date", "delta", "class_changed"))
    assert drift == [(FEB, 20.0, True), (MAR, -5.0, False), (APR, -55.0, True)]
    assert told(trends.farol_transitions(year.where("false"))) == []


def test_delay_trend_counts_green_clients(year):
    found = {(r.ref_date, r.bucket_atraso): r.clientes for r in trends.delay_bucket_trend(year).collect()}
    assert len(found) == 4 * 5 and sum(found.values()) == 4
    assert found[FEB, "16-30"] == 1 and found[FEB, "0"] == 1 and found[MAR, "0"] == 2 and found[APR, "0"] == 0


HISTORY = [
    ("0001", "1", JAN, JAN, R, 1, False), ("0001", "1", FEB, MAR, V, 2, False), ("0001", "1", APR, APR, C, 1, True),
    ("0001", "2", JAN, JAN, R, 1, False), ("0001", "2", MAR, MAR, V, 1, True), ("0002", "1", FEB, FEB, R, 1, True),
]


def test_class_history(year):
    assert sorted(told(trends.client_class_history(year))) == HISTORY


def test_stored_history_and_snapshots_agree_with_history_of_known_months(year, tmp_path):
    folder = str(tmp_path / "history")
    months = [JAN, FEB, MAR, APR]
    for month in months:
        add_month(year.where(year.ref_date == month), folder, str(month))
    snapshots = trends.class_history_snapshots(trends.client_class_history(year), months)
    for month in months:
        expected = sorted(told(trends.client_class_history(year.where(year.ref_date <= month))))
        assert sorted(told(read_history(year.sparkSession, folder, str(month)))) == expected
        assert sorted(told(snapshots.where(snapshots.snapshot_date == month).drop("snapshot_date"))) == expected
    with pytest.raises(ValueError, match="already reaches"):
        add_month(year.where(year.ref_date == FEB), folder, str(FEB))
