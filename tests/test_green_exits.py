"""Risk and length of being green, on clients made up for the tests."""

import calendar
import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from client_rows import client_rows, told
from farolkit.operators.green_exits import green_exit_model, green_months, green_survival

V, R, C = "Verde", "Vermelho", "Cinza"
MONTHS = [dt.date(2024, m, calendar.monthrange(2024, m)[1]) for m in range(1, 13)]


@pytest.fixture(scope="module")
def year(spark):
    """400 clients; the longer since the last movement, the likelier they leave green."""
    rng, rows = random.Random(6), []
    for client in range(400):
        band, farol = rng.choice(["N01", "N02", "N10", "?"]), rng.choice([V, V, R])
        for month in MONTHS:
            if rng.random() < 0.07:
                continue
            idle = rng.uniform(0, 6)
            rows.append(dict(client_id=str(client), ref_date=month, farol=farol, score_band=band, months_since_movement=idle,
                             income_value=rng.choice([None, 5000.0, 9000.0])))
            farol = (rng.choice([R, C]) if rng.random() < (0.7 if idle > 4.5 else 0.05) else V) if farol == V else rng.choice([V, farol])
    return rows, client_rows(spark, *rows, dict(client_id=None, ref_date=MONTHS[0], farol=V)).persist()


def test_months_know_only_the_past(spark, year):
    rows, table = year
    columns = [c for c in green_months(table).columns if c not in ("branch_code", "left")]
    until = [row for row in told(green_months(table), *columns) if row[1] == MONTHS[6]]
    assert len(until) > 100 and sorted(map(str, until)) == sorted(str(row) for row in told(green_months(table.where("ref_date <= '2024-07-31'")), *columns) if row[1] == MONTHS[6])
    farol = {(r["client_id"], r["ref_date"]): r["farol"] for r in rows}
    following = dict(zip(MONTHS, MONTHS[1:]))
    for client, month, left in told(green_months(table), "client_id", "ref_date", "left"):
        after = farol.get((client, following.get(month)))
        assert left == (None if after is None else after != V)


def test_exits_are_foreseen(year):
    rows, table = year
    found = {(c, m): p for c, m, p in told(green_exit_model(table), "client_id", "ref_date", "p_exit")}
    farol = {(r["client_id"], r["ref_date"]): r["farol"] for r in rows}
    assert set(found) == {key for key, f in farol.items() if f == V and key[1] >= MONTHS[8]}
    assert all(0 <= p <= 1 for p in found.values())
    following = dict(zip(MONTHS, MONTHS[1:]))
    outcome = [(p, farol[c, following[m]] != V) for (c, m), p in found.items() if (c, following.get(m)) in farol]
    pairs = [(a > b) + (a == b) / 2 for (a, left), (b, stayed) in itertools.product(outcome, outcome) if left and not stayed]
    assert sum(pairs) / len(pairs) > 0.75


def test_exit_model_without_two_outcomes(year):
    _, table = year
    assert {p for (p,) in told(green_exit_model(table.where("ref_date > '2024-08-31'")), "p_exit")} == {0.5}
    assert {p for (p,) in told(green_exit_model(table.where("farol = 'Verde'")), "p_exit")} == {0.0}
    assert told(green_exit_model(table.where("false"))) == []


def test_survival_counts_open_periods(year):
    rows, table = year
    months = defaultdict(dict)
    for row in rows:
        months[row["client_id"]][MONTHS.index(row["ref_date"])] = row
    ends = defaultdict(list)
    for known in months.values():
        for start in known:
            if known[start]["farol"] != V or start == 0:
                continue
            before = known.get(start - 1)
            if before["farol"] == V if before else min(known) < start:
                continue
            length = next(n for n in itertools.count(1) if known.get(start + n, {}).get("farol") != V)
            ends[{"N01": 1, "N02": 2, "N10": 10, "?": None}[known[start]["score_band"]]].append((length, start + length in known))
    expected = {}
    for band, periods in ends.items():
        share = 1.0
        for t in range(1, max(periods)[0] + 1):
            at_risk, exits = sum(n >= t for n, _ in periods), periods.count((t, True))
            share *= 1 - exits / at_risk
            expected[band, t] = (at_risk, exits, periods.count((t, False)), pytest.approx(share))
    assert {(r.band, r.t): (r.at_risk, r.exits, r.censored, r.survival) for r in green_survival(table).collect()} == expected
    assert told(green_survival(table.where("false"))) == []
