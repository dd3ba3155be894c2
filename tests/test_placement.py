"""Placement of clients into portfolios against a plain version, one client after the other."""

import math
import random
import statistics

from client_rows import client_rows
from farolkit.operators.placement import portfolio_placement


def test_clients_choose_in_turn(spark):
    rng, rows = random.Random(2), []
    for branch, labels in (("0001", "ABCDEF"), ("0002", "AB"), ("0003", "")):
        for k in range(150):
            label = rng.choice(labels[: 1 + k % 6] or [None]) if rng.random() < 0.6 else rng.choice([None, "", "  "])
            rows.append(dict(branch_code=branch, client_id=f"{k:03}", farol=rng.choice(["Verde", "Verde", "Cinza"]), portfolio=label,
                             income_value=rng.choice([None, float(rng.randint(1, 40) * 500)]), credit_priority_score=float(rng.randint(0, 20))))
    rows.append(dict(branch_code="0001", client_id=None, farol="Verde", portfolio="Z"))
    found = {(r.branch_code, r.client_id): (r.portfolio, r.choice) for r in portfolio_placement(client_rows(spark, *rows)).collect()}
    expected = {}
    for branch in ("0001", "0002", "0003"):
        green = [r for r in rows if r["branch_code"] == branch and r["farol"] == "Verde" and r["client_id"]]
        held = {}
        for r in green:
            if (r["portfolio"] or "").strip():
                held.setdefault(r["portfolio"], []).append(r["income_value"])
        rooms = {p: math.ceil(len(green) / len(held)) - len(incomes) for p, incomes in held.items()}
        told = {p: [i for i in incomes if i is not None] for p, incomes in held.items()}
        median = {p: statistics.median(incomes) if incomes else math.inf for p, incomes in told.items()}
        for r in sorted((r for r in green if not (r["portfolio"] or "").strip()), key=lambda r: (-r["credit_priority_score"], r["client_id"])):
            income = r["income_value"]
            wishes = sorted(held, key=lambda p: (0 if income is None else abs(median[p] - income), p))
            choice = next((k for k, p in enumerate(wishes, 1) if rooms[p] > 0), None)
            expected[branch, r["client_id"]] = (wishes[choice - 1], choice) if choice else (None, None)
            if choice:
                rooms[wishes[choice - 1]] -= 1
    assert found == expected
    assert {choice for _, choice in found.values()} >= {None, 1, 2, 3}
    assert portfolio_placement(client_rows(spark, *rows).where("false")).count() == 0
