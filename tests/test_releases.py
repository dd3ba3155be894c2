"""Published class counts, stored scores and product orders against plain versions. All rows are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from client_rows import client_rows, told
from farolkit.operators.class_release import publishable_class_counts
from farolkit.operators.uptake import product_uptake_order
from farolkit.plans.score_store import score_quantiles, store_scores

NOVEMBER, DECEMBER = dt.date(2024, 11, 30), dt.date(2024, 12, 31)


def test_hidden_counts_do_not_follow(spark):
    rng, rows = random.Random(5), []
    for branch in range(12):
        for portfolio in ["A", "B", "C", None, ""][: 1 + branch % 5]:
            rows += [dict(branch_code=f"{branch:04}", farol=farol, portfolio=portfolio, client_id="1") for farol in ("Verde", "Cinza") for _ in range(rng.choice([0, 1, 4, 5, 6, 9, 30]))]
    regions = {f"{branch:04}": "NSW"[branch % 3] for branch in range(10)}
    found = {tuple(r)[:-1]: r.clients for r in publishable_class_counts(client_rows(spark, *rows), spark.createDataFrame(list(regions.items()), "branch_code string, region string")).collect()}
    # A group's key is (class, region, branch, portfolio), cut to its level.
    counts = [Counter((r["farol"], regions.get(r["branch_code"]), r["branch_code"], r["portfolio"])[: depth + 1] for r in rows) for depth in range(4)]
    hidden = {key for level in counts for key, n in level.items() if n < 5}
    for upper, lower in itertools.pairwise(counts):
        for key in upper:
            parts = [part for part in lower if part[:-1] == key]
            if len(hidden & {key, *parts}) == 1:
                shown = [part for part in parts if part not in hidden]
                hidden.add(min(shown, key=lambda part: (lower[part], part[-1] is not None, part[-1] or "")))
    expected = {}
    for name, level in zip(("bank", "region", "branch", "portfolio"), counts):
        expected |= {(DECEMBER, key[0], name, *key[1:], *[None] * (4 - len(key))): None if key in hidden else n for key, n in level.items()}
    assert found == expected and len(hidden) > sum(n < 5 for level in counts for n in level.values())


def test_stored_scores_answer_for_any_group(spark, tmp_path):
    rng = random.Random(9)
    rows = [dict(branch_code=f"{rng.randint(1, 4):04}", ref_date=month, credit_priority_score=rng.choice([None, 50.0, rng.uniform(0, 100)])) for month in (NOVEMBER, DECEMBER) for _ in range(6000)]
    path = str(tmp_path / "scores")
    store_scores(client_rows(spark, *rows, dict(branch_code="0009")), path)
    # November again, with other scores: December stays.
    again = [dict(row, credit_priority_score=row["credit_priority_score"] and row["credit_priority_score"] / 2) for row in rows if row["ref_date"] == NOVEMBER]
    stored = store_scores(client_rows(spark, *again), path)
    rows = again + [row for row in rows if row["ref_date"] == DECEMBER]
    for chosen, groups in ((stored, ["ref_date"]), (stored.where("branch_code > '0002'"), []), (stored, ["branch_code"])):
        branches = {"0003", "0004"} if not groups else {"0001", "0002", "0003", "0004"}
        scores = defaultdict(list)
        for row in rows:
            if row["branch_code"] in branches and row["credit_priority_score"] is not None:
                scores[tuple(row[g] for g in groups)].append(row["credit_priority_score"])
        found = told(score_quantiles(chosen, *groups))
        assert len(found) == 3 * len(scores)
        for *group, q, value, n in found:
            known = scores[tuple(group)]
            assert n == len(known) and value in known
            assert sum(s <= value for s in known) >= (q - 0.01) * n and sum(s >= value for s in known) >= (0.99 - q) * n


def test_product_orders(spark):
    rng, lines = random.Random(4), []
    products = ["Cartão", "CARTAO ", "Conta", "Seguro", "Crédito", "Fundo", " ", None]
    for client in range(120):
        for _ in range(rng.randint(0, 7)):
            lines.append(("0001", str(client), rng.choice(products), rng.choice([None, *[dt.datetime(2024, 1, d, 8) for d in range(1, 9)]])))
    lines += [("0001", None, "Conta", dt.datetime(2024, 1, 1))] * 3
    starts = defaultdict(dict)
    for _, client, product, day in lines:
        name = " ".join((product or "").lower().replace("ã", "a").replace("é", "e").split())
        if client and name and day:
            starts[client][name] = min(day, starts[client].get(name, day))
    counts = Counter()
    for days in starts.values():
        for n in range(2, len(days) + 1):
            counts.update(order for order in itertools.permutations(days, n) if all(days[a] < days[b] for a, b in itertools.pairwise(order)))
    total = len(starts)
    table = spark.createDataFrame(lines, "branch_code string, client_id string, product_name string, contract_start_date timestamp_ntz")
    for least in (2, 6):
        expected = {(" > ".join(order), n, total, n / total) for order, n in counts.items() if n >= least}
        assert set(told(product_uptake_order(table, min_share=0.001 if least == 2 else 5.5 / total))) == expected
    assert told(product_uptake_order(table.where("false"))) == []
