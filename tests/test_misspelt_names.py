"""Misspelt duplicates against a comparison of all pairs. All names are made up for the test."""

import datetime as dt
import itertools
import random

from client_rows import client_rows
from farolkit.operators.misspelt_names import misspelt_duplicate_clients


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_pairs_are_all_pairs_within_two_edits(spark):
    rng, people = random.Random(12), []
    names = ["ana li", "a b", "maria souza", "jose da silva neto", "bea costa 日本", "x" * 200 + " y", "abababab abab"]
    for name in names:
        for _ in range(25):
            spelt = list(name)
            for _ in range(rng.randint(0, 3)):
                place = rng.randrange(len(spelt))
                spelt[place:place + rng.randint(0, 1)] = rng.choice(["", "a", "m", "é", "b"])
            birth = rng.choice([None, dt.datetime(rng.choice([1980, 1981]), rng.choice([3, 4]), rng.choice([5, 6, 7]))])
            people.append((rng.choice(["0001", "0002"]), f"{len(people):03}", "".join(spelt).upper(), birth))
    people += [("0001", "900", "maria", None), ("0001", "901", None, None), ("0001", None, "Maria Souza", None)]
    rows = client_rows(spark, *[dict(zip(("branch_code", "client_id", "client_name", "birth_date"), p)) for p in people])
    fold = lambda name: " ".join(name.lower().replace("é", "e").split())
    known = sorted((b, c, fold(n), d) for b, c, n, d in people if c and n and len(n.split()) > 1)
    expected = set()
    for (b1, c1, n1, d1), (b2, c2, n2, d2) in itertools.combinations(known, 2):
        agree = not (d1 and d2) or (d1.day == d2.day) + (d1.month == d2.month) + (d1.year == d2.year) >= 2
        if agree and edits(n1, n2) <= 2 and not (n1 == n2 and d1 and d1 == d2):
            expected.add((b1, c1, b2, c2, edits(n1, n2)))
    found = [tuple(r) for r in misspelt_duplicate_clients(rows).collect()]
    assert len(found) == len(set(found)) > 500 and set(found) == expected
    assert misspelt_duplicate_clients(rows.where("false")).count() == 0
