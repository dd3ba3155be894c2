"""Searches over vectors against brute force on small made-up tables."""

import math

import numpy as np
import pytest

from farolkit.llm import exact_neighbours as neighbours, vector_blocks
from farolkit.llm.exact_neighbours import exact_neighbours
from farolkit.llm.hard_negatives import exact_scores, hard_negatives

rng = np.random.default_rng(3)


def some_vectors():
    """(id, vector, label): groups of near copies, equal vectors, ties and rows that can't take part."""
    centres = rng.normal(size=(12, 6)) / 3
    rows = [(k, [float(x) for x in centres[k % 12] + rng.normal(size=6) / (40 if k % 3 else 2)], int(rng.integers(0, 3))) for k in range(400)]
    rows += [(k, rows[7][1], k % 3) for k in range(400, 440)]
    rows += [(500, None, 1), (600, [1.0, None], 1), (700, [math.nan] * 6, 1), (800, [math.inf, 1.0], 1), (900, [0.5] * 6, None), (None, [0.5] * 6, 1)]
    return rows + [(1000, [], 2), (1100, [0.5, 0.25], 2), rows[100], rows[3]]


def scored(rows, needs_label):
    """{id: (label, {other id: score})}"""
    fit = {i: (v, label) for i, v, label in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and not (needs_label and label is None)}
    whole = {i: [math.floor(256 * x) for x in v] for i, (v, _) in fit.items()}
    return {i: (fit[i][1], {j: sum(a * b for a, b in zip(whole[i], whole[j])) for j in whole if j != i}) for i in whole}


def first(scores, k=5):
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_scores_by_residues_are_exact():
    for width, largest in ((64, 100), (3000, 255), (1, 90_000_000), (5, 20_000_000), (0, 1)):
        left, right = (rng.integers(-largest, largest + 1, (n, width)) for n in (30, 40))
        assert (exact_scores(left, right) == left @ right.T).all()
    assert exact_scores(np.full((1, 5), 20_000_000), np.full((1, 5), -20_000_000)) == -2 * 10**15


def test_neighbours_are_the_best(spark):
    rows = some_vectors()
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, score int").repartition(5)
    found = sorted(tuple(r) for r in exact_neighbours(table, table.where("vec_id % 5 = 0")).collect())
    scores = scored(rows, False)
    assert found == [(i, rank, j, scores[i][1][j]) for i in sorted(scores) if i % 5 == 0 for rank, j in enumerate(first(scores[i][1]), 1)]
    assert exact_neighbours(table.limit(0), table).count() == exact_neighbours(table, table.limit(0)).count() == 0


def test_many_questions_meet_rows_without_broadcast(spark):
    """Questions too large to send to all tasks: pairs of partitions are dealt instead."""
    table = spark.createDataFrame([row[:2] for row in some_vectors()[:300]], "vec_id long, embedding array<double>").repartition(3)
    expected = sorted(exact_neighbours(table, table).collect())
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(exact_neighbours(table, table).collect()) == expected and len(expected) == 1500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_negatives_fill_the_window_of_each_positive(spark):
    rows = some_vectors()
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, rank int").repartition(5)
    found = sorted(tuple(r) for r in hard_negatives(table, table.where("vec_id % 4 = 0")).collect())
    scores, expected = scored(rows, True), []
    for anchor in (i for i in scores if i % 4 == 0):
        label, near = scores[anchor]
        for positive in first({j: s for j, s in near.items() if scores[j][0] == label}):
            fit = {j: s for j, s in near.items() if scores[j][0] != label and 80 * near[positive] <= 100 * s <= 100 * near[positive]}
            expected += [(anchor, positive, rank, j, near[positive], fit[j]) for rank, j in enumerate(first(fit), 1)]
    assert found == sorted(expected) and len(found) > 500
    assert hard_negatives(table.limit(0), table).count() == hard_negatives(table, table.limit(0)).count() == 0


def test_vectors_too_long_for_exact_scores_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too long for exact scores"):
        exact_neighbours(table, table)


def test_search_skips_far_groups():
    """Tight groups of points: the trees leave most pairs unscored and find the same neighbours."""
    centres = rng.integers(-3000, 3000, (30, 16))
    points = centres[rng.integers(0, 30, 2000)] + rng.integers(-20, 20, (2000, 16))
    tree = neighbours.CoverTree(points)
    for node, below in enumerate(tree.children):
        apart = np.sqrt(np.square(points[tree.members[node]] - tree.centres[node]).sum(axis=1))
        assert apart.max() <= tree.radius[node] + 1e-6
        if len(below):
            assert sorted(np.concatenate([tree.members[b] for b in below])) == sorted(tree.members[node])
            gaps = np.sqrt(np.square(tree.centres[below][:, None] - tree.centres[below]).sum(axis=2))
            assert gaps[~np.eye(len(below), dtype=bool)].min() > tree.radius[node] / 2
    blocks = [_block(np.arange(k, 2000, 2), points[k::2]) for k in (0, 1)]
    search = neighbours._Neighbours(blocks[0], 5)
    for block in blocks:
        search.meet(block)
    question, partner, score = search.results()
    scores = points[::2] @ points.T
    expected = [(2 * q, j, scores[q, j]) for q in range(1000) for j in sorted((j for j in range(2000) if j != 2 * q), key=lambda j: (-scores[q, j], j))[:5]]
    assert list(zip(question, partner, score)) == expected
    assert search.scored < 0.2 * 1000 * 2000


def _block(ids, parts):
    block = object.__new__(vector_blocks.Block)
    block.ids, block.parts, block.notes = ids, parts, np.zeros((len(ids), 0), np.int64)
    return block
