"""Exact search for the rows with the highest inner products, by two cover trees at once.

Each block of questions and each block of rows gets a cover tree.  A search walks down both:
a pair of nodes is dropped when even the best case of their radii can't reach the worst k-th
score in the group of questions.  What is left at the leaves is scored by matrix products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vector_blocks import Best, Block, in_blocks, search_blocks, whole_vectors

#: Smaller nodes aren't split, nor are nodes whose children would hold fewer points than this on average:
#: for points spread that far apart, one matrix product costs less than a node for each.
LEAF_POINTS = 64
POINTS_A_CHILD = 4


class CoverTree:
    """Nodes of a cover tree: all points of a node lie within its radius of its centre, itself a point.

    The centres of a node's children lie farther from each other than half of the node's radius,
    and the node's own centre is one of them.  The children of a node have adjacent numbers.
    """

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float64)
        squares = np.square(self.points).sum(axis=1)
        apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.points @ self.points.T, 0))
        self.members, centres, self.radius = [np.arange(len(points))], [0], []
        self.children = []
        node = 0
        while node < len(self.members):
            inside, centre = self.members[node], centres[node]
            self.radius.append(apart[centre, inside].max())
            parts = self._cover(apart, inside, centre, self.radius[node]) if len(inside) > LEAF_POINTS else {}
            self.children.append(np.arange(len(centres), len(centres) + len(parts)))
            centres.extend(parts)
            self.members.extend(parts.values())
            node += 1
        self.radius = np.array(self.radius)
        self.centres = self.points[centres]
        self.length = np.sqrt(squares[centres])

    @staticmethod
    def _cover(apart: np.ndarray, inside: np.ndarray, centre: int, radius: float) -> dict[int, np.ndarray]:
        """Points by the nearest of the new centres; none where a split doesn't pay."""
        centres, nearest = [centre], apart[centre, inside]
        while radius and nearest.max() > radius / 2:
            centres.append(inside[nearest.argmax()])
            if len(centres) * POINTS_A_CHILD > len(inside):
                return {}
            nearest = np.minimum(nearest, apart[centres[-1], inside])
        if len(centres) == 1:  # all points are equal
            return {}
        own = apart[np.ix_(centres, inside)].argmin(axis=0)
        return {c: inside[own == k] for k, c in enumerate(centres)}


class _Neighbours:
    """The best rows for a block of questions."""

    def __init__(self, questions: Block, k: int):
        self.questions, self.tree, self.best = questions, CoverTree(questions.parts), Best(len(questions.ids), k)
        self.scored = 0

    def meet(self, rows: Block) -> None:
        if not hasattr(rows, "tree"):  # the first questions of the task meet this block
            rows.tree = CoverTree(rows.parts)
        self._descend(0, rows.tree, np.zeros(1, np.int64), rows)

    def _descend(self, group: int, theirs: CoverTree, nodes: np.ndarray, rows: Block) -> None:
        """Search the given nodes of the rows' tree for a node of questions."""
        ours = self.tree
        nodes = self._within_reach(group, theirs, nodes)
        while len(nodes):
            below = np.concatenate([theirs.children[node] if len(theirs.children[node]) else [node] for node in nodes]).astype(np.int64)
            if len(ours.children[group]):
                for child in ours.children[group]:
                    self._descend(child, theirs, below, rows)
                return
            if len(below) == len(nodes):
                break
            nodes = self._within_reach(group, theirs, below)
        # The most promising nodes come first; they raise the scores that the others have to reach.
        some = 1
        while len(nodes):
            self._score(ours.members[group], theirs, nodes[:some], rows)
            nodes, some = self._within_reach(group, theirs, nodes[some:]), 2 * some

    def _within_reach(self, group: int, theirs: CoverTree, nodes: np.ndarray) -> np.ndarray:
        """The nodes that may hold one of the best rows for a question of the group, the most promising first."""
        ours = self.tree
        width = min(ours.points.shape[1], theirs.points.shape[1])  # beyond a shorter row's end all products are zero
        centre = theirs.centres[nodes, :width] @ ours.centres[group, :width]
        farthest = theirs.length[nodes] + theirs.radius[nodes]
        reach = centre + theirs.radius[nodes] * ours.length[group] + ours.radius[group] * farthest
        # Radii are rounded, so allow a little more. Equal scores count: ids decide between them.
        reach += 1 + 1e-9 * farthest * (ours.length[group] + ours.radius[group])
        order = np.argsort(-reach)
        return nodes[order][reach[order] >= self.best.floor[ours.members[group]].min()]

    def _score(self, asked: np.ndarray, theirs: CoverTree, nodes: np.ndarray, rows: Block) -> None:
        near = np.sort(np.concatenate([theirs.members[node] for node in nodes]))
        width = min(self.tree.points.shape[1], theirs.points.shape[1])
        scores = (self.tree.points[asked, :width] @ theirs.points[near, :width].T).astype(np.int64)
        self.scored += scores.size
        self.best.add_matrix(asked, scores, self.questions.ids[asked, None] != rows.ids[near], rows.ids[near])

    def results(self) -> list[np.ndarray]:
        question, score, partner = self.best.found
        return [self.questions.ids[question], partner, score]


def exact_neighbours(rows: DataFrame, questions: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner product for each question.

    ``questions`` are rows like ``rows``, or some of them; a row is never its own neighbour.
    Each component x is taken as floor(``scale`` * x), so scores are exact whole numbers; equal
    ones are ordered by id.  Ids are whole numbers.  Rows without id or usable vector take no
    part; of several rows with one id, one counts (see ``whole_vectors``).  Shorter vectors are
    read as ending in zeros.  With fewer than ``k`` other rows all are returned; empty tables
    give no rows.
    """
    blocks = in_blocks(whole_vectors(rows, id_column, vector_column, scale))
    asked = in_blocks(whole_vectors(questions, id_column, vector_column, scale))
    found = search_blocks(asked, blocks, lambda block: _Neighbours(block, k), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
