"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are exact whole numbers although the matrix products run in single precision.  The
components are taken modulo several small primes; each product of such residues is small
enough to be exact, and the Chinese remainder theorem gives the signed score back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .vector_blocks import Best, Block, in_blocks, search_blocks, whole_vectors

#: Prime moduli. The largest residue is 125, so 1,024 products add up to less than 2^24.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
EXACT_TERMS = 1024
#: Questions scored at once, so that the matrices stay in the processor's cache.
SCORED_AT_ONCE = 256


def _centred(numbers: np.ndarray, prime: int) -> np.ndarray:
    """The residues nearest zero."""
    return numbers - prime * np.rint(numbers * np.float32(1 / prime))


def _residues(parts: np.ndarray, prime: int) -> np.ndarray:
    half = prime // 2
    return ((parts + half) % prime - half).astype(np.float32)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two whole-number matrices, exact up to 2^53."""
    width = min(left.shape[1], right.shape[1])  # beyond a shorter row's end all products are zero
    left, right = left[:, :width], right[:, :width]
    length = lambda parts: np.sqrt(np.square(parts.astype(np.float64)).sum(axis=1).max(initial=0))
    highest = int(length(left) * length(right)) + 1
    scores, weight, digits = np.zeros((len(left), len(right))), 1, []
    for prime in PRIMES:
        ours, theirs = _residues(left, prime), _residues(right, prime)
        digit = np.zeros(scores.shape, np.float32)
        for start in range(0, width, EXACT_TERMS):
            digit += _centred(ours[:, start:start + EXACT_TERMS] @ theirs[:, start:start + EXACT_TERMS].T, prime)
        # The score is digit + prime * next digit + ...: take off the known digits one by one.
        for known, modulus in digits:
            digit = _centred((digit - known) * np.float32(pow(modulus, -1, prime)), prime)
        digit = _centred(digit, prime)
        digits.append((digit, prime))
        scores += np.multiply(digit, weight, dtype=np.float64)
        weight *= prime
        if weight > 4 * highest:
            break
    return scores.astype(np.int64)


class _Positives:
    """The best rows of each anchor's own label."""

    def __init__(self, anchors: Block, k: int):
        self.anchors, self.best = anchors, Best(len(anchors.ids), k)

    def meet(self, rows: Block) -> None:
        ours, theirs = self.anchors.notes[:, 0], rows.notes[:, 0]
        for label in np.intersect1d(ours, theirs):
            fellows = np.flatnonzero(theirs == label)
            asked = np.flatnonzero(ours == label)
            for start in range(0, len(asked), SCORED_AT_ONCE):
                some = asked[start:start + SCORED_AT_ONCE]
                other = self.anchors.ids[some, None] != rows.ids[fellows]
                self.best.add_matrix(some, exact_scores(self.anchors.parts[some], rows.parts[fellows]), other, rows.ids[fellows])

    def results(self) -> list[np.ndarray]:
        anchor, score, partner = self.best.found
        return [self.anchors.ids[anchor], partner, score]


class _Negatives:
    """The best rows of other labels within the score window of each positive.

    The anchors' notes are their label, the number of positives, then each positive's id,
    highest and lowest score allowed.
    """

    def __init__(self, anchors: Block, positives: int, k: int):
        self.anchors, self.positives = anchors, positives
        self.ids, self.high, self.low = (anchors.notes[:, 2 + part * positives:][:, :positives] for part in range(3))
        self.known = np.arange(positives) < anchors.notes[:, 1:2]
        self.best = Best(len(anchors.ids) * positives, k)

    def meet(self, rows: Block) -> None:
        for start in range(0, len(self.anchors.ids), SCORED_AT_ONCE):
            some = slice(start, start + SCORED_AT_ONCE)
            scores = exact_scores(self.anchors.parts[some], rows.parts)
            low = np.where(self.known[some], self.low[some], np.iinfo(np.int64).max).min(axis=1)
            near = (scores >= low[:, None]) & (self.anchors.notes[some, :1] != rows.notes[:, 0])
            anchor, column = np.nonzero(near)
            score, anchor = scores[anchor, column], anchor + start
            for place in range(self.positives):
                pair = anchor * self.positives + place
                fits = self.known[anchor, place] & (score <= self.high[anchor, place]) & (score >= self.low[anchor, place]) & (score >= self.best.floor[pair])
                self.best.add(pair[fits], score[fits], rows.ids[column[fits]])

    def results(self) -> list[np.ndarray]:
        pair, score, partner = self.best.found
        anchor, place = pair // self.positives, pair % self.positives
        return [self.anchors.ids[anchor], self.ids[anchor, place], self.high[anchor, place], partner, score]


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` are rows like ``rows``, or some of them.  A score is the inner product with the
    anchor, each component x taken as floor(``scale`` * x); higher ones come first, then smaller
    ids.  An anchor's positives are the best rows of its label, other than its own id.
    For each of them, the best rows of other labels are returned whose score is at most the
    positive's and at least ``least_percent`` of it.

    Ids and labels are whole numbers.  Rows without label, id or usable vector take no part; of
    several rows with one id, one counts (see ``whole_vectors``).  Shorter vectors are read as
    ending in zeros.  Anchors without positives, positives without such negatives and empty
    tables give no rows.
    """
    told = lambda some: whole_vectors(some, id_column, vector_column, scale, f"if({label_column} is null, null, array({label_column}))")
    blocks, asking = in_blocks(told(rows)), told(anchors)
    near = search_blocks(in_blocks(asking), blocks, lambda block: _Positives(block, positives), "anchor_id bigint, positive_id bigint, score bigint")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)

    # ceil(percent * score / 100), in whole numbers
    low = -F.floor(-F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    listed = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score", low.alias("low")))).alias("near"))
    filled = lambda field: F.slice(F.concat(F.col(f"near.{field}"), F.array_repeat(F.lit(0).cast("long"), positives)), 1, positives)
    windows = asking.join(listed, "id").select(
        "id", F.concat("notes", F.array(F.size("near").cast("long")), filled("positive_id"), filled("score"), filled("low")).alias("notes"), "parts")
    found = search_blocks(in_blocks(windows), blocks, lambda block: _Negatives(block, positives, negatives),
                          "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
