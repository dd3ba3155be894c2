"""Whole-number vectors in blocks, so that tasks compare many of them by one matrix product.

A search joins every block of questions with every block of rows.  Spark sends the questions
to all tasks while their table is small, and deals pairs of partitions to tasks beyond that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import work_folder

#: Rows of a block: two of them make a score matrix of 32 MB.
BLOCK_ROWS = 2048
#: Squared lengths stay below this, so that every score is exact as a double too.
LONGEST = 2.0**53
BLOCK = "ids binary, notes binary, parts binary, rows int"


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int = 256, note: str = "array()") -> DataFrame:
    """(id, notes, parts): one vector for each id, each component x as floor(scale * x).

    ``note`` is an SQL expression of whole numbers that go with each row; rows where it is
    null are left out, as are those whose id or vector is null or whose vector has a null or
    non-finite component.  Of several rows with one id, the least (by note, then vector) counts.
    A vector too long for exact scores (its squared length, scaled, is 2^53 or more) is an error.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    told = rows.select(F.col(id_column).cast("long").alias("id"), F.expr(note).cast("array<bigint>").alias("notes"),
                       F.col(vector_column).cast("array<double>").alias("vector"))
    told = told.where(F.col("id").isNotNull() & F.col("notes").isNotNull() & F.forall("vector", finite))
    one = told.groupBy("id").agg(F.min(F.struct("notes", "vector")).alias("row"))
    return one.select("id", "row.notes", F.transform("row.vector", lambda x: F.floor(x * float(scale))).alias("parts"))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """One row for each list; shorter ones end in zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    filled = np.zeros((len(sizes), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = values
    return filled


def _narrow(numbers: np.ndarray) -> bytes:
    """Little-endian numbers, two bytes each where they fit; the first byte tells their size."""
    small = numbers.size == 0 or (numbers.min() >= -(2**15) and numbers.max() < 2**15)
    size = 2 if small else 8
    return bytes([size]) + numbers.astype(f"<i{size}").tobytes()


def numbers_of(packed: bytes, rows: int) -> np.ndarray:
    """The matrix that a block's column holds."""
    return np.frombuffer(packed, f"<i{packed[0]}", offset=1).reshape(rows, -1).astype(np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            piece = batch.slice(start, BLOCK_ROWS)
            if count + piece.num_rows > BLOCK_ROWS:
                yield _block(waiting)
                waiting, count = [], 0
            waiting.append(piece)
            count += piece.num_rows
    if count:
        yield _block(waiting)


def _block(pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(pieces).combine_chunks().to_batches()[0]
    parts = _matrix(rows["parts"])
    if rows.num_rows and np.square(parts.astype(np.float64)).sum(axis=1).max() >= LONGEST:
        raise ValueError("a vector is too long for exact scores; use a smaller scale")
    packed = [rows["id"].to_numpy().astype("<i8").tobytes(), _narrow(_matrix(rows["notes"])), _narrow(parts), rows.num_rows]
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(packed, (pa.binary(), pa.binary(), pa.binary(), pa.int32()))],
                                      ["ids", "notes", "parts", "rows"])


def in_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of the rows that ``whole_vectors`` returns, ids ascending in each, kept in the shared folder."""
    spark = vectors.sparkSession
    folder = work_folder(spark, "vector-blocks")
    vectors.sortWithinPartitions("id").mapInArrow(_pack, BLOCK).write.parquet(folder)
    return spark.read.schema(BLOCK).parquet(folder)


class Block:
    """The rows of one block: ids, notes and components."""

    def __init__(self, row: dict, prefix: str):
        rows = row[f"{prefix}rows"]
        self.ids = np.frombuffer(row[f"{prefix}ids"], "<i8")
        self.notes = numbers_of(row[f"{prefix}notes"], rows)
        self.parts = numbers_of(row[f"{prefix}parts"], rows)


class Best:
    """The ``k`` best partners of each question so far: higher scores first, then smaller ids."""

    def __init__(self, questions: int, k: int):
        self.k = k
        #: A partner with a lower score can't be among the best.
        self.floor = np.full(questions, np.iinfo(np.int64).min)
        self.found = np.empty((3, 0), np.int64)

    def add(self, questions: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(questions):
            return
        found = np.concatenate([self.found, np.stack([questions, scores, ids])], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.k]
        last = found[:, place == self.k - 1]
        self.floor[last[0]] = last[1]

    def add_matrix(self, questions: np.ndarray, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Add the scores of some questions (rows) with some partners (columns) where allowed."""
        lowest = np.iinfo(np.int64).min
        scores = np.where(allowed, scores, lowest)
        floor = np.maximum(self.floor[questions], lowest + 1)
        if scores.shape[1] > self.k:
            floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= floor[:, None])
        self.add(questions[row], scores[row, column], ids[column])


def search_blocks(questions: DataFrame, rows: DataFrame, new_search: Callable, result: str) -> DataFrame:
    """Let every block of questions meet every block of rows.

    ``new_search(block of questions)`` makes what a task keeps for these questions; its
    ``meet(block of rows)`` is called for each block, and ``results()`` gives the task's columns
    in the end.
    """
    asked = questions.select(*[F.col(c).alias(f"q_{c}") for c in questions.columns])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches, last, block = {}, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["ids"] != last:
                    last, block = row["ids"], Block(row, "")
                if row["q_ids"] not in searches:
                    searches[row["q_ids"]] = new_search(Block(row, "q_"))
                searches[row["q_ids"]].meet(block)
        for done in searches.values():
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in done.results()], names)

    names = [column.split()[0] for column in result.split(", ")]
    return rows.crossJoin(asked).mapInArrow(search, result)
