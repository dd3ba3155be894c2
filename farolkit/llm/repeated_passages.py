"""Passages that an earlier document already has, found by Rabin-Karp hashes and cut out."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import list_array, mix, spaced_words, text_blocks, window_hashes

WINDOW_WORDS = 13


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, and the end."""
    if not len(values):
        return np.zeros(1, dtype=np.int64)
    return np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]))


#: For some documents of a bucket, how many of the hashes or else of the starts are each one's.
PARTS = "bucket int, ids array<bigint>, counts array<int>, hashes array<bigint>, starts array<int>"


def _packed(bucket: np.ndarray, ids: np.ndarray, hashes: np.ndarray | None = None, starts: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with its entries in order of document."""
    if not len(ids):
        return
    order = np.lexsort((ids, bucket))
    bucket, ids = bucket[order], ids[order]
    rows = _runs(bucket)
    documents = np.union1d(_runs(ids), rows)
    per_row, size, none = np.diff(np.searchsorted(documents, rows)), np.diff(rows), np.zeros(len(rows) - 1, np.int64)
    values = [list_array([], none, pa.int64()) if hashes is None else list_array(hashes[order], size, pa.int64()),
              list_array([], none, pa.int32()) if starts is None else list_array(starts[order].astype(np.int32), size, pa.int32())]
    yield pa.RecordBatch.from_arrays(
        [pa.array(bucket[rows[:-1]].astype(np.int32)), list_array(ids[documents[:-1]], per_row, pa.int64()), list_array(np.diff(documents).astype(np.int32), per_row, pa.int32()), *values],
        ["bucket", "ids", "counts", "hashes", "starts"])


def _unpacked(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Document and value of each entry that a batch has in a column."""
    own = batch.filter(pa.compute.greater(pa.compute.list_value_length(batch.column(column)), 0))
    return np.repeat(own.column("ids").flatten().to_numpy(), own.column("counts").flatten().to_numpy()), own.column(column).flatten().to_numpy()


def _place(ids: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which a document meets what is known of its repeats."""
    return ids % buckets


def _windows(buckets: int):
    """Each block of documents sends every distinct window once, for its first document.

    Repeats within the block are settled here, as window starts, so a passage that very
    many documents share costs one entry for each block and not for each document.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = spaced_words()
        for batch in batches:
            for part in text_blocks(batch):
                part = part.take(pa.array(np.argsort(part.column("id").to_numpy(), kind="stable")))
                ids = part.column("id").to_numpy()
                hashes, begins = window_hashes(*words(part.column("text")), WINDOW_WORDS)
                if not len(hashes):
                    continue
                owner = np.repeat(np.arange(len(ids)), np.diff(begins))
                # The low bits of the sorting key tell the window; two different hashes
                # that mix here are sent twice at worst.
                bits = np.uint64(len(hashes).bit_length())
                order = (np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                groups = _runs(hashes[order])
                first = np.repeat(order[groups[:-1]], np.diff(groups))
                later = np.sort(order[ids[owner[order]] > ids[owner[first]]])
                yield from _packed(_place(ids[owner[later]], buckets), ids[owner[later]], starts=later - begins[owner[later]])
                sent = np.sort(order[groups[:-1]])
                yield from _packed((hashes[sent] % np.uint64(buckets)).astype(np.int64), ids[owner[sent]], hashes=hashes[sent].view(np.int64))

    return send


def _find_repeats(buckets: int):
    """From all entries of some buckets, the windows of each document that an earlier one has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for batch in batches:
            yield batch.filter(pa.compute.greater(pa.compute.list_value_length(batch.column("starts")), 0))
            more_ids, more_hashes = _unpacked(batch, "hashes")
            ids.append(more_ids)
            hashes.append(more_hashes)
        ids, hashes = np.concatenate(ids), np.concatenate(hashes)
        order = np.argsort(hashes)
        ids, hashes = ids[order], hashes[order]
        if len(ids):
            groups = _runs(hashes)
            later = ids > np.repeat(np.minimum.reduceat(ids, groups[:-1]), np.diff(groups))
            yield from _packed(_place(ids[later], buckets), ids[later], hashes=hashes[later])

    return find


class _Repeats:
    """Values of many documents, looked up for some of them."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        ids, values = (np.concatenate([part[k] for part in parts]) if parts else np.zeros(0, np.int64) for k in (0, 1))
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in ``ids`` and value of each entry."""
        low, high = np.searchsorted(self.ids, ids), np.searchsorted(self.ids, ids, side="right")
        count = high - low
        return np.repeat(np.arange(len(ids)), count), self.values[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut repeats out of the texts of a bucket, whose repeats come before its texts."""
    hasher, parts, repeats = spaced_words(), {"hashes": [], "starts": []}, None
    for batch in batches:
        listed = batch.filter(pa.compute.is_null(batch.column("text")))
        for column, found in parts.items() if listed.num_rows else ():
            found.append(_unpacked(listed, column))
        texts = batch.filter(pa.compute.is_valid(batch.column("text"))).select(["id", "text"])
        if texts.num_rows and repeats is None:
            repeats = {column: _Repeats(found) for column, found in parts.items()}
        for part in text_blocks(texts):
            words, offsets = hasher(part.column("text"))
            hashes, begins = window_hashes(words, offsets, WINDOW_WORDS)
            owner = np.repeat(np.arange(part.num_rows), np.diff(begins))
            known = part.column("id").is_valid().to_numpy(zero_copy_only=False)
            ids = part.column("id").fill_null(0).to_numpy()
            of, listed_hashes = repeats["hashes"].of(ids)
            # A document's hashes only speak of that document.
            repeated = np.isin(hashes ^ mix(owner), listed_hashes.view(np.uint64) ^ mix(of))
            of, starts = repeats["starts"].of(ids)
            repeated[begins[of] + starts] = True
            at = np.flatnonzero(repeated & known[owner])
            at = at - begins[owner[at]] + offsets[owner[at]]
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + WINDOW_WORDS, -1)
            keep = np.cumsum(edges[:-1]) == 0
            kept = []
            for row, text in enumerate(part.column("text").to_pylist()):
                own = keep[offsets[row] : offsets[row + 1]]
                kept.append(b" ".join(text.encode().split() if own.all() else compress(text.encode().split(), own)).decode())
            counts = np.diff(offsets)
            left = np.diff(np.concatenate(([0], np.cumsum(keep)))[offsets])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(counts), pa.array(counts - left), pa.array(kept, pa.string())],
                                             ["id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and the ``text`` that is left.

    A word goes if it lies in a run of 13 words that also stands in a document with a
    smaller id.  Runs are judged on the texts as given, so repeats that overlap merge into
    one removed stretch.  Words are what stands between ASCII white space; the words that
    stay are joined by single spaces.

    Every run's 64-bit hash is counted: hashes are dealt over the session's shuffle
    partitions, so that setting must grow with the data (about 10 bytes for each word).

    Ids must be integers.  Documents without id stay whole and take nothing from others;
    those with equal ids take nothing from each other.  Null texts count as empty.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = texts.where("id is not null").mapInArrow(_windows(buckets), PARTS)
    repeats = parts.repartition(buckets, "bucket").mapInArrow(_find_repeats(buckets), PARTS)
    placed = texts.withColumn("bucket", F.pmod(F.coalesce("id", F.lit(0)), F.lit(buckets)).cast("int"))
    joined = repeats.unionByName(placed, allowMissingColumns=True).repartition(buckets, "bucket").sortWithinPartitions(F.isnotnull("text"))
    return joined.mapInArrow(_cut, "id bigint, n_words bigint, n_removed bigint, text string").select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "n_words", "n_removed", "text")
