"""Benchmark items inside training documents, by size-partitioned MinHash containment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import checkpointed
from .shingles import distinct_per_text, list_array, mix, plain_words, spread_unspaced, text_blocks, window_hashes

SHINGLE_WORDS = 5
MINIMA = 32
#: Bits of the filter of item shingles: 2**25 bits are 4 MiB, whatever the number of items.
FILTER_BITS = 25


def _minimum_keys(text: np.ndarray, element: np.ndarray, size_class: np.ndarray) -> np.ndarray:
    """One row of MINIMA join keys for each run of equal ``text``: its minimum under each hash function."""
    begins = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    keys = np.empty((len(begins), MINIMA), dtype=np.uint64)
    for k in range(MINIMA):
        least = np.minimum.reduceat(mix(element ^ np.uint64((k + 1) << 48)), begins)
        keys[:, k] = mix(least ^ np.uint64(k)) ^ size_class.astype(np.uint64)
    return keys.view(np.int64)


def _short_items(items: pa.Array, words: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Items of under SHINGLE_WORDS words: all their words are one shingle, and it is their only key."""
    for width in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(np.diff(offsets) == width)
        if len(short):
            hashes, begins = window_hashes(words, offsets, width)
            one = list_array((hashes[begins[short]] >> np.uint64(16)).view(np.int64), np.ones(len(short), np.int64), pa.int64())
            yield pa.RecordBatch.from_arrays([items.take(pa.array(short)), pa.array(np.full(len(short), -width, np.int32)), one, one],
                                             ["item", "size_class", "shingles", "keys"])


def _item_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plain = plain_words()
    for batch in batches:
        for part in text_blocks(batch):
            words, offsets = plain(spread_unspaced(part.column("text")))
            yield from _short_items(part.column("item"), words, offsets)
            text, element, _ = distinct_per_text(*window_hashes(words, offsets, SHINGLE_WORDS))
            if not len(text):
                continue
            present, counts = np.unique(text, return_counts=True)
            classes = np.floor(np.log2(counts)).astype(np.int32)
            keys = _minimum_keys(text, element, classes)
            yield pa.RecordBatch.from_arrays(
                [part.column("item").take(pa.array(present)), pa.array(classes), list_array(element.view(np.int64), counts, pa.int64()),
                 list_array(keys.ravel(), np.full(len(present), MINIMA), pa.int64())],
                ["item", "size_class", "shingles", "keys"])


def _shingle_filter(items: DataFrame) -> bytes:
    """One bit for each value of an item shingle's first FILTER_BITS bits (at most 2**19 rows reach the driver)."""
    places = items.select(F.explode("shingles").alias("shingle")).select(F.shiftright("shingle", 48 - FILTER_BITS).alias("place"))
    rows = places.groupBy(F.shiftright("place", 6).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bits[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return bits.tobytes()


def _passages(shingle_filter: bytes, size_classes: list[int], threshold: float):
    """The passages of each document that hold enough item shingles for an item of each size class.

    A negative size class is that of short items with so many words; the whole document is their passage.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = plain_words()
        known = np.unpackbits(np.frombuffer(shingle_filter, np.uint8), bitorder="little").view(bool)

        def known_windows(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """(text, place, shingle) of each window that an item may hold."""
            hashes, begins = window_hashes(words, offsets, width)
            at = np.flatnonzero(known[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
            text = np.searchsorted(begins, at, side="right") - 1
            return text, at - begins[text], hashes[at] >> np.uint64(16)

        for batch in batches:
            for part in text_blocks(batch):
                words, offsets = plain(spread_unspaced(part.column("text")))
                for size_class in (c for c in size_classes if c < 0):
                    text, _, element = known_windows(words, offsets, -size_class)
                    rows = np.unique(np.stack((text, element.view(np.int64)), axis=1), axis=0)
                    owners, counts = np.unique(rows[:, 0], return_counts=True)
                    held = list_array(rows[:, 1], counts, pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(owners)), pa.array(np.full(len(owners), size_class, np.int32)),
                         pa.array(np.zeros(len(owners), np.int64)), held, held],
                        ["id", "size_class", "passage", "shingles", "keys"])
                text, place, element = known_windows(words, offsets, SHINGLE_WORDS)
                for size_class in (c for c in size_classes if c >= 0):
                    # An item of this class has fewer than ``step`` shingles: the passage of
                    # two steps that begins at or before its first shingle holds all of it.
                    step = 2 << size_class
                    number = np.concatenate((place // step, place // step - 1))
                    rows = np.stack((np.tile(text, 2), number, np.tile(element, 2).view(np.int64)), axis=1)
                    rows = np.unique(rows[number >= 0], axis=0)
                    _, passage, counts = np.unique(rows[:, :2], axis=0, return_inverse=True, return_counts=True)
                    rows = rows[counts[passage.ravel()] >= threshold * (1 << size_class)]
                    if not len(rows):
                        continue
                    owners, passage, counts = np.unique(rows[:, :2], axis=0, return_inverse=True, return_counts=True)
                    keys = _minimum_keys(passage.ravel(), rows[:, 2].view(np.uint64), np.full(len(owners), size_class))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(owners[:, 0])), pa.array(np.full(len(owners), size_class, np.int32)),
                         pa.array(owners[:, 1]), list_array(rows[:, 2], counts, pa.int64()),
                         list_array(keys.ravel(), np.full(len(owners), MINIMA), pa.int64())],
                        ["id", "size_class", "passage", "shingles", "keys"])

    return search


def benchmark_matches(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: the two ids and ``containment``.

    An item is found if one passage of the document holds at least ``threshold`` of the
    item's distinct five-word shingles.  Letter case and punctuation don't count.

    Items are partitioned by size, each class holding sizes within a factor of two, and a
    document is searched for each class in overlapping passages of matching length: a
    short item is a large part of its passage however long the document.  Only shingles
    that a filter of fixed size knows from the items count in a passage.  Passages and
    items that agree in one of 32 hash minima are compared exactly.

    An item of one to four words is found wherever these words follow each other, so an item
    of a single common word is found in every document that holds it.  Each character of a
    script without spaces, such as Chinese or Thai, counts as a word.  Items without any word
    are never found.  Null texts count as empty.  Rows without an id are left out.  Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    item_kind = items.schema[item_column].dataType.simpleString()
    index = checkpointed(items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("item is not null")
                         .mapInArrow(_item_index, f"item {item_kind}, size_class int, shingles array<bigint>, keys array<bigint>"))
    size_classes = sorted(r[0] for r in index.select("size_class").distinct().collect())  # at most 36: powers of two and short lengths
    passages = checkpointed(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null").mapInArrow(
        _passages(_shingle_filter(index), size_classes, threshold),
        f"id {kind}, size_class int, passage bigint, shingles array<bigint>, keys array<bigint>"))
    place = ["id", "size_class", "passage"]
    met = passages.select(*place, F.explode("keys").alias("key")).join(index.select("item", F.explode("keys").alias("key")), "key") \
        .select(*place, "item").distinct()
    item_shingles = index.select("item", F.col("shingles").alias("item_shingles"))
    both = met.join(passages.select(*place, "shingles"), place).join(item_shingles, "item")
    containment = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    return both.select(F.col("id").alias(id_column), F.col("item").alias(item_column), containment.alias("containment")) \
        .where(F.col("containment") >= threshold).groupBy(id_column, item_column).agg(F.max("containment").alias("containment"))
