"""Near-duplicate documents by ProbMinHash, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..storage import checkpointed
from .shingles import WORD_BASE, distinct_per_text, list_array, mix, plain_words, text_blocks, window_hashes

SHINGLE_WORDS = 5
REGISTERS = 64
BANDS = 16
#: Members of one group that a single task compares with the group's leader.
MEMBERS_PER_TASK = 500
#: The most central members of a band group, each of which is compared with all others.
LEADERS = 4
#: Documents that share a shingle with at most this many are looked up by it, not by their band.
RARE_HOLDERS = 10


def probminhash(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures: one row of ``registers`` element hashes per text.

    Each element of weight w arrives again and again as a Poisson process of rate w; every
    arrival goes to a random register, which keeps the element that reached it first.  An
    element stops as soon as it arrives later than all registers of its text were filled.
    Two texts agree in a register with the probability Jaccard similarity of their weights.
    """
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, dtype=np.uint64)
    time = np.zeros(len(element))
    live = np.arange(len(element))
    turn = 0
    while len(live):
        turn += 1
        draw = mix(element[live] + np.uint64(turn * WORD_BASE % (1 << 64)))
        uniform = ((draw >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)
        time[live] -= np.log(uniform) / weight[live]
        slot = text[live] * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time[live])
        won = first[slot] == time[live]
        winner[slot[won]] = element[live[won]]
        limit = first.reshape(texts, registers).max(axis=1)
        live = live[time[live] < limit[text[live]]]
    return winner.reshape(texts, registers)


def _weighted_shingles(words, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, offsets = words(texts)
    return distinct_per_text(*window_hashes(hashes, offsets, SHINGLE_WORDS, whole_short=True))


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = plain_words()
    for batch in batches:
        for part in text_blocks(batch):
            text, element, count = _weighted_shingles(words, part.column("text"))
            sizes = np.bincount(text, minlength=part.num_rows)
            present, text = np.unique(text, return_inverse=True)
            # A repeated line counts more than once, but doesn't outweigh the rest.
            signatures = probminhash(text, element, 1 + np.log(count), len(present), REGISTERS)
            keys = np.zeros((len(present), BANDS), dtype=np.uint64)
            keys += np.arange(BANDS, dtype=np.uint64)
            for row in range(REGISTERS // BANDS):
                keys = mix(keys * np.uint64(WORD_BASE) + signatures[:, row::REGISTERS // BANDS])
            counts = np.zeros(part.num_rows, dtype=np.int64)
            counts[present] = BANDS
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("digest"), list_array(keys.ravel().view(np.int64), counts, pa.int64()),
                 pa.array(sizes)],
                ["id", "digest", "bands", "shingles"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = plain_words()
    for batch in batches:
        for part in text_blocks(batch):
            text, element, _ = _weighted_shingles(words, part.column("text"))
            counts = np.bincount(text, minlength=part.num_rows)
            sets = list_array((element >> np.uint64(16)).astype(np.uint32).view(np.int32), counts, pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("targets"), sets], ["id", "targets", "shingles"])


def _compare_with_leader(threshold: float):
    """For rows sorted so that a leader comes before its members."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, None
        for batch in batches:
            ids, leaders = batch.column("id").to_pylist(), batch.column("leader").to_pylist()
            sets, links = batch.column("shingles"), []
            for row, (one, other) in enumerate(zip(ids, leaders)):
                shingles = sets[row].values.to_numpy()
                if one == other:
                    leader, own = other, shingles
                    continue
                if leader != other:
                    raise ValueError(f"document {one} came before its leader {other}")
                least, most = sorted((len(own), len(shingles)))
                if least < threshold * most:
                    continue
                joint = np.sort(np.concatenate((own, shingles)))
                same = int(np.count_nonzero(joint[1:] == joint[:-1]))
                if same >= threshold * (least + most - same):
                    links.append(row)
            taken = batch.take(pa.array(links, type=pa.int64()))
            yield pa.RecordBatch.from_arrays([taken.column("id"), taken.column("leader")], ["id", "leader"])

    return compare


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           threshold: float = 0.8) -> DataFrame:
    """One row per document: its id and ``class_id``, the least id among its near-duplicates.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity
    of at least ``threshold``; classes are the connected components.  Letter case and
    punctuation don't count.

    1. Equal texts are one text from here on, so masses of exact copies cost nothing more.
    2. Documents that agree in one of 16 bands of their ProbMinHash signature meet there.
       Each band group is compared with its few most central members: those that share
       bands with most documents, which are the original and its closest copies.
       Each such pair is verified on the full shingle sets.
    3. Members of a band group whose classes still differ after that are compared with each
       other too, so that no two similar documents that met stay apart.  Pairs that have too
       few shingles in common with anyone to be similar are left out.

    A null text counts as an empty one.  Equal texts without any word form a class; texts
    shorter than five words are compared as a whole.  Rows without an id are left out.
    Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).where("id is not null")
    sketches = checkpointed(texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
                            .mapInArrow(_band_keys, f"id {kind}, digest binary, bands array<bigint>, shingles bigint"))
    distinct = sketches.groupBy("digest").agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("shingles").alias("shingles"))
    members = distinct.select("id", "shingles", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = checkpointed(members.join(groups, "band"))
    central = shared.groupBy("id").agg(F.sum("size").alias("centrality"))
    pairs = checkpointed(_pairs_with_leaders(shared.join(central, "id").select("band", "id", "centrality")))
    links = checkpointed(_verified(texts, pairs, kind, threshold))
    # In a smaller group each two members have been compared already.
    rest = _pairs_across_classes(texts, shared.where(F.col("size") > LEADERS + 1), _centres(links, central), kind, threshold)
    more = _verified(texts, checkpointed(rest.join(pairs, ["id", "leader"], "left_anti")), kind, threshold)
    classes = connected_components(links.union(more), "id", "leader")
    originals = sketches.groupBy("digest").agg(F.min("id").alias("original"))
    named = originals.join(classes, F.col("original") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "original").alias("class_id"))
    return sketches.select("id", "digest").join(named, "digest").select(F.col("id").alias(id_column), "class_id")


def _pairs_with_leaders(members: DataFrame) -> DataFrame:
    """(id, leader) for each member of a band group and each of the group's leaders that is more central."""
    by_centrality = Window.partitionBy("band").orderBy(F.desc("centrality"), F.desc("id"))
    leaders = members.withColumn("place", F.row_number().over(by_centrality)).where(F.col("place") <= LEADERS) \
        .select("band", F.col("id").alias("leader"), F.col("centrality").alias("leader_centrality"))
    less_central = F.struct("centrality", "id") < F.struct("leader_centrality", "leader")
    return members.join(leaders, "band").where(less_central).select("id", "leader").distinct()


def _centres(links: DataFrame, central: DataFrame) -> DataFrame:
    """(node, component): the most central document that each linked one reaches in two steps.

    For nearly all members of a class that is the same one.
    """
    known = links.join(central.select(F.col("id").alias("leader"), "centrality"), "leader")
    nearest = known.groupBy("id").agg(F.max(F.struct("centrality", "leader"))["leader"].alias("leader"))
    onwards = nearest.select(F.col("id").alias("leader"), F.col("leader").alias("further"))
    return nearest.join(onwards, "leader", "left").select(F.col("id").alias("node"), F.coalesce("further", "leader").alias("component"))


def _pairs_across_classes(texts: DataFrame, members: DataFrame, classes: DataFrame, kind: str, threshold: float) -> DataFrame:
    """(id, leader) for each two members of a band group that are in different classes and may be similar.
    What sets edited copies apart are shingles that hardly anyone else has.  Two documents
    share at most the shingles that are common for both, and the rare ones that they are found
    to share; for nearly all pairs that is too little.  Where ``classes`` tells one class apart
    into several, a few pairs more are compared.
    """
    placed = members.join(classes, F.col("id") == F.col("node"), "left").select("band", "id", "shingles", F.coalesce("component", "id").alias("class"))
    largest = placed.groupBy("band", "class").agg(F.count(F.lit(1)).alias("size")).groupBy("band") \
        .agg(F.max(F.struct("size", "class"))["class"].alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    apart = checkpointed(placed.join(largest, "band"))
    rare = checkpointed(_rare_shingles(texts, apart.select("id").distinct(), kind))
    apart = checkpointed(apart.join(rare.groupBy("id").agg(F.count(F.lit(1)).alias("rare")), "id", "left")
                         .withColumn("common", F.col("shingles") - F.coalesce("rare", F.lit(0))))
    fields = ("id", "class", "shingles", "common")
    as_leader = lambda rows: rows.select(*[c for c in rows.columns if c not in fields], *[F.col(c).alias(f"leader_{c}") for c in fields])

    def may_be_similar(shared_rare):
        shared = F.least("common", "leader_common") + shared_rare
        return (F.col("class") != F.col("leader_class")) & (shared >= threshold * (F.col("shingles") + F.col("leader_shingles") - shared))

    sharing = rare.join(rare.select("shingle", F.col("id").alias("leader_id")), "shingle").where("id < leader_id") \
        .groupBy("id", "leader_id").agg(F.count(F.lit(1)).alias("both"))
    known = apart.select(*fields).distinct()
    by_rare = sharing.join(known, "id").join(as_leader(known), "leader_id").where(may_be_similar(F.col("both")))
    # Without a rare shingle in common, mostly common ones are needed on either side.
    mostly_common = apart.select("band", "largest", *fields).where(F.col("common") >= threshold * F.col("shingles"))
    by_band = mostly_common.join(as_leader(mostly_common.where("class <> largest").drop("largest")), "band") \
        .where(may_be_similar(F.lit(0)) & F.expr("class = largest or id < leader_id"))
    return by_rare.select("id", "leader_id").union(by_band.select("id", "leader_id")).select("id", F.col("leader_id").alias("leader")).distinct()


def _rare_shingles(texts: DataFrame, members: DataFrame, kind: str) -> DataFrame:
    """(id, shingle) of the shingles that at most ``RARE_HOLDERS`` members have."""
    sets = texts.join(members, "id").withColumn("targets", F.array().cast("array<int>")) \
        .mapInArrow(_shingle_sets, f"id {kind}, targets array<int>, shingles array<int>")
    held = sets.select("id", F.explode("shingles").alias("shingle")).distinct()
    rare = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") <= RARE_HOLDERS)
    return held.join(rare.select("shingle"), "shingle")


def _verified(texts: DataFrame, pairs: DataFrame, kind: str, threshold: float) -> DataFrame:
    """The pairs whose shingle sets are similar enough.

    A leader's set travels to each task that holds some of its members, and every other
    set once for each leader, so a leader with very many members has as many tasks as it
    needs and a task holds one leader's set at a time.
    """
    tasks = pairs.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_TASK).cast("int").alias("tasks"))
    share = F.pmod(F.xxhash64("id"), F.col("tasks")).cast("int")
    as_member = pairs.join(tasks, "leader").select("id", F.struct("leader", share.alias("share")).alias("target"))
    as_leader = tasks.select(F.col("leader").alias("id"), F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("share")) \
        .select("id", F.struct(F.col("id").alias("leader"), "share").alias("target"))
    wanted = as_member.union(as_leader).groupBy("id").agg(F.collect_list("target").alias("targets"))
    sets = texts.join(wanted.hint("shuffle_hash"), "id").mapInArrow(
        _shingle_sets, f"id {kind}, targets array<struct<leader:{kind},share:int>>, shingles array<int>")
    rows = sets.select("id", F.explode("targets").alias("target"), "shingles") \
        .select("id", "target.leader", "target.share", "shingles", (F.col("id") != F.col("target.leader")).alias("member"))
    return rows.repartition("leader", "share").sortWithinPartitions("leader", "share", "member") \
        .drop("member", "share").mapInArrow(_compare_with_leader(threshold), f"id {kind}, leader {kind}")
