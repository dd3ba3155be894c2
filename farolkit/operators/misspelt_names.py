"""Client records that are likely one person although the name is misspelt or the birth date doubtful."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import fold_text
from ..storage import checkpointed

MOST_EDITS = 2
#: Names are cut into this many parts. Each edit spoils one part at most, so two of them are intact.
PARTS = MOST_EDITS + 2
PART_PAIRS = list(combinations(range(PARTS), 2))


def _part(name: Column, length: Column, part: Column, shift: Column) -> Column:
    """A part of a name of ``length`` characters, read ``shift`` characters further on."""
    start, end = F.floor(part * length / PARTS).cast("int"), F.floor((part + 1) * length / PARTS).cast("int")
    return F.substring(name, start + shift + 1, end - start)


def part_keys(name: Column, as_longer: bool) -> Column:
    """Hashes of pairs of parts; names within two edits of each other share one.

    The shorter name gives its own parts.  The longer one gives, for each length that the
    shorter may have, what stands where the parts may have moved to.  The moves are bounded
    too: characters added or lost before, between and behind two intact parts all count as edits.
    """
    spread = range(-MOST_EDITS, MOST_EDITS + 1)
    moves = [(fewer, a, b) for fewer in range(MOST_EDITS + 1) for a in spread for b in spread
             if abs(a) + abs(b - a) + abs(fewer - b) <= MOST_EDITS] if as_longer else [(0, 0, 0)]
    rows = ", ".join(f"({i}, {j}, {fewer}, {a}, {b})" for i, j in PART_PAIRS for fewer, a, b in moves)
    choices = F.expr(f"cast(array({rows}) as array<struct<i: int, j: int, fewer: int, a: int, b: int>>)")

    def key(c: Column) -> Column:
        length = F.length(name) - c["fewer"]
        return F.xxhash64(length, c["i"], c["j"], _part(name, length, c["i"], c["a"]), _part(name, length, c["j"], c["b"]))

    return F.transform(choices, key)


def date_keys(date: Column, as_longer: bool) -> Column:
    """Texts of which two birth dates share one exactly if they don't contradict each other.

    Two dates agree in two of day, month and year, or one of them is missing.
    """
    told = {"day": F.day(date), "month": F.month(date), "year": F.year(date)}
    two_of = F.array(*[F.concat_ws(" ", F.lit(a), told[a], F.lit(b), told[b]) for a, b in combinations(told, 2)])
    # A missing date meets every date, but dates don't meet each other by these two keys.
    if as_longer:
        return F.when(date.isNull(), F.array(F.lit("shorter unknown"), F.lit("longer unknown"))).otherwise(F.concat(two_of, F.array(F.lit("shorter unknown"))))
    return F.when(date.isNull(), F.array(F.lit("shorter unknown"))).otherwise(F.concat(two_of, F.array(F.lit("longer unknown"))))


def misspelt_duplicate_clients(rows: DataFrame) -> DataFrame:
    """(branch_a, client_a, branch_b, client_b, distance) for rows of one month.

    Pairs of clients whose folded names of two or more words differ by at most two edits, and
    whose birth dates agree in two of day, month and year or are partly unknown.  Equal names
    with equal dates are left to ``duplicate_client_clusters``.  Only names that share a key are
    compared, so the work follows the number of similar names, not of all pairs.
    """
    named = rows.where("client_id is not null and client_name is not null").select("branch_code", "client_id", "client_name", F.col("birth_date").alias("birth"))
    named = checkpointed(named)
    folded = named.select("client_name").distinct().withColumn("name", fold_text(F.col("client_name")))
    people = named.join(folded, "client_name").where(F.size(F.split("name", " ")) >= 2).drop("client_name")
    # A client gives hundreds of keys, so few clients already are work for many tasks.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    people = checkpointed(people.repartition(tasks).withColumn("person", F.monotonically_increasing_id()))

    def keyed(as_longer: bool, person: str) -> DataFrame:
        told = people.select(F.col("person").alias(person), "birth", F.explode(part_keys(F.col("name"), as_longer)).alias("name_key"))
        told = told.select(person, "name_key", F.explode(date_keys(F.col("birth"), as_longer)).alias("date_key"))
        return told.select(person, F.xxhash64("name_key", "date_key").alias("key"))

    met = keyed(True, "longer").join(keyed(False, "shorter"), "key").where("longer <> shorter")
    pairs = met.select(F.least("longer", "shorter").alias("one"), F.greatest("longer", "shorter").alias("other")).distinct()
    side = lambda person: people.select(F.col("person").alias(person), F.struct("branch_code", "client_id", "name", "birth").alias(f"{person}_row"))
    both = pairs.join(side("one"), "one").join(side("other"), "other")
    one, other = F.col("one_row"), F.col("other_row")
    first, second = F.least(one, other), F.greatest(one, other)
    both = both.select(first.alias("a"), second.alias("b")).withColumn("distance", F.levenshtein("a.name", "b.name", MOST_EDITS))
    agree = sum((part("a.birth") == part("b.birth")).cast("int") for part in (F.day, F.month, F.year))
    same = (F.col("distance") == 0) & F.coalesce(F.col("a.birth") == F.col("b.birth"), F.lit(False))
    return both.where((F.col("distance") >= 0) & (F.coalesce(agree, F.lit(3)) >= 2) & ~same).select(
        F.col("a.branch_code").alias("branch_a"), F.col("a.client_id").alias("client_a"),
        F.col("b.branch_code").alias("branch_b"), F.col("b.client_id").alias("client_b"), "distance")
