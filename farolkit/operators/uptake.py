"""The order in which clients take up products."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fold_text
from ..storage import checkpointed


def product_starts(lines: DataFrame) -> DataFrame:
    """(branch_code, client_id, product, day): when each client first took up each product, names folded."""
    dated = lines.where("client_id is not null and product_name is not null and contract_start_date is not null") \
        .groupBy("branch_code", "client_id", "product_name").agg(F.min(F.to_date("contract_start_date")).alias("day"))
    names = dated.select("product_name").distinct().withColumn("product", fold_text(F.col("product_name"))).where("product <> ''")
    return dated.join(names, "product_name").groupBy("branch_code", "client_id", "product").agg(F.min("day").alias("day"))


def product_uptake_order(lines: DataFrame, min_share: float = 0.001, min_clients: int = 2) -> DataFrame:
    """(sequence, clients, total, share): orders of two or more products that many clients follow.

    ``lines`` are typed product lines of one month.  A client follows a sequence by taking up
    each of its products on a later day than the one before; others may lie between.  Sequences
    count if at least ``min_clients`` clients and ``min_share`` of all with dated products
    follow them.

    Sequences grow by one product a round.  A longer one is only counted among the clients that
    follow its beginning, each of whom is one row with the products still to come, so no task
    gathers the clients of a sequence.
    """
    later = F.sort_array(F.collect_list(F.struct("day", "product"))).alias("later")
    clients = checkpointed(product_starts(lines).groupBy("branch_code", "client_id").agg(later).select("later"))
    total = clients.count()
    enough = max(min_clients, math.ceil(min_share * total - 1e-9))
    followed = clients.select(F.array().cast("array<string>").alias("sequence"), "later")
    found = []
    while True:
        # Each client and product occur once, so a client follows a sequence in one way only.
        longer = followed.select("sequence", "later", F.explode("later").alias("next")).select(
            F.concat("sequence", F.array("next.product")).alias("sequence"), F.filter("later", lambda start: start["day"] > F.col("next.day")).alias("later"))
        counts = checkpointed(longer.groupBy("sequence").agg(F.count(F.lit(1)).alias("clients")).where(F.col("clients") >= enough))
        if counts.isEmpty():
            break
        found.append(counts)
        followed = checkpointed(longer.join(counts.select("sequence"), "sequence").where(F.size("later") > 0))
    schema = "sequence string, clients bigint, total bigint, share double"
    result = lines.sparkSession.createDataFrame([], schema)
    for counts in found[1:]:
        result = result.union(counts.select(F.array_join("sequence", " > "), "clients", F.lit(total).cast("long"), F.col("clients") / F.lit(total)))
    return result
