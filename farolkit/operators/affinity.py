"""Products that clients hold together, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import fold_text
from ..storage import checkpointed


def product_affinity(clients: DataFrame) -> DataFrame:
    """One row per pair of products that some client holds together, with its `lift`: how many
    times more often clients hold both than if they chose each independently.

    Case, accents and spacing of names don't matter, and a product listed twice is held
    once.  Clients without an id are left out; those without products count in the total.
    Clients are first counted by the list of products they hold, so pairs are formed once for
    each different list and not for each client.
    """
    listed = checkpointed(clients.where("client_id is not null").groupBy("products_list").agg(F.count(F.lit(1)).alias("clients")))
    total = listed.agg(F.sum("clients").alias("clients"))
    names = listed.select("products_list", "clients", F.explode("products_list").alias("name"))
    folded = names.select("name").distinct().withColumn("folded", fold_text(F.col("name"))).where("folded <> ''")
    baskets = names.join(folded, "name").groupBy("products_list", "clients").agg(F.array_sort(F.collect_set("folded")).alias("held"))
    holders = baskets.select(F.explode("held").alias("product"), "clients").groupBy("product").agg(F.sum("clients").alias("holders"))
    first = baskets.select(F.posexplode("held").alias("place", "product_a"), "held", "clients")
    pairs = first.select("product_a", F.explode(F.expr("slice(held, place + 2, size(held))")).alias("product_b"), "clients") \
        .groupBy("product_a", "product_b").agg(F.sum("clients").alias("both"))
    named = lambda side: holders.select(F.col("product").alias(f"product_{side}"), F.col("holders").alias(f"holders_{side}"))
    lift = F.col("both") * F.col("clients") / (F.col("holders_a").cast("double") * F.col("holders_b"))
    # `total` is a single row.
    return pairs.join(named("a"), "product_a").join(named("b"), "product_b").join(F.broadcast(total)) \
        .select("product_a", "product_b", "clients", "holders_a", "holders_b", "both", lift.alias("lift"))
