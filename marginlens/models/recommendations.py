"""Sub-category recommendations using item-based collaborative filtering.

The model is a sparse co-occurrence table that ranks each item's neighbours (items sharing a basket) by affinity. A
candidate's score is its highest affinity to any item the customer has bought. For a customer with ``n`` items, the top
three new items are therefore among the top ``n + 3`` neighbours of each, regardless of catalogue size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    size,
    when,
)

from marginlens.operators.joins import look_up
from marginlens.operators.running import with_running_totals
from marginlens.operators.staging import stage
from marginlens.orders.cleaning import get_latest_order_date

# The popularity prior dominates the affinities of items with fewer buyers than this.
PRIOR_BUYERS = 20
# Large baskets, such as a guest account's, are split across tasks in chunks of this many items.
ITEMS_PER_PART = 32


def recommend(orders: DataFrame, top_k: int = 3, held_out_days: int = 180) -> DataFrame:
    """Return the ``top_k`` sub-categories each customer has not bought, ignoring the last ``held_out_days``.

    Items that never co-occur with the customer's purchases have zero affinity. Ties are broken by popularity.
    """
    date_bounds = [
        F.min("order_date").alias("since"),
        F.max("order_date").alias("order_date"),
    ]
    customer_items = stage(
        orders.groupBy("customer_key", col("sub_category").alias("item")).agg(
            *date_bounds
        )
    )
    purchases = customer_items.filter(
        (datediff(get_latest_order_date(customer_items), "since") >= held_out_days)
        & isnotnull("item")
    )
    buyer_counts = purchases.groupBy(col("item").alias("offer")).agg(
        count("*").alias("buyers")
    )
    popularity = stage(
        with_running_totals(buyer_counts, [], [-col("buyers"), "offer"], ["buyers"])
    )
    basket_items = _explode_baskets(
        stage(
            purchases.groupBy("customer_key").agg(collect_list("item").alias("basket"))
        )
    )

    # Popularity fallback: best sellers are the neighbours of a null item that is added for every customer.
    best_sellers = popularity.select(
        "offer", "position", col("position").alias("place"), lit(0.0).alias("affinity")
    )
    neighbours = stage(
        _compute_cooccurrence_scores(basket_items, popularity).unionByName(
            best_sellers, allowMissingColumns=True
        )
    )
    seed_items = when(
        col("item") == col("basket")[0], array("item", lit(None))
    ).otherwise(array("item"))
    lookup_keys = basket_items.select(
        "customer_key", size("basket").alias("size"), explode(seed_items).alias("item")
    )
    lookup_keys = lookup_keys.withColumn(
        "place", explode(sequence(lit(1).cast("long"), col("size") + top_k))
    )
    candidates = look_up(lookup_keys, neighbours, ["item", "place"]).select(
        "customer_key", "offer", "position", "affinity"
    )

    already_purchased = purchases.select(
        "customer_key", col("item").alias("offer"), lit(math.inf).alias("affinity")
    )
    scored = candidates.unionByName(
        already_purchased, allowMissingColumns=True
    ).groupBy("customer_key", "offer")
    scored = scored.agg(
        F.max("affinity").alias("score"), F.max("position").alias("position")
    )
    rank = row_number().over(
        Window.partitionBy("customer_key").orderBy(desc("score"), "position")
    )
    ranked = scored.filter(col("score") < math.inf).withColumn("offer_rank", rank)
    return ranked.filter(col("offer_rank") <= top_k).selectExpr(
        "customer_key", "offer_rank", "offer AS sub_category"
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per ``item`` in each ``basket``."""
    chunk_start = explode(sequence(lit(1), size("basket"), lit(ITEMS_PER_PART)))
    chunks = baskets.withColumn("first", chunk_start).repartition(
        "customer_key", "first"
    )
    return chunks.withColumn(
        "item", explode(F.slice("basket", col("first"), ITEMS_PER_PART))
    ).drop("first")


def _compute_cooccurrence_scores(
    basket_items: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Score each ``offer`` by its smoothed share of an ``item``'s co-occurrences, with its rank in ``place``.

    Each basket contributes a total weight of one per item, so resellers and guest accounts, which buy everything,
    do not dominate the scores.
    """
    item_pairs = basket_items.withColumn("offer", explode("basket")).filter(
        "offer <> item"
    )
    cooccurrences = item_pairs.groupBy("item", "offer").agg(
        F.sum(1 / (size("basket") - 1)).alias("together")
    )
    item_window = Window.partitionBy("item")
    prior = PRIOR_BUYERS * col("buyers") / col("overall_buyers")
    affinity = (col("together") + prior) / (
        F.sum("together").over(item_window) + PRIOR_BUYERS
    )
    scored_pairs = look_up(cooccurrences, popularity, ["offer"]).select(
        "item", "offer", "position", affinity.alias("affinity")
    )
    return scored_pairs.withColumn(
        "place", row_number().over(item_window.orderBy(desc("affinity"), "position"))
    )
