"""Market basket analysis of sub-categories, to find bundles to offer instead of deeper discounts."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from marginlens.operators.joins import filter_by_keys
from marginlens.operators.staging import materialize


def frequent_bundles(
    orders: DataFrame, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 2
) -> DataFrame:
    """Return sub-category pairs and triples found in at least ``min_support`` of all baskets, with their lift.

    A basket is a customer's entire purchase history. Only frequent itemsets are extended, one item at a time, and
    each carries the suffixes of the baskets that contain it. Identical suffixes are merged at every step, which
    also distributes a large basket across tasks. MLlib's FP-growth cannot limit itemsets to three items, so a few
    resellers who buy everything would make it enumerate every subset.
    """
    purchases = materialize(
        orders.filter("sub_category IS NOT NULL")
        .select("customer_key", "sub_category")
        .distinct()
    )
    basket_count = purchases.agg(count_distinct("customer_key")).first()[0]
    min_count = max(min_baskets, math.ceil(basket_count * min_support))

    frequent_items = materialize(
        purchases.groupBy("sub_category")
        .agg(count("*").alias("buyers"))
        .filter(col("buyers") >= min_count)
    )
    # There are at most (mean basket size / min_support) frequent items, which bounds each collected basket.
    baskets = (
        filter_by_keys(purchases, frequent_items.select("sub_category"))
        .groupBy("customer_key")
        .agg(sort_array(collect_list("sub_category")).alias("rest"))
        .select("rest", lit(1).alias("baskets"))
    )
    singletons = materialize(_extend_itemsets(baskets, [], "item_1"))
    pairs = materialize(
        _filter_frequent_itemsets(
            singletons.withColumn("item_2", explode("rest")),
            ["item_1", "item_2"],
            min_count,
        )
    )
    triples = _extend_itemsets(singletons, ["item_1"], "item_2", pairs).withColumn(
        "item_3", explode("rest")
    )
    bundles = pairs.unionByName(
        _filter_frequent_itemsets(triples, ["item_1", "item_2", "item_3"], min_count),
        allowMissingColumns=True,
    )

    lift = col("total_customers") / basket_count
    for item in ("item_1", "item_2", "item_3"):
        item_support = frequent_items.select(
            col("sub_category").alias(item),
            (col("buyers") / basket_count).alias(f"share_{item}"),
        )
        bundles = bundles.join(item_support, item, "left")
        lift /= coalesce(f"share_{item}", lit(1.0))
    return bundles.select(
        "item_1", "item_2", "item_3", "total_customers", lift.alias("lift")
    )


def _extend_itemsets(
    itemsets: DataFrame,
    prefix_cols: list[str],
    item_col: str,
    frequent_itemsets: DataFrame | None = None,
) -> DataFrame:
    """Extend each itemset with each item of its sorted suffix (``rest``) except the last.

    The items after the added one become the new suffix. If ``frequent_itemsets`` is given, candidates missing from
    it are pruned before their suffixes are sliced.
    """
    candidates = itemsets.select(
        "*", posexplode("rest").alias("index", item_col)
    ).filter("index + 1 < size(rest)")
    if frequent_itemsets is not None:
        candidates = filter_by_keys(
            candidates, frequent_itemsets.select(*prefix_cols, item_col)
        )
    extended = candidates.select(
        *prefix_cols,
        item_col,
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "baskets",
    )
    return extended.groupBy(*prefix_cols, item_col, "rest").agg(
        F.sum("baskets").alias("baskets")
    )


def _filter_frequent_itemsets(
    itemsets: DataFrame, item_cols: list[str], min_count: int
) -> DataFrame:
    return (
        itemsets.groupBy(*item_cols)
        .agg(F.sum("baskets").alias("total_customers"))
        .filter(col("total_customers") >= min_count)
    )
