"""Customer identity resolution. Names are unreliable keys: people can share one, and a typo can split a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
    substring,
    when,
    xxhash64,
)

from marginlens.functions.money import total
from marginlens.functions.names import normalize_name
from marginlens.operators.components import connected_components
from marginlens.operators.joins import look_up, filter_by_keys
from marginlens.operators.staging import materialize


def find_shared_names(orders: DataFrame) -> DataFrame:
    """Return customers with orders in multiple cities, with indicators that the key covers several people."""
    order_details = materialize(
        orders.select(
            "customer_key", "customer_name", "region", "city", "order_date", "net_sales"
        )
    )
    # Run the expensive distinct counts only on the few customers with more than one city.
    cities = order_details.select("customer_key", "city").dropna().distinct()
    multi_city_keys = materialize(
        cities.groupBy("customer_key")
        .agg(count("*").alias("city_count"))
        .filter("city_count > 1")
    )
    multi_city_orders = look_up(order_details, multi_city_keys, ["customer_key"])

    customers = multi_city_orders.groupBy("customer_key", "city_count").agg(
        F.min("customer_name").alias("customer_name"),
        count_distinct("customer_name").alias("spelling_count"),
        count_distinct("region").alias("region_count"),
        count("*").alias("total_orders"),
        total("net_sales").alias("total_spending"),
    )
    multi_city_days = (
        multi_city_orders.groupBy("customer_key", "order_date")
        .agg(count_distinct("city").alias("cities"))
        .groupBy("customer_key")
        .agg(count_if(col("cities") > 1).alias("multi_city_days"))
    )
    return customers.join(multi_city_days, "customer_key").select(
        "customer_key",
        "customer_name",
        "spelling_count",
        "city_count",
        "region_count",
        "total_orders",
        "total_spending",
        "multi_city_days",
    )


def resolve_identities(orders: DataFrame) -> DataFrame:
    """Cluster customers whose names are one edit apart and who have ordered in the same city.

    Matches are transitive. Each customer is assigned their cluster's smallest key, size and order count.
    """
    customer_cities = materialize(
        orders.groupBy(
            "customer_key", normalize_name("customer_name").alias("name"), "city"
        ).agg(count("*").alias("orders"))
    )
    components = connected_components(
        find_one_edit_links(customer_cities.filter("city IS NOT NULL"))
    )
    members = components.select(
        explode(array("node", "root")).alias("customer_key"), "root"
    ).distinct()
    customers = materialize(
        customer_cities.groupBy("customer_key")
        .agg(F.sum("orders").alias("orders"))
        .join(members, "customer_key", "left")
    )
    # Most customers have no match, so aggregate and join back only those that belong to a component.
    linked = customers.filter("root IS NOT NULL")
    cluster_stats = materialize(
        linked.groupBy("root").agg(
            count("*").alias("size"), F.sum("orders").alias("joint_orders")
        )
    )
    return look_up(customers, cluster_stats, ["root"], "left").select(
        "customer_key",
        coalesce("root", "customer_key").alias("identity_key"),
        coalesce("size", lit(1)).alias("identity_size"),
        coalesce("joint_orders", "orders").alias("identity_orders"),
    )


def find_one_edit_links(customer_cities: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all customers in a ``city`` whose ``name`` differs by one code point.

    Symmetric-delete matching avoids pairwise comparisons. Each name is emitted unchanged (position 0) and once per
    single-character deletion (``rest``). Two names are one edit apart if one is a deletion variant of the other, or
    if deleting the same position yields the same variant. The alphabet size bounds how many names can share a
    variant, and each is linked to just one of them.
    """
    position = col("position")
    deletion_variant = concat(left("name", position - 1), substr("name", position + 1))
    variants = customer_cities.select(
        "customer_key",
        "city",
        "name",
        explode(sequence(lit(0), length("name"))).alias("position"),
    ).withColumn("fingerprint", xxhash64("city", deletion_variant))

    # Nearly all variants are unique. Counting their hashes filters those out without shuffling any text.
    is_repeated_char = (position > 1) & (
        substring("name", position, 1) == substring("name", position - 1, 1)
    )
    counts = variants.filter(~is_repeated_char).groupBy("fingerprint").count()
    candidates = filter_by_keys(
        variants, materialize(counts.filter("count > 1").select("fingerprint"))
    )

    full_name_key = F.min(when(position == 0, col("customer_key"))).over(
        Window.partitionBy("city", "rest")
    )
    min_peer_key = F.min("customer_key").over(
        Window.partitionBy("city", "rest", "position")
    )
    return candidates.withColumn("rest", deletion_variant).select(
        col("customer_key").alias("a"), coalesce(full_name_key, min_peer_key).alias("b")
    )
