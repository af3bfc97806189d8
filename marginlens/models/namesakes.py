"""Entity resolution for customers who share a name.

Customers tend to keep the same city, payment mode and categories, but they also travel and relocate. Each name's
orders are therefore grouped into city profiles, and each profile is scored against the similar profiles with the most
orders. It is linked to its most likely match, if any, and each connected component is treated as one person. The cost
is linear in the number of cities, regardless of how many people share a name.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    dense_rank,
    desc,
    explode,
    first,
    inline,
    least,
    lit,
    log,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    max_by,
    nullif,
    row_number,
    struct,
    try_element_at,
    when,
)

from marginlens.functions.names import normalize_name
from marginlens.operators.components import connected_components
from marginlens.operators.joins import look_up, filter_by_keys
from marginlens.operators.sizing import estimate_task_count
from marginlens.operators.staging import materialize

# Prior strength per behaviour: the order count above which a person's history outweighs the global distribution.
BEHAVIOUR_PRIORS = {"payment_mode": 1.0, "category": 6.0}
# Orders from one city are correlated, so at most this many count as independent evidence.
EVIDENCE_ORDERS = 3

# Prior log odds that a second city belongs to the same person: most are due to travel or relocation.
MATCH_PRIOR_LOG_ODDS = 2.0
SAME_REGION_WEIGHT = 0.5
# Penalty per order after the first when two cities' date ranges overlap; assumes one home city at a time.
OVERLAPPING_ORDER_WEIGHT = -1.5

# Blocking keys: for each subset of these columns, a city is compared with the name's highest-volume city in its block.
PROFILE_COLUMNS = ("region", *(f"usual_{behaviour}" for behaviour in BEHAVIOUR_PRIORS))
# A city row with all its candidate profiles uses about as much memory as this many order rows.
CITY_ROW_WEIGHT = 8


def disambiguate_customers(orders: DataFrame) -> DataFrame:
    """Return each order's ``person_key``, its ``person_number`` within the name, and the name's count of ``people``.

    Person 1 is assigned the name's highest-volume city and any orders without a city.
    """
    city = nullif(normalize_name("city"), lit("")).alias("city")
    orders = materialize(
        orders.select(
            "order_id", "customer_key", "order_date", "region", city, *BEHAVIOUR_PRIORS
        )
    )
    cities = orders.select("customer_key", "city").dropna().distinct()
    multi_city_keys = materialize(
        cities.groupBy("customer_key")
        .count()
        .filter("count > 1")
        .select("customer_key")
    )
    assignments = materialize(
        _assign_person_numbers(
            _build_city_profiles(
                filter_by_keys(orders, multi_city_keys).filter("city IS NOT NULL"),
                orders,
            )
        )
    )

    shared_name_cities = assignments.filter("people > 1")
    person_counts = shared_name_cities.filter("home AND person_number = 1").select(
        "customer_key", "people"
    )
    secondary_assignments = shared_name_cities.filter("person_number > 1").select(
        "customer_key", "city", "person_number"
    )
    orders_with_counts = look_up(orders, person_counts, ["customer_key"], "left")
    return (
        look_up(
            orders_with_counts, secondary_assignments, ["customer_key", "city"], "left"
        )
        .fillna({"people": 1, "person_number": 1})
        .select(
            "order_id",
            "customer_key",
            concat_ws("-", "customer_key", "person_number").alias("person_key"),
            "person_number",
            "people",
        )
    )


def _build_city_profiles(orders: DataFrame, all_orders: DataFrame) -> DataFrame:
    """Profile each name and city: order count, date range, region, and behaviour value counts with global shares."""

    def unpivot_behaviours(df: DataFrame) -> DataFrame:
        pairs = [
            struct(
                lit(behaviour).alias("habit"),
                coalesce(behaviour, lit("")).alias("value"),
            )
            for behaviour in BEHAVIOUR_PRIORS
        ]
        return df.select("*", inline(array(*pairs)))

    global_shares = materialize(
        unpivot_behaviours(all_orders)
        .groupBy("habit", "value")
        .agg((count("*") / max(all_orders.count(), 1)).alias("share"))
    )
    value_counts = (
        unpivot_behaviours(orders)
        .groupBy("customer_key", "city", "habit", "value")
        .agg(
            count("*").alias("orders"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
            F.min("region").alias("region"),
        )
    )
    value_counts = look_up(value_counts, global_shares, ["habit", "value"])

    def build_count_map(behaviour: str) -> Column:
        entry = when(
            col("habit") == behaviour, struct("value", struct("orders", "share"))
        )
        return map_from_entries(collect_list(entry)).alias(behaviour)

    return value_counts.groupBy("customer_key", "city").agg(
        (F.sum("orders") / len(BEHAVIOUR_PRIORS)).alias("orders"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.min("region").alias("region"),
        *map(build_count_map, BEHAVIOUR_PRIORS),
    )


def _assign_person_numbers(city_profiles: DataFrame) -> DataFrame:
    """Assign person numbers within each name. Window partitions hold one row per city, never one per order."""
    name_window = Window.partitionBy("customer_key")
    city_rank = row_number().over(name_window.orderBy(desc("orders"), "first", "city"))
    city_profiles = materialize(
        city_profiles.withColumns(
            {
                "place": city_rank,
                **{
                    f"usual_{behaviour}": _most_frequent_value(behaviour)
                    for behaviour in BEHAVIOUR_PRIORS
                },
            }
        )
    )

    profile = struct("place", "orders", "first", "last", "region", *BEHAVIOUR_PRIORS)
    candidate_profiles = [
        first(profile).over(
            Window.partitionBy("customer_key", *blocking_keys).orderBy("place")
        )
        for size in range(len(PROFILE_COLUMNS) + 1)
        for blocking_keys in combinations(PROFILE_COLUMNS, size)
    ]
    best_match = max_by("home.place", struct("odds", -col("home.place")))
    edges = (
        city_profiles.repartition(
            estimate_task_count(city_profiles, CITY_ROW_WEIGHT), "customer_key"
        )
        .withColumn("homes", array(*candidate_profiles))
        .withColumn("home", explode("homes"))
        .withColumn("odds", _log_odds_of_same_person())
        .filter("home.place < place AND odds > 0")
        .groupBy("customer_key", "place")
        .agg(struct("customer_key", best_match.alias("place")).alias("a"))
        .select("a", struct("customer_key", "place").alias("b"))
    )
    components = connected_components(edges).select(
        "node.*", col("root.place").alias("home_place")
    )
    return (
        city_profiles.join(components, ["customer_key", "place"], "left")
        .withColumn("home_place", coalesce("home_place", "place"))
        .withColumn(
            "person_number", dense_rank().over(name_window.orderBy("home_place"))
        )
        .select(
            "customer_key",
            "city",
            "person_number",
            F.max("person_number").over(name_window).alias("people"),
            (col("place") == col("home_place")).alias("home"),
        )
    )


def _most_frequent_value(behaviour: str) -> Column:
    """Return the value of ``behaviour`` with the most orders in a city profile."""
    value_counts = arrays_zip(
        map_values(behaviour)["orders"].alias("orders"),
        map_keys(behaviour).alias("value"),
    )
    return array_max(value_counts)["value"]


def _log_odds_of_same_person() -> Column:
    """Return the log odds that a city profile and its candidate ``home`` profile belong to the same person."""
    order_count = col("orders")
    dates_overlap = (col("first") <= col("home.last")) & (
        col("last") >= col("home.first")
    )
    log_odds = (
        MATCH_PRIOR_LOG_ODDS
        + when(col("region") == col("home.region"), SAME_REGION_WEIGHT).otherwise(0)
        + when(dates_overlap, OVERLAPPING_ORDER_WEIGHT * (order_count - 1)).otherwise(0)
    )
    for behaviour, prior_orders in BEHAVIOUR_PRIORS.items():
        log_odds += (
            _behaviour_log_likelihood_ratio(behaviour, prior_orders)
            * least(order_count, lit(EVIDENCE_ORDERS))
            / order_count
        )
    return log_odds


def _behaviour_log_likelihood_ratio(behaviour: str, prior_orders: float) -> Column:
    def add_log_ratio(acc: Column, entry: Column) -> Column:
        city_count = entry["value"]["orders"]
        global_share = entry["value"]["share"]
        candidate_count = coalesce(
            try_element_at(col("home")[behaviour], entry["key"])["orders"], lit(0)
        )
        probability = (candidate_count + prior_orders * global_share) / (
            col("home.orders") + prior_orders
        )
        return acc + city_count * log(probability / global_share)

    return aggregate(map_entries(behaviour), lit(0.0), add_log_ratio)
