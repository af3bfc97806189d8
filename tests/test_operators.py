"""Test distributed operators against reference implementations, with a hot key on at least a third of the rows."""

import random
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, row_number, spark_partition_id

from marginlens.operators import joins, matrices, staging
from marginlens.operators.components import connected_components
from marginlens.operators.concurrency import run_concurrently
from marginlens.operators.ranking import get_max_rows
from marginlens.operators.running import compute_exact_percentiles, with_running_totals
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 301) END AS key"
    return spark.range(0, 3_000, numPartitions=12).selectExpr(
        "id", key_expr, "id * 37 % 101 - 20 AS amount"
    )


@pytest.fixture
def labels(spark):
    return spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("5", 4), ("absent", 5)],
        "key string, label int",
    )


def test_running_totals_match_window_functions(skewed, as_if_large):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.select(
        "*",
        row_number().over(window).cast("long").alias("position"),
        F.sum("amount").over(window).alias("running_amount"),
        F.sum("amount").over(Window.partitionBy("key")).alias("overall_amount"),
        lag("amount").over(window).alias("previous_amount"),
    )
    actual_df = with_running_totals(
        skewed, ["key"], ["id"], ["amount"], previous=["amount"]
    )
    assert_same_rows(actual_df, expected_df)
    assert (
        get_physical_plan(actual_df).split("BroadcastExchange")[0].count("Exchange")
        == 1
    )
    assert (
        actual_df.withColumn("task", spark_partition_id())
        .filter("key = 'hot'")
        .select("task")
        .distinct()
        .count()
        > 1
    )


def test_exact_percentiles_use_nearest_rank(skewed, as_if_large):
    amounts = sorted(row.amount for row in skewed.filter("key = 'hot'").collect())
    result = (
        compute_exact_percentiles(
            skewed, ["key"], "amount", {"p1": 1, "p50": 50, "p100": 100}
        )
        .filter("key = 'hot'")
        .first()
    )
    assert result == ("hot", 1_500, amounts[14], amounts[749], amounts[-1])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(skewed, labels, as_if_large, how):
    assert_same_rows(
        joins.look_up(skewed, labels, ["key"], how),
        joins.join_null_safe(skewed, labels, ["key"], how),
    )


def test_salted_lookup_distributes_duplicate_rows_across_partitions(
    skewed, labels, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": 24})
    joined_df = joins.look_up(skewed.select("key"), labels, ["key"], "left_semi")
    partition_counts = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 'hot'")
        .groupBy("task")
        .count()
    )
    assert partition_counts.agg(F.max("count") / F.sum("count")).first()[0] <= 0.25


def test_broadcast_threshold_accounts_for_nested_string_size(spark, skewed, configure):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, joins.BROADCAST_SETTING: 1_000}
    )

    def get_lookup_plan(text_length: int) -> str:
        lookup_df = spark.range(1).selectExpr(
            "string(id) AS key", f"struct(repeat('x', {text_length}) AS text) AS nested"
        )
        return get_physical_plan(joins.look_up(skewed, lookup_df, ["key"]))

    assert "BroadcastExchange" in get_lookup_plan(10)
    assert "BroadcastExchange" not in get_lookup_plan(1_000)


def test_connected_components_handles_long_chains_and_large_stars(spark, as_if_large):
    nodes = random.Random(3).sample(range(1_000), 200)
    chain = nodes[:40]
    star = nodes[40:197]
    cycle = nodes[197:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    roots = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    ).collect()
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert sorted(roots) == sorted(expected)


def test_connected_components_scales_to_many_iterations(spark):
    roots = connected_components(
        spark.range(10_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert roots.groupBy("root").count().collect() == [(0, 10_000)]


def test_get_max_rows_includes_ties_and_excludes_nulls(spark):
    df = spark.createDataFrame(
        [("a", 2), ("b", 2), ("c", 1), ("d", None)], "name string, value int"
    )
    assert sorted(row.name for row in get_max_rows(df, "value").collect()) == ["a", "b"]
    assert get_max_rows(df.filter("value IS NULL"), "value").isEmpty()


def test_gram_product_sums_duplicate_indices(spark):
    sparse_rows = [([0, 2, 2], [1.0, 2.0, 0.5], 1.0), ([1], [3.0], -0.5), ([], [], 1.0)]
    sparse_df = spark.createDataFrame(
        sparse_rows, "indices array<int>, values array<double>, weight double"
    )
    dense = np.array([[1, 0, 2.5], [0, 3, 0]])
    vector = np.array([2.0, -1.0, 4.0])
    np.testing.assert_allclose(
        matrices.gram_times(sparse_df, vector), dense.T * [1, -0.5] @ dense @ vector
    )


def test_run_concurrently_raises_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_materialize_checkpoints_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get(staging.SHARED_DIR_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    df = staging.materialize(spark.range(5))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 5


def test_scratch_tables_are_deleted_on_context_exit(spark):
    shared_dir = Path(spark.conf.get(staging.SHARED_DIR_SETTING))
    with staging.ScratchSpace(spark, "trial") as scratch:
        staged_df = staging.stage(scratch.stage(spark.range(5)))
        assert list(shared_dir.glob("trial-*/*/*.parquet"))
    assert not list(shared_dir.glob("trial-*"))
    assert staged_df.count() == 5


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_shared_dir(cluster_session)
