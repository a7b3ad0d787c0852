"""Tests that skewed groups are split without changing results and query plans stay efficient."""

from collections import defaultdict
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, spark_partition_id

from tests.builders import configured, random_trips, trips
from tests.comparison import assert_rows_equal, rows_of
from tripscope.operators.components import with_component
from tripscope.operators.quantiles import discrete_quantile, interpolated_quantiles
from tripscope.plans import profit, zones
from tripscope.scaling.joins import (
    salted_many_to_many_join,
    salted_join,
    size_aware_join,
)
from tripscope.scaling.limits import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tripscope.scaling.lineage import get_checkpoint_dir
from tripscope.scaling.ordered import (
    lead_scan,
    prefix_max_scan,
    lag_scan,
    row_index_scan,
    scan_groups,
)
from tripscope.sources.tables import create_small_dataframe

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        count
        for _, count in df.checkpoint().groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("slice_rows", [1, 7, 50])
def test_sliced_scans_match_native_window_functions(spark, slice_rows):
    df = trips(spark, *random_trips(400)).select(
        "license", "pickup_ts", "dropoff_ts", "trip_id"
    )
    order_cols = ["pickup_ts", "dropoff_ts", "trip_id"]
    window = Window.partitionBy("license").orderBy(*order_cols)
    expected_df = df.select(
        "*",
        row_number().over(window) - 1,
        lead("trip_id").over(window),
        lag("trip_id").over(window),
        F.max("dropoff_ts").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    with configured(spark, {GROUP_ROWS_KEY: str(slice_rows)}):
        actual_df = scan_groups(
            df,
            ["license"],
            order_cols,
            position=row_index_scan(),
            after=lead_scan(col("trip_id")),
            before=lag_scan(col("trip_id")),
            latest=prefix_max_scan(col("dropoff_ts")),
        )
    assert_rows_equal(actual_df, rows_of(expected_df))


def test_skewed_group_differing_only_by_id_is_sorted_across_partitions(spark):
    df = spark.range(40_000).selectExpr("'HOT' AS license", "0 AS time", "id")
    with configured(spark, {GROUP_ROWS_KEY: "500", **FIXED_PARTITIONS}):
        indexed_df = scan_groups(
            df, ["license"], ["time", "id"], position=row_index_scan()
        )
        assert max_partition_fraction(indexed_df) < 0.3
        assert indexed_df.filter("position != id").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_null_safe_join(spark, how):
    left = spark.range(300).selectExpr(
        "id AS l", "nullif(IF(id % 3 > 0, id % 3, id), 2) AS key"
    )
    right = spark.range(120).selectExpr(
        "id AS r", "nullif(IF(id % 4 > 0, id % 4 * 2, id), 2) AS key"
    )
    expected_df = left.join(right.toDF("r", "other"), expr("key <=> other"), how).drop(
        "other"
    )
    with configured(spark, {GROUP_ROWS_KEY: "64"}):
        assert_rows_equal(salted_join(left, right, ["key"], how), rows_of(expected_df))


@pytest.mark.parametrize("hot_side", [0, 1])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot_side):
    join_inputs = [
        spark.range(40_000).selectExpr("id AS l", "7 AS key"),
        spark.range(2).selectExpr("7 AS key"),
    ]
    with configured(spark, FIXED_PARTITIONS):
        assert (
            max_partition_fraction(
                salted_join(join_inputs[hot_side], join_inputs[1 - hot_side], ["key"])
            )
            < 0.7
        )


def test_aqe_skew_join_splits_duplicate_rows_on_one_key(spark):
    duplicates_df = spark.range(0, 200_000, 1, 8).selectExpr("id div 999999 AS key")
    lookup_df = spark.range(50)
    aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, aqe_conf):
        assert (
            max_partition_fraction(
                salted_join(duplicates_df, lookup_df.toDF("key"), ["key"])
            )
            < 0.3
        )


def test_many_to_many_join_matches_null_safe_join(spark):
    left = spark.range(300).selectExpr(
        "id % 7 AS l", "nullif(IF(id % 3 > 0, id % 3, id), 2) key"
    )
    right = spark.range(90).selectExpr(
        "nullif(id % 5, 0) r", "nullif(id % 4 * (id div 30), 2) key"
    )
    expected_df = left.join(right.toDF("r", "other"), expr("key <=> other")).drop(
        "other"
    )
    with configured(spark, {GROUP_ROWS_KEY: "64"}):
        assert_rows_equal(
            salted_many_to_many_join(left, right, ["key"]), rows_of(expected_df)
        )


@pytest.mark.parametrize(
    "n_left, n_right, value", [(8000, 8000, "id"), (200_000, 300, "0L")]
)
def test_many_to_many_join_distributes_hot_key_with_default_limits(
    spark, n_left, n_right, value
):
    left = spark.range(n_left).selectExpr("id div 999999 AS key", f"{value} AS l")
    right = spark.range(n_right).selectExpr("id div 999999 AS key", f"{value} AS r")
    joined_df = salted_many_to_many_join(left, right, ["key"])
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_left * n_right and max(
        partition_sizes
    ) < 0.4 * sum(partition_sizes)


def test_salted_join_splits_thousands_of_hot_keys(spark):
    df = spark.range(3000 * 80).selectExpr("id", "id % 3000 AS key")
    with configured(spark, {GROUP_ROWS_KEY: "64", **FIXED_PARTITIONS}):
        joined_df = salted_join(df, spark.range(3000).toDF("key"), ["key"]).checkpoint()
    partitions_per_key_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partitions_per_key_df.filter("count > 1").count() > 2990


def test_lookup_is_broadcast_only_within_size_threshold(spark, capsys):
    df = spark.range(10)
    with configured(spark, {BROADCAST_BYTES_KEY: "100"}):
        assert "Broadcast" in get_query_plan(
            size_aware_join(df, spark.range(5), ["id"], 100), capsys
        )
        assert "Broadcast" not in get_query_plan(
            size_aware_join(df, spark.range(5), ["id"], 101), capsys
        )


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    mock_spark = Mock(**{"sparkContext.master": "yarn", "conf.get.return_value": None})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    get_checkpoint_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_zone_assignment_avoids_shuffles_and_python_udfs(spark, small_data_dir, capsys):
    plan = get_query_plan(zones.assign_zones(spark, small_data_dir), capsys)
    assert not any(
        operator in plan
        for operator in ("hashpartitioning", "Python", "NestedLoop", "Cartesian")
    )
    assert "tip_amount" not in plan


def test_cleaning_filters_are_pushed_down_to_scan(spark, small_data_dir, capsys):
    plan = get_query_plan(profit.driver_profit(spark, small_data_dir), capsys)
    assert "Not(EqualTo(pickup_x,0.0))" in plan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("remainder", [0, 100_000])
def test_connected_components_of_chain_star_and_isolated_nodes(spark, remainder):
    chain = Random(1).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(1001, 1050)],
        (2000, 2000),
        (1001, 1000),
    ]
    expected = [set(chain), set(range(1000, 1050)), {2000}, {3000}]
    nodes_df = create_small_dataframe(
        spark,
        [(node,) for component in expected for node in component],
        {"node": "BIGINT"},
    )
    with configured(spark, {GROUP_ROWS_KEY: str(remainder)}):
        components_df = with_component(
            nodes_df,
            "node",
            create_small_dataframe(spark, edges, {"a_id": "BIGINT", "b_id": "BIGINT"}),
        )
    nodes_by_component = defaultdict(set)
    for row in components_df.collect():
        nodes_by_component[row.component].add(row.node)
    assert sorted(nodes_by_component.values(), key=min) == expected


@pytest.mark.parametrize(
    ("values", "quantile", "expected"),
    [
        (range(1, 21), 0.05, (20, 1, 0, 1)),
        (range(1, 22), 0.05, (21, 2, 1, 1)),
        (range(1, 101), 0.07, (100, 7, 6, 1)),
        ([5, 1, 5, 5, 9], 0.5, (5, 5, 1, 3)),
        ([3, 4], 1, (2, 4, 1, 1)),
        ([], 0.05, (0, None, 0, 0)),
    ],
)
def test_discrete_quantile_uses_nearest_rank_method(spark, values, quantile, expected):
    df = create_small_dataframe(spark, [(value,) for value in values], {"v": "INT"})
    assert_rows_equal(discrete_quantile(df, "v", quantile), [expected])


def test_interpolated_quantiles_match_numpy(spark, either_plan):
    rng = Random(2)
    values_by_key = {
        "many": [rng.randrange(40) / 4 for _ in range(150)],
        None: [1.0, 4.0],
        "one": [-2.5],
    }
    df = create_small_dataframe(
        spark,
        [(k, v) for k in values_by_key for v in values_by_key[k]],
        {"k": "STRING", "v": "DOUBLE"},
    )
    assert_rows_equal(
        interpolated_quantiles(df, "v", ["k"], least=0.0, lower=0.25, upper=0.75),
        [
            (k, len(v), *np.quantile(v, [0, 0.25, 0.75]).tolist())
            for k, v in values_by_key.items()
        ],
    )
