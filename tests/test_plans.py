"""Test the shared DataFrame utilities and the query plans they produce."""

import math
import re
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from farfield.operators.density import density_clusters
from farfield.operators.outliers import exact_outliers
from farfield.plans import components, joins, ordering, staging
from farfield.queries import frequent, grid, outliers
from farfield.streaming.points import OutlierAlerts
from tests.datasets import write_awkward_tables
from tests.support import (
    get_executed_plan,
    label_connected_components,
    collect_sorted_rows,
)

SKEW_JOIN_PLAN_FRAGMENT = "SortMergeJoin(skew=true) [tile#"


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 50)
    return spark.range(6000).withColumn("key", key.cast("bigint"))


@pytest.mark.parametrize("limit", [3, 1500, 2**40])
def test_top_rows_matches_row_numbering_per_group(skewed, limit):
    numbered_df = ordering.number_rows_per_group(
        skewed, [F.desc("id")], ["key"]
    ).filter(F.col("ordinal") <= limit)
    assert collect_sorted_rows(
        ordering.top_rows(skewed, [F.desc("id")], limit, ["key"])
    ) == collect_sorted_rows(numbered_df)


def test_top_rows_avoids_single_partition_sort_for_large_limit(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "SORTED_IN_ONE_TASK", 100)
    ranked_df = ordering.top_rows(skewed, [F.desc("id")], 101)
    assert collect_sorted_rows(ranked_df, "rank", "id") == [
        (rank, 6000 - rank) for rank in range(1, 102)
    ]
    assert not re.search(
        "Window|SinglePartition|TakeOrdered", get_executed_plan(ranked_df)
    )


def test_prefix_sums_handle_hot_key(skewed):
    prefix_sums_df = ordering.add_exclusive_prefix_sums(
        skewed, [F.asc_nulls_last("key"), "id"], before=F.col("id")
    )
    totals = collect_sorted_rows(prefix_sums_df, "key", "id", "before")
    assert [row[2] for row in totals] == list(
        accumulate((row[1] for row in totals), initial=0)
    )[:-1]


def test_number_rows_is_correct_above_broadcast_threshold(skewed, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", 2)
    numbered_df, total = ordering.number_rows(skewed, ["id"])
    assert total == 6000 and collect_sorted_rows(numbered_df, "id", "ordinal") == [
        (row_id, row_id + 1) for row_id in range(6000)
    ]


def test_broadcast_if_small_evaluates_large_input_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    result_df = staging.broadcast_if_small(
        spark.range(900).mapInArrow(count_rows, "id bigint"), max_rows=10
    )
    assert result_df.count() == row_counter.value == 900


@pytest.mark.parametrize("percent", [1, 20, 34, 95, 100])
def test_exact_percentile_converges_to_nearest_rank_value(spark, monkeypatch, percent):
    monkeypatch.setattr(ordering, "SORTED_IN_ONE_TASK", 10)
    monkeypatch.setattr(ordering, "SKETCH_ACCURACY", 50)
    values = np.concatenate(
        [np.zeros(1000), np.random.default_rng(0).exponential(size=2001)]
    )
    df = staging.create_literal_df(
        spark, [(value,) for value in values], "value double"
    )
    assert (
        ordering.exact_percentile(df, "value", percent)
        == np.sort(values)[math.ceil(percent * 3001 / 100) - 1]
    )


def test_join_results_by_key_salts_hot_key_and_preserves_rows(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "LANE_ROWS", 20)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    df = skewed.dropna()
    key_counts_df = df.groupBy("key").count()
    joined_df = joins.join_results_by_key(
        df, key_counts_df.hint("merge"), ["key"], key_counts_df, "count"
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(key_counts_df, "key")
    )
    assert re.search(
        r"hashpartitioning\(key#\d+L, _lane#", get_executed_plan(joined_df)
    )


def create_skewed_points_df(spark, num_points):
    """Create 500 evenly spaced points on a line, with the remaining points clustered near the first.

    Uses a new session with low AQE thresholds so that even small skewed joins are split.
    """
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    x = F.when(F.col("id") < 500, F.col("id") * 7.0).otherwise(F.col("id") / num_points)
    return session.range(num_points).withColumns({"x": x, "y": F.lit(1.0)})


def test_exact_outliers_uses_skew_join_for_hot_tile(spark):
    outliers_df = exact_outliers(create_skewed_points_df(spark, 60_000), 5.0, 3)
    assert SKEW_JOIN_PLAN_FRAGMENT in get_executed_plan(outliers_df)
    assert outliers_df.count() == 499


def test_cluster_borders_and_stream_alerts_use_skew_join_for_hot_tile(
    spark, tmp_path, monkeypatch
):
    points_df = create_skewed_points_df(spark, 6_000)
    plans = {}
    # At this distance the second point on the line is just within range of the dense cluster, making it a border point.
    assert SKEW_JOIN_PLAN_FRAGMENT in get_executed_plan(
        density_clusters(points_df, 6.0002, 3)
    )
    job = OutlierAlerts(points_df.sparkSession, str(tmp_path), 5.0, 3)
    original_add = job.state.add

    def capture_plan_and_add(name, df):
        plans[name] = get_executed_plan(df)
        original_add(name, df)

    monkeypatch.setattr(job.state, "add", capture_plan_and_add)
    job.apply(points_df, 0)
    assert plans["alerts"].count(SKEW_JOIN_PLAN_FRAGMENT) == 2


def test_connected_components_across_many_chunks(spark, monkeypatch):
    """Check a graph with a long randomly ordered path, a star and random edges, with no useful locality."""
    monkeypatch.setattr(components, "CHUNK_EDGES", 150)
    rng = np.random.default_rng(8)
    nodes = rng.permutation(900)
    path_edges = np.column_stack([nodes[:299], nodes[1:300]])
    star_edges = np.column_stack([nodes[301:500], [nodes[300]] * 199])
    edges = np.concatenate([path_edges, star_edges, rng.choice(nodes[500:], (180, 2))])
    adjacency = np.eye(900, dtype=bool)
    adjacency[edges[:, 0], edges[:, 1]] = adjacency[edges[:, 1], edges[:, 0]] = True
    rows = [(a, b, locality) for locality, (a, b) in enumerate(edges.tolist())]
    result_df = components.connected_components(
        staging.create_literal_df(spark, rows, "a bigint, b bigint, locality bigint")
    )
    component_ids = label_connected_components(adjacency)
    assert collect_sorted_rows(result_df) == [
        (node, component_ids[node]) for node in np.unique(edges)
    ]


def test_broadcast_hint_is_added_only_within_row_limit(skewed):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    within_limit_df, over_limit_df = (
        staging.broadcast_if_small(skewed, limit) for limit in (6000, 5999)
    )
    assert has_broadcast_hint(within_limit_df) and not has_broadcast_hint(over_limit_df)
    assert (
        collect_sorted_rows(within_limit_df)
        == collect_sorted_rows(over_limit_df)
        == collect_sorted_rows(skewed)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.shared_folder(session)


@pytest.mark.parametrize(
    ("analysis", "columns"),
    [
        (outliers.exact_outliers, "point_id,x,y"),
        (grid.classify_points, "point_id,x,y"),
        (grid.grid_exact_agreement, "point_id,x,y"),
        (frequent.item_counts, "seq,item"),
        (grid.daily_set_outlier_summary, "point_id,set_id,x,y,observed_at"),
    ],
)
def test_core_plans_scan_once_and_stay_in_the_jvm(spark, tmp_path, analysis, columns):
    write_awkward_tables(tmp_path)
    plan = re.sub(r"#\d+L?", "", get_executed_plan(analysis(spark, str(tmp_path))))
    assert re.findall(r"FileScan parquet \[(.*?)\]", plan) == [columns]
    assert "PushedFilters: [IsNotNull" in plan
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow", plan)
