"""Comparison helpers and brute-force reference implementations of the operators."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError

from farfield.plans.staging import create_literal_df


def create_points_df(spark, coords, first_id=0):
    rows = [
        (point_id, float(x), float(y))
        for point_id, (x, y) in enumerate(coords, first_id)
    ]
    return create_literal_df(spark, rows, "id bigint, x double, y double")


def create_vectors_df(spark, matrix):
    return create_literal_df(
        spark,
        list(enumerate(np.asarray(matrix, float).tolist())),
        "id bigint, coords array<double>",
    )


def create_elements_df(spark, items, first_seq=0):
    return create_literal_df(
        spark, list(enumerate(items, first_seq)), "seq bigint, item bigint"
    )


def run_concurrently(func, cases):
    """Run ``func`` on each distinct case in a thread pool and return the completed futures, keyed by case.

    Jobs on small tables spend most of their time waiting for Spark planning and scheduling.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(func, case) for case in dict.fromkeys(cases)}


def get_selected_param_values(request, test_func, param_name):
    """Return the values of ``param_name`` for the ``test_func`` cases selected in this pytest session."""
    return [
        item.callspec.params[param_name]
        for item in request.session.items
        if item.function is test_func
    ]


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sorted_rows((df.select(*columns) if columns else df).toArrow())


def sorted_rows(table: pa.Table):
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_tables_equal(actual: pa.Table, expected: pa.Table):
    """Assert that two tables have the same columns, types and rows.

    Floats are compared with a tolerance because means depend on summation order.
    """
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def _values_match(got, wanted):
    return got == wanted or (
        isinstance(got, float)
        and wanted is not None
        and math.isclose(got, wanted, rel_tol=1e-12)
    )


def pairwise_distances(left, right):
    """Return the Euclidean distance matrix between the rows of ``left`` and ``right``."""
    left, right = np.asarray(left, float), np.asarray(right, float)
    return np.sqrt(
        sum((left[:, [axis]] - right[:, axis]) ** 2 for axis in range(left.shape[1]))
    )


def reference_farthest_first(matrix, k, start=0):
    """Return the row indices selected by farthest-first traversal and the covering radius after each step."""
    matrix = np.asarray(matrix, float)
    center_indices = [start]
    radii = []
    while True:
        min_distances = pairwise_distances(matrix, matrix[center_indices]).min(axis=1)
        radii.append(min_distances.max())
        if len(center_indices) == k or not radii[-1]:
            return center_indices, radii
        center_indices.append(int(min_distances.argmax()))


def compute_optimal_radius(matrix, k, uncovered=0):
    """Return the minimum covering radius over all choices of ``k`` rows, excluding ``uncovered`` outliers."""
    distances = pairwise_distances(matrix, matrix)
    return min(
        np.sort(distances[list(centers)].min(axis=0))[-1 - uncovered]
        for centers in combinations(range(len(distances)), k)
    )


def exact_silhouettes(matrix, labels):
    cluster_ids, labels, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    distance_sums = np.array(
        [np.bincount(labels, pairwise_distances([row], matrix)[0]) for row in matrix]
    )
    is_member = labels[:, None] == np.arange(len(cluster_ids))
    intra_dist = distance_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def label_connected_components(adjacency):
    """Label each node with its lowest reachable index, given a boolean adjacency matrix with a true diagonal."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def without_auto_broadcast(spark):
    """Return a new session with automatic broadcast joins disabled. Broadcast hints still apply."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def shuffles(spark):
    """Capture shuffle metrics for the jobs run inside the context.

    On exit, the yielded object holds the total ``rows`` and ``bytes`` written, and ``rows_per_task``,
    the highest per-stage average of shuffle records read per task.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Skipped stages are evicted from the status store in long-running sessions.
        with suppress(Py4JJavaError):
            stages.append(jvm_sc.statusStore().lastStageAttempt(stage_id))
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.rows_per_task = max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )
