"""Parameter sweeps and threshold tuning for outlier detection."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farfield.operators import grid
from farfield.operators.nearest import aggregate_nearest_neighbors
from farfield.operators.neighbors import positions, sum_weights_within_distance
from farfield.operators.outliers import (
    MAX_PRUNING_LIMIT,
    exact_outliers,
    outliers_of_sparse_cells,
)
from farfield.parameters import check_count, check_distance
from farfield.plans.staging import (
    broadcast_if_small,
    create_literal_df,
    materialize,
    materialize_and_count,
)


class Trials(NamedTuple):
    """Cell neighborhoods, and outliers at the largest ``m``, for each group and distance ``d``."""

    cells: DataFrame
    outliers: DataFrame


def run_trials(
    replicated_points: DataFrame, settings: DataFrame, by: Sequence[str] = ()
) -> Trials:
    """Detect outliers in points replicated once per row of ``settings``: a group, a distance ``d`` and a limit ``m``.

    Each trial is pruned by its own limit. Trials with limits too high for pruning run separately to avoid slowing the rest.
    """
    keys = [*by, "d"]
    is_prunable = F.col("m") <= MAX_PRUNING_LIMIT
    cells = grid.cell_neighborhoods(
        grid.cell_counts(replicated_points, F.col("d"), keys), keys
    )
    outliers = outliers_of_sparse_cells(
        replicated_points.filter(is_prunable), F.col("d"), F.col("m"), [*keys, "m"]
    ).drop("m")
    for trial in settings.filter(~is_prunable).toLocalIterator():
        trial_points = replicated_points.filter(
            reduce(and_, (F.col(key) == trial[key] for key in keys))
        )
        trial_outliers = exact_outliers(
            trial_points.select("id", "x", "y"), trial.d, trial.m
        )
        outliers = outliers.unionByName(
            materialize(trial_outliers).withColumns(
                {key: F.lit(trial[key]) for key in keys}
            )
        )
    return Trials(cells, outliers)


def summarize_trials(
    trials: Trials,
    settings: DataFrame,
    by: Sequence[str] = (),
    weight: int | Column = 1,
) -> DataFrame:
    """Add ``points, exact_outliers, sure_outliers, uncertain_points`` to each row of ``settings``.

    Each outlier row counts as ``weight`` points.
    """
    join_keys = [*by, "d"]
    setting_keys = [*by, "d", "m"]
    distinct_settings = broadcast_if_small(settings.select(*setting_keys).distinct())
    approximate = (
        trials.cells.join(distinct_settings, join_keys)
        .groupBy(*setting_keys)
        .agg(*grid.grid_totals(F.col("m")))
    )
    exact = trials.outliers.join(distinct_settings, join_keys).groupBy(*setting_keys)
    exact = exact.agg(
        F.sum(F.when(F.col("neighbors") <= F.col("m"), weight)).alias("exact_outliers")
    )
    count_cols = ["points", "exact_outliers", "sure_outliers", "uncertain_points"]
    joined = settings.join(approximate, setting_keys, "left").join(
        exact, setting_keys, "left"
    )
    return joined.select(*settings.columns, *count_cols).fillna(0, count_cols)


def _build_parameter_grid(
    points: DataFrame, distances: Sequence[float], neighbor_limits: Sequence[int]
) -> DataFrame:
    if not distances or not neighbor_limits:
        raise ValueError("at least one distance and one neighbour limit are needed")
    settings = sorted(set(product(distances, neighbor_limits)))
    for distance, limit in settings:
        check_distance(distance)
        check_count("max_neighbors", limit)
    return create_literal_df(points.sparkSession, settings, "d double, m int")


def outlier_parameter_sweep(
    points: DataFrame, distances: Sequence[float], neighbor_limits: Sequence[int]
) -> DataFrame:
    """Return exact and grid-based outlier counts for every combination of distance ``d`` and neighbor limit ``m``."""
    settings = _build_parameter_grid(points, distances, neighbor_limits)
    distances = sorted(set(map(float, distances)))
    max_limit = max(neighbor_limits)
    if max_limit <= MAX_PRUNING_LIMIT:
        return summarize_trials(
            _run_multi_distance_trials(points, distances, max_limit),
            settings,
            weight=F.col("weight"),
        )
    replicated_points = points.withColumn("d", F.explode(F.lit(distances))).withColumn(
        "m", F.lit(max_limit)
    )
    return summarize_trials(
        run_trials(replicated_points, settings.filter(F.col("m") == max_limit)),
        settings,
    )


def _run_multi_distance_trials(
    points: DataFrame, distances: list[float], limit: int
) -> Trials:
    """Run trials on the same points at several distances, returning outliers as weighted positions.

    A position's nearest ``limit + 1`` points give its exact neighbor count at every distance at which it
    is an outlier, so a single search covers all distances.
    """

    def add_neighbor_counts(neighbor_lists: DataFrame) -> DataFrame:
        def count_neighbors(distance: float) -> Column:
            weights = F.slice(
                "near_weights",
                1,
                F.size(
                    F.filter(
                        "gaps", lambda neighbor_distance: neighbor_distance <= distance
                    )
                ),
            )
            return F.aggregate(
                weights, F.lit(0).cast("bigint"), lambda acc, weight: acc + weight
            )

        return neighbor_lists.withColumn(
            "counts", F.array(*map(count_neighbors, distances))
        ).drop("near_ids", "near_weights", "gaps")

    unique_points, num_unique = materialize_and_count(
        positions(points.selectExpr("bigint(id) id", "double(x) x", "double(y) y"))
    )
    num_rows = num_unique * len(distances)
    cell_keys = ["d", "i", "j"]
    with_cells = grid.assign_cells(
        unique_points.withColumn("d", F.explode(F.lit(distances))), F.col("d")
    )
    cells = with_cells.groupBy(*cell_keys).agg(F.sum("weight").alias("size"))
    neighbor_counts = aggregate_nearest_neighbors(
        unique_points, limit + 1, add_neighbor_counts, within=max(distances)
    )
    outliers = neighbor_counts.select(
        "id", "x", "y", "weight", F.posexplode("counts").alias("d", "neighbors")
    )
    outliers = outliers.filter(F.col("neighbors") <= limit).withColumn(
        "d", F.lit(distances)[F.col("d")]
    )
    return Trials(grid.cell_neighborhoods(cells, ["d"], num_rows), outliers)


def tune_thresholds(
    probes: DataFrame,
    points: DataFrame,
    distances: Sequence[float],
    neighbor_limits: Sequence[int],
    held_out: Column,
) -> DataFrame:
    """Score every ``d, m`` against the probes' ``is_anomaly`` labels, adding ``train_f1, test_f1, chosen``.

    The chosen row has the best F1 score on the probes that are not ``held_out``. Ties are broken by
    lowest ``d``, then lowest ``m``.
    """
    settings = _build_parameter_grid(points, distances, neighbor_limits)
    splits = {"train": ~held_out, "test": held_out}
    is_anomaly = F.col("is_anomaly")
    count_exprs = [
        F.count_if(in_split).alias(f"{split}_probes")
        for split, in_split in splits.items()
    ]
    count_exprs += [
        F.count_if(in_split & is_anomaly).alias(f"{split}_anomalies")
        for split, in_split in splits.items()
    ]
    label_counts = materialize(
        probes.filter(is_anomaly.isNotNull()).groupBy("x", "y").agg(*count_exprs)
    )
    unique_points = materialize(positions(points))
    neighbor_counts = (
        sum_weights_within_distance(label_counts, unique_points, d).withColumn(
            "d", F.lit(float(d))
        )
        for d in set(distances)
    )
    per_setting = reduce(DataFrame.unionByName, neighbor_counts).withColumn(
        "m", F.explode(F.lit(sorted(set(neighbor_limits))))
    )
    prediction = (F.col("neighbors") + 1 <= F.col("m")).cast("int")

    def f1_score(split: str) -> Column:
        num_anomalies = F.col(f"{split}_anomalies")
        num_probes = F.col(f"{split}_probes")
        return F.try_divide(
            2 * F.sum(prediction * num_anomalies),
            F.sum(prediction * num_probes + num_anomalies),
        ).alias(f"{split}_f1")

    scores = settings.join(
        per_setting.groupBy("d", "m").agg(*map(f1_score, splits)), ["d", "m"], "left"
    ).fillna(0.0)
    return scores.withColumn(
        "chosen", F.row_number().over(Window.orderBy(F.desc("train_f1"), "d", "m")) == 1
    )
