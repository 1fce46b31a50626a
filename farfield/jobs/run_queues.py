"""Batch processing of queued requests, each with its own parameters, in a single pass over the data.

Invalid requests have ``accepted`` set to false and do not block other requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.geometry import COORDINATE_LIMIT
from farfield.operators.frequency import item_counts
from farfield.operators.grid import smallest_cells
from farfield.operators.tuning import Trials, summarize_trials, run_trials
from farfield.plans.ordering import number_rows_per_group, top_rows
from farfield.plans.staging import broadcast_if_small, materialize
from farfield.sources.sinks import write_result

MIN_DISTANCE = 1e-6


def _validate_requests(
    runs: DataFrame, is_valid: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the ``run_id, accepted`` status of every request, and the accepted requests."""
    return runs.select(
        "run_id", F.coalesce(is_valid, F.lit(False)).alias("accepted")
    ), runs.filter(is_valid)


def run_outlier_requests(runs: DataFrame, points: DataFrame, output: str) -> DataFrame:
    """Run each ``run_id, set_id, d, m, k, l`` request on the ``points`` with the same ``set_id``.

    Writes each run's top ``k`` ``outliers`` (fewest neighbors) and ``k`` smallest ``cells`` to ``output``.
    Returns ``run_id, accepted, points, exact_outliers, sure_outliers, uncertain_points``.
    Requests with the same set and distance share one computation; other requests do not add to its cost.
    """
    is_valid = F.col("set_id").isNotNull() & F.col("d").between(
        MIN_DISTANCE, COORDINATE_LIMIT
    )
    statuses, accepted = _validate_requests(
        runs, is_valid & F.expr("m >= 0 AND k >= 0 AND l >= 1")
    )
    max_k = accepted.agg(F.zeroifnull(F.max("k"))).first()[0]
    trial_keys = ["set_id", "d"]
    settings = broadcast_if_small(
        accepted.groupBy(*trial_keys).agg(F.max("m").alias("m"))
    )
    trials = Trials(
        *map(
            materialize,
            run_trials(
                materialize(points.join(settings, "set_id")), settings, ["set_id"]
            ),
        )
    )

    requests = broadcast_if_small(accepted)
    is_top_k = F.col("rank") <= F.col("k")
    top_outliers = top_rows(
        trials.outliers, ["neighbors", "id"], max_k, trial_keys
    ).join(requests, trial_keys)
    top_outliers = top_outliers.filter(is_top_k & (F.col("neighbors") <= F.col("m")))
    write_result(
        top_outliers.select("run_id", "rank", "id", "x", "y", "neighbors"),
        output,
        "outliers",
    )
    sparsest_cells = (
        smallest_cells(trials.cells, max_k, trial_keys)
        .join(requests, trial_keys)
        .filter(is_top_k)
    )
    write_result(
        sparsest_cells.select("run_id", "rank", "i", "j", "size"), output, "cells"
    )

    counts = summarize_trials(
        trials, accepted.select("run_id", *trial_keys, "m"), ["set_id"]
    ).drop(*trial_keys, "m")
    return statuses.join(counts, "run_id", "left")


def run_frequent_requests(
    runs: DataFrame, elements: DataFrame, output: str
) -> DataFrame:
    """Run each ``run_id, stream_id, n, phi, epsilon, delta`` request on the first ``n`` elements of its stream.

    Writes each run's ``frequent_items`` to ``output``. Returns ``run_id, accepted, n_seen,
    distinct_items, frequent_items``, and the ``reservoir_size`` and ``sticky_rate`` that samplers would use.
    """
    is_valid_sql = "stream_id IS NOT NULL AND n >= 1 AND 0 < epsilon AND epsilon < phi AND phi <= 1 AND 0 < delta AND delta < 1"
    statuses, accepted = _validate_requests(runs, F.expr(is_valid_sql))
    requested_elements = elements.join(
        broadcast_if_small(accepted.select("stream_id")), "stream_id", "left_semi"
    )
    numbered = number_rows_per_group(requested_elements, ["seq"], ["stream_id"])

    # Requests whose n exceeds the stream length all read the same prefix and share its item counts.
    stream_lengths = numbered.groupBy("stream_id").agg(F.max("ordinal").alias("length"))
    requests = accepted.join(stream_lengths, "stream_id", "left").withColumn(
        "n_seen", F.least("n", F.zeroifnull("length"))
    )
    requests = materialize(requests)
    prefix_keys = ["stream_id", "n_seen"]
    joined = numbered.join(
        broadcast_if_small(requests.select(*prefix_keys).distinct()), "stream_id"
    )
    counts = materialize(
        item_counts(joined.filter(F.col("ordinal") <= F.col("n_seen")), prefix_keys)
    )

    frequent = counts.join(broadcast_if_small(requests), prefix_keys).filter(
        F.col("freq") >= F.col("n") * F.col("phi")
    )
    frequent = write_result(
        frequent.select("run_id", "item", "freq"), output, "frequent_items"
    )
    run_metrics = (
        requests.join(
            counts.groupBy(*prefix_keys).agg(F.count("*").alias("distinct_items")),
            prefix_keys,
            "left",
        )
        .join(
            frequent.groupBy("run_id").agg(F.count("*").alias("frequent_items")),
            "run_id",
            "left",
        )
        .fillna(0, ["distinct_items", "frequent_items"])
        .select(
            "run_id",
            "n_seen",
            "distinct_items",
            "frequent_items",
            F.least(F.ceil(1 / F.col("phi")), F.col("n_seen")).alias("reservoir_size"),
            F.expr(
                "coalesce(ln(try_divide(1, delta * phi)), -ln(delta) - ln(phi)) / epsilon / n"
            ).alias("sticky_rate"),
        )
    )
    return statuses.join(run_metrics, "run_id", "left")
