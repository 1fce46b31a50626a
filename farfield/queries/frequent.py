"""Frequent-item and sampling queries over recorded item arrivals."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.jobs.run_queues import run_frequent_requests
from farfield.operators import (
    comparison,
    frequency,
    reservoir,
    sequences,
    sticky,
    summaries,
)
from farfield.parameters import DEFAULT_SEED, Support, check_tolerance
from farfield.plans.staging import scratch_folder
from farfield.queries.standard import (
    LOW_EPSILON,
    LOW_PHI,
    PREFIX_SHARE,
    SAMPLE_SIZE,
    SUPPORT,
)
from farfield.sources import tables
from farfield.sources.sinks import overwrite_partitions, write_result
from farfield.sources.tables import Folder


def _load_item_counts(spark: SparkSession, folder: Folder) -> frequency.CountedElements:
    return frequency.count_elements(tables.read_delivered_elements(spark, folder))


def first_n_elements(
    spark: SparkSession, folder: Folder, n: int | Fraction = PREFIX_SHARE
) -> DataFrame:
    """Return the first ``n`` elements (80% by default), numbered in arrival order."""
    return frequency.first_n(tables.elements(spark, folder), n).select(
        "seq", "ordinal", "item"
    )


def item_counts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return the exact frequency of each item."""
    return frequency.item_counts(tables.elements(spark, folder))


def frequent_items(
    spark: SparkSession, folder: Folder, phi: float = LOW_PHI
) -> DataFrame:
    """Return items whose relative frequency is at least ``phi``."""
    return frequency.frequent_items(tables.elements(spark, folder), phi)


def frequent_items_per_stream(
    spark: SparkSession, folder: Folder, phi: float = SUPPORT.phi
) -> DataFrame:
    """Return each stream's frequent items, flagging those that are also frequent overall."""
    elements = tables.elements(spark, folder, "stream_id")
    frequent_df = frequency.local_and_overall_frequent(elements, phi, ["stream_id"])
    return frequent_df.withColumnRenamed("elements", "stream_elements")


def support_threshold_sweep(
    spark: SparkSession,
    folder: Folder,
    phis: Sequence[float] = (0.2, 0.07, 0.02, 0.005, 0.001, 0.0001),
) -> DataFrame:
    """Count frequent items and the elements they cover at each support threshold."""
    return frequency.support_sweep(tables.elements(spark, folder), phis)


def frequent_item_churn(
    spark: SparkSession, folder: Folder, phi: float = 0.01
) -> DataFrame:
    """Return items that enter or leave the frequent set between consecutive send dates."""
    dated_df = tables.elements(spark, folder, "sent_at").withColumn(
        "sent_day", F.col("sent_at").cast("date")
    )
    return frequency.frequent_item_churn(
        dated_df.filter(F.col("sent_day").isNotNull()), phi, day="sent_day"
    )


def frequent_item_sequences(
    spark: SparkSession, folder: Folder, phi: float = 0.0005
) -> DataFrame:
    """Find frequent contiguous sequences within streams, with the confidence of the last item given its prefix."""
    sequences_df = sequences.frequent_sequences(
        tables.elements(spark, folder, "stream_id"), phi, ["stream_id"]
    )
    items_csv = F.array_join(F.col("items").cast("array<string>"), ",")
    return sequences_df.select(
        items_csv.alias("items"),
        F.size("items").alias("item_count"),
        "freq",
        "confidence",
    )


def frequent_run_batch(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Validate and run the queue of frequent-item requests."""
    runs = tables.read_table(spark, folder, "frequent_runs")
    elements = tables.elements(spark, folder, "stream_id")
    return run_frequent_requests(
        runs, elements, output or scratch_folder(spark, "frequent-runs")
    )


def reservoir_sample(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Sample elements uniformly without replacement."""
    return reservoir.reservoir_sample(
        tables.read_delivered_elements(spark, folder, "stream_id"), sample_size, seed
    )


def reservoir_per_stream(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    sample_size: int = 200,
) -> DataFrame:
    """Return a uniform sample of each stream, along with the stream's length."""
    lengths = (
        tables.elements(spark, folder, "stream_id")
        .groupBy("stream_id")
        .agg(F.count("*").alias("population"))
    )
    elements = tables.read_delivered_elements(spark, folder, "stream_id")
    samples = reservoir.reservoir_samples(
        elements, sample_size, ["stream_id"], seed, lengths
    )
    return samples.withColumnRenamed("population", "stream_elements")


def reservoir_merge(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Write a sample of each stream, then merge the stored samples into one global uniform sample."""
    elements = tables.read_delivered_elements(spark, folder, "stream_id")
    samples = reservoir.reservoir_samples(
        elements, sample_size, ["stream_id"], seed
    ).drop("population")
    stored_df = write_result(
        samples, output or scratch_folder(spark, "samples"), "stream_samples"
    )
    return reservoir.sample_bottom_k(stored_df, sample_size, seed)


def reservoir_frequent_items(
    spark: SparkSession, folder: Folder, seed: int = DEFAULT_SEED, phi: float = 0.002
) -> DataFrame:
    """Return the items in a small uniform sample, labelled as true or false positives."""
    return comparison.reservoir_frequent_items(
        _load_item_counts(spark, folder), phi, seed
    )


def sticky_counts(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    phi: float = SUPPORT.phi,
    epsilon: float = SUPPORT.epsilon,
    delta: float = SUPPORT.delta,
) -> DataFrame:
    """Return the items tracked by sticky sampling, with their counts since they were first sampled."""
    counts = _load_item_counts(spark, folder)
    return sticky.sticky_counts(
        counts, Support(phi, epsilon, delta).sticky_rate(counts.n), seed
    ).drop("true_freq")


def sticky_frequent_items(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    phi: float = SUPPORT.phi,
    epsilon: float = SUPPORT.epsilon,
    delta: float = SUPPORT.delta,
) -> DataFrame:
    """Return the items reported by sticky sampling, labelled as true or false positives."""
    return sticky.sticky_frequent_items(
        _load_item_counts(spark, folder), Support(phi, epsilon, delta), seed
    )


def sticky_epsilon_sweep(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    phi: float = SUPPORT.phi,
    epsilons: Sequence[float] = (0.001, 0.002, 0.005, 0.01, 0.015),
    delta: float = SUPPORT.delta,
) -> DataFrame:
    """Measure sticky sampling's memory usage and false positives for each epsilon."""
    return sticky.sticky_epsilon_sweep(
        _load_item_counts(spark, folder), phi, epsilons, delta, seed
    )


def label_estimates(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    phi: float = SUPPORT.phi,
    epsilon: float = SUPPORT.epsilon,
    delta: float = SUPPORT.delta,
) -> DataFrame:
    """Return each item reported by any of the three methods, with its true count and whether it is frequent."""
    return comparison.frequent_items_summary(
        _load_item_counts(spark, folder), Support(phi, epsilon, delta), seed
    ).items


def frequent_methods_summary(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    phi: float = SUPPORT.phi,
    epsilon: float = SUPPORT.epsilon,
    delta: float = SUPPORT.delta,
) -> DataFrame:
    """Compare exact counting, reservoir sampling and sticky sampling by memory usage and accuracy."""
    return comparison.frequent_items_summary(
        _load_item_counts(spark, folder), Support(phi, epsilon, delta), seed
    ).methods


def sampler_detection_rates(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    phi: float = SUPPORT.phi,
    epsilon: float = SUPPORT.epsilon,
    delta: float = 0.1,
) -> DataFrame:
    """Measure each sampler's detection rate for each common item over 100 independent trials."""
    counts = _load_item_counts(spark, folder)
    support = Support(phi, epsilon, delta)
    return comparison.sampler_detection_rates(
        counts, support, trials=100, least_share=LOW_PHI, seed=seed
    )


def daily_frequency_summary_merge(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    phi: float = LOW_PHI,
    epsilon: float = LOW_EPSILON,
) -> DataFrame:
    """Write a compact frequency summary per arrival date, then find frequent items across all stored dates.

    Reprocessing a date overwrites only that date's partition.
    """
    check_tolerance(phi, epsilon)
    dated_df = tables.elements(spark, folder, "received_at").withColumn(
        "day", F.col("received_at").cast("date")
    )
    daily_df = summaries.summarize_periods(
        dated_df, capacity=math.ceil(2 / epsilon), by=["day"]
    )
    stored_df = overwrite_partitions(
        daily_df,
        output or scratch_folder(spark, "summaries"),
        "daily_summaries",
        ["day"],
    )
    return summaries.frequent_from_summaries(stored_df, phi, epsilon)


def approx_distinct_items(spark: SparkSession, folder: Folder) -> DataFrame:
    """Estimate the distinct item count (the size of an exact frequency table) per stream and overall."""
    estimates = summaries.approx_distinct_items(
        tables.read_delivered_elements(spark, folder, "stream_id"), "stream_id"
    )
    scope = F.when(F.col("is_total"), "all").otherwise("stream")
    return estimates.select(scope.alias("scope"), "stream_id", "est_distinct")
