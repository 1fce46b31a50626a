"""Evaluate reservoir sampling and sticky sampling against exact counts."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.draws import uniform
from farfield.operators.frequency import CountedElements, item_counts, label_estimates
from farfield.operators.reservoir import (
    WIDENING_FACTOR,
    oversample_size,
    reservoir_sample,
)
from farfield.operators.sticky import count_since_admission, sticky_counts
from farfield.parameters import (
    DEFAULT_SEED,
    Support,
    check_count,
    check_share,
    reservoir_size,
)
from farfield.plans.aggregates import aggregate_to_rows
from farfield.plans.ordering import top_rows
from farfield.plans.staging import broadcast_if_small, materialize

EXACT = "exact"
RESERVOIR = "reservoir"
STICKY = "sticky"


class MethodReport(NamedTuple):
    """Reported items and summary metrics for each method.

    ``items``: ``method, item, true_freq, is_frequent`` for every item that a method reports.
    ``methods``: ``method, n, true_frequent, structure_size, reported, false_positives, missed``.
    """

    items: DataFrame
    methods: DataFrame


def reservoir_frequent_items(
    elements: CountedElements, phi: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``item, sample_count, true_freq, is_frequent`` for each item in a sample of ``1 / phi`` elements."""
    sample = reservoir_sample(
        elements.rows, reservoir_size(phi), seed, population=elements.n
    )
    estimates = item_counts(sample).withColumnRenamed("freq", "sample_count")
    return label_estimates(estimates, elements.counts, elements.n * phi)


def report_methods(
    counts: DataFrame, sample: DataFrame, sticky: DataFrame, support: Support, n: int
) -> MethodReport:
    """Compare the exact, reservoir and sticky sampling results, using thresholds for ``n`` elements.

    ``counts`` may contain multiple partial counts per item.
    """
    entries = (
        counts.select("item", "freq")
        .unionByName(
            sample.select("item", F.lit(1).alias("drawn")), allowMissingColumns=True
        )
        .unionByName(sticky.select("item", "est_freq"), allowMissingColumns=True)
    )
    item_stats = entries.groupBy("item").agg(
        F.sum("freq").alias("true_freq"),
        F.count("drawn").alias("drawn"),
        F.max("est_freq").alias("est_freq"),
    )
    is_frequent = F.col("true_freq") >= support.frequent_from(n)
    sizes = {
        EXACT: F.count("*"),
        RESERVOIR: F.zeroifnull(F.sum("drawn")),
        STICKY: F.count("est_freq"),
    }
    reported_by = {
        EXACT: is_frequent,
        RESERVOIR: F.col("drawn") > 0,
        STICKY: F.zeroifnull("est_freq") >= support.reported_from(n),
    }

    def summarize(method: str) -> Column:
        return F.struct(
            F.lit(method).alias("method"),
            F.lit(n).cast("bigint").alias("n"),
            F.count_if(is_frequent).alias("true_frequent"),
            sizes[method].alias("structure_size"),
            F.count_if(reported_by[method]).alias("reported"),
            F.count_if(reported_by[method] & ~is_frequent).alias("false_positives"),
            F.count_if(~reported_by[method] & is_frequent).alias("missed"),
        )

    method_col = F.explode(
        F.array(
            *(
                F.when(is_reported, method)
                for method, is_reported in reported_by.items()
            )
        )
    )
    items = item_stats.select(
        method_col.alias("method"),
        "item",
        "true_freq",
        is_frequent.alias("is_frequent"),
    )
    return MethodReport(
        items.filter(F.col("method").isNotNull()),
        aggregate_to_rows(item_stats, map(summarize, reported_by)),
    )


def frequent_items_summary(
    elements: CountedElements, support: Support, seed: int = DEFAULT_SEED
) -> MethodReport:
    """Run all three methods on the same elements and compare them."""
    sample = reservoir_sample(
        elements.rows, reservoir_size(support.phi), seed, population=elements.n
    )
    sticky = sticky_counts(elements, support.sticky_rate(elements.n), seed)
    return report_methods(elements.counts, sample, sticky, support, elements.n)


def sampler_detection_rates(
    elements: CountedElements,
    support: Support,
    trials: int,
    least_share: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Count the independent ``trials`` in which each sampler reports each item.

    Returns ``item, true_freq, is_frequent, reservoir_hits, sticky_hits`` for items with a relative
    frequency of at least ``least_share``. All trials share the same scans of the input.
    """
    check_count("trials", trials, 1)
    check_share("least_share", least_share)
    common_items = elements.counts.filter(F.col("freq") >= elements.n * least_share)
    is_frequent = F.col("freq") >= support.frequent_from(elements.n)
    rates = common_items.select(
        "item", F.col("freq").alias("true_freq"), is_frequent.alias("is_frequent")
    )
    detections = {
        "reservoir_hits": _reservoir_trials(
            elements, reservoir_size(support.phi), trials, seed
        ),
        "sticky_hits": _sticky_trials(elements, common_items, support, trials, seed),
    }
    for name, detected in detections.items():
        hits = detected.groupBy("item").agg(
            F.count_distinct("trial").cast("int").alias(name)
        )
        rates = rates.join(hits, "item", "left")
    return rates.fillna(0, list(detections))


def _sample_bernoulli_trials(
    df: DataFrame, rate: float, trials: int, seed: int, salt: str
) -> DataFrame:
    """Return ``seq, item, trial`` for each trial in which an element is sampled.

    A single geometric draw gives an element's first successful trial. Most elements are never sampled,
    so this costs about one draw per element instead of one per element per trial.
    """
    first_success = (
        F.lit(0)
        if rate >= 1
        else F.floor(F.log1p(-uniform(seed, salt, "seq")) / math.log1p(-rate))
    )
    sampled = df.withColumn("first", first_success).filter(F.col("first") < trials)
    candidates = sampled.withColumn(
        "trial", F.explode(F.sequence("first", F.lit(trials - 1)))
    )
    is_success = (F.col("trial") == F.col("first")) | (
        uniform(seed, f"{salt} again", "seq", "trial") < rate
    )
    return candidates.filter(is_success).select("seq", "item", "trial")


def _reservoir_trials(
    elements: CountedElements, size: int, trials: int, seed: int
) -> DataFrame:
    """Draw a uniform sample per trial, raising the Bernoulli rate until every trial has enough candidates."""
    rate = oversample_size(size) / max(elements.n, 1)
    while True:
        candidates = _sample_bernoulli_trials(
            elements.rows, rate, trials, seed, f"reservoir trials {rate}"
        ).distinct()
        samples = materialize(
            top_rows(
                candidates, [uniform(seed, "choice", "seq", "trial")], size, ["trial"]
            )
        )
        if rate >= 1 or samples.count() == size * trials:
            return samples
        rate *= WIDENING_FACTOR


def _sticky_trials(
    elements: CountedElements,
    common_items: DataFrame,
    support: Support,
    trials: int,
    seed: int,
) -> DataFrame:
    """Return the items in each trial that are admitted early enough to reach the reporting threshold."""
    occurrences = elements.rows.select("seq", "item").join(
        broadcast_if_small(common_items.select("item")), "item"
    )
    successes = _sample_bernoulli_trials(
        occurrences, support.sticky_rate(elements.n), trials, seed, "sticky trials"
    )
    admitted = successes.groupBy("trial", "item").agg(
        F.min("seq").alias("admitted_seq")
    )
    return count_since_admission(admitted, elements).filter(
        F.col("est_freq") >= support.reported_from(elements.n)
    )
