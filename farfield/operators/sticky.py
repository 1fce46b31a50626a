"""Sticky sampling for a known number of elements (Manku and Motwani 2002).

Each occurrence of an untracked item admits it with a fixed probability, after which it is counted
exactly. Using one random draw per element avoids a sequential pass: an item is admitted at its first
sampled occurrence, and its estimated frequency is the number of occurrences from that point on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.functions.draws import uniform
from farfield.operators.frequency import CountedElements
from farfield.parameters import DEFAULT_SEED, Support, check_share
from farfield.plans.aggregates import aggregate_to_rows
from farfield.plans.staging import (
    broadcast_if_small,
    repartition_by_row_count,
    materialize_and_count,
    hint_join_strategy,
)


def sticky_draw(seed: int) -> Column:
    return uniform(seed, "sticky", "seq")


def _find_first_admissions(
    elements: DataFrame, rate: float | Column, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``item, admitted_seq`` for each item's first sampled occurrence."""
    return (
        elements.filter(sticky_draw(seed) < rate)
        .groupBy(*by, "item")
        .agg(F.min("seq").alias("admitted_seq"))
    )


def count_since_admission(admissions: DataFrame, counted: CountedElements) -> DataFrame:
    """Add ``est_freq`` and ``true_freq`` to each admission.

    The estimate is the true count minus the occurrences before admission. Only occurrences before an
    item's latest admission are shuffled, and only once, regardless of how many admissions it has.
    """
    keys = admissions.columns
    admissions, num_admissions = materialize_and_count(admissions)
    latest = hint_join_strategy(
        admissions.groupBy("item").agg(F.max("admitted_seq").alias("latest")),
        num_admissions,
    )
    admissions = hint_join_strategy(admissions, num_admissions)
    pre_admission = (
        counted.rows.select("seq", "item")
        .join(latest, "item")
        .filter(F.col("seq") < F.col("latest"))
    )
    pre_admission = repartition_by_row_count(
        pre_admission.drop("latest"), counted.n, "seq"
    ).distinct()
    missed = pre_admission.join(admissions, "item").filter(
        F.col("seq") < F.col("admitted_seq")
    )
    missed = missed.select(*keys, F.lit(0).alias("freq"), F.lit(1).alias("missed"))
    true_counts = counted.counts.join(admissions, "item").select(
        *keys, "freq", F.lit(0).alias("missed")
    )
    estimate = F.sum(F.col("freq") - F.col("missed"))
    return (
        true_counts.union(missed)
        .groupBy(*keys)
        .agg(estimate.alias("est_freq"), F.sum("freq").alias("true_freq"))
    )


def sticky_counts(
    counted: CountedElements, rate: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the sticky table ``item, admitted_seq, est_freq``, along with each item's ``true_freq``."""
    check_share("rate", rate)
    return count_since_admission(
        _find_first_admissions(counted.rows, rate, seed), counted
    )


def sticky_frequent_items(
    counted: CountedElements, support: Support, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``item, est_freq, true_freq, is_frequent`` for the items reported by sticky sampling."""
    table = sticky_counts(counted, support.sticky_rate(counted.n), seed)
    is_frequent = F.col("true_freq") >= support.frequent_from(counted.n)
    reported = table.filter(F.col("est_freq") >= support.reported_from(counted.n))
    return reported.select(
        "item", "est_freq", "true_freq", is_frequent.alias("is_frequent")
    )


def extend_sticky_table(
    table: DataFrame, elements: DataFrame, rate: float, seed: int
) -> DataFrame:
    """Update the sticky table with new ``elements``, which must all come after those already processed."""
    admissions = table.select("item", "admitted_seq").union(
        _find_first_admissions(elements, rate, seed)
    )
    tracked = broadcast_if_small(
        admissions.groupBy("item").agg(F.min("admitted_seq").alias("admitted_seq"))
    )
    since_admission = elements.join(tracked, "item").filter(
        F.col("seq") >= F.col("admitted_seq")
    )
    combined = table.unionByName(
        since_admission.select("item", "admitted_seq", F.lit(1).alias("est_freq"))
    )
    return combined.groupBy("item", "admitted_seq").agg(
        F.sum("est_freq").alias("est_freq")
    )


def sticky_epsilon_sweep(
    counted: CountedElements,
    phi: float,
    epsilons: Sequence[float],
    delta: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compare memory use and accuracy, one row per ``epsilon``, sharing the passes over the elements.

    Columns: ``rate, expected_size, table_size, reported, false_positives, missed``.
    """
    n = counted.n
    rates = {
        float(epsilon): Support(phi, epsilon, delta).sticky_rate(n)
        for epsilon in epsilons
    }
    settings = [
        (F.lit(epsilon).alias("epsilon"), F.lit(rate).alias("rate"))
        for epsilon, rate in rates.items()
    ]

    def build_expected_stats(epsilon: Column, rate: Column) -> Column:
        size = F.coalesce(F.sum(1 - F.pow(1 - rate, F.col("freq"))), F.lit(0.0))
        return F.struct(
            epsilon,
            rate,
            size.alias("expected_size"),
            F.count_if(F.col("freq") >= n * phi).alias("truth"),
        )

    expected = aggregate_to_rows(
        counted.counts, (build_expected_stats(*setting) for setting in settings)
    )
    sampled = counted.rows.filter(sticky_draw(seed) < max(rates.values()))
    sampled = sampled.select(
        "seq", "item", F.inline(F.array(*(F.struct(*setting) for setting in settings)))
    )
    tables = count_since_admission(
        _find_first_admissions(sampled, F.col("rate"), seed, ["epsilon"]), counted
    )
    is_reported = F.col("est_freq") >= (phi - F.col("epsilon")) * n
    observed = tables.groupBy("epsilon").agg(
        F.count("*").alias("table_size"),
        F.count_if(is_reported).alias("reported"),
        F.count_if(is_reported & (F.col("true_freq") < n * phi)).alias(
            "false_positives"
        ),
    )
    joined = expected.join(observed, "epsilon", "left").fillna(0)
    return joined.withColumn(
        "missed", F.col("truth") - F.col("reported") + F.col("false_positives")
    ).drop("truth")
