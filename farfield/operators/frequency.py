"""Exact item counts and frequent items.

Thresholds are inclusive but computed in floating point, so a count of 7 out of 100 does not meet
``phi = 0.07``. Counts use map-side aggregation, so a hot key shuffles only one row per task.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.parameters import check_count, check_share
from farfield.plans.aggregates import aggregate_to_rows
from farfield.plans.joins import null_safe_join
from farfield.plans.ordering import number_rows, top_rows
from farfield.plans.staging import broadcast_if_small, materialize


class CountedElements(NamedTuple):
    """Input ``rows``, their materialized exact item ``counts``, and the total element count ``n``."""

    rows: DataFrame
    counts: DataFrame
    n: int


def item_counts(elements: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``item, freq`` for each item in each group."""
    return elements.groupBy(*by, "item").agg(F.count("*").alias("freq"))


def total_count() -> Column:
    """Return an aggregate expression that sums ``freq``, or gives 0 for empty input."""
    return F.coalesce(F.sum("freq"), F.lit(0))


def count_elements(df: DataFrame) -> CountedElements:
    """Materialize item counts, deduplicated by ``seq``, for operators that need both counts and rows."""
    counts = materialize(item_counts(df.dropDuplicates(["seq"])))
    return CountedElements(df, counts, counts.agg(total_count()).first()[0])


def first_n(elements: DataFrame, n: int | Fraction) -> DataFrame:
    """Return the first ``n`` elements by ``seq``, with their ``ordinal``.

    If ``n`` is a ``Fraction``, return that share of the elements, rounded down.
    """
    if isinstance(n, Fraction):
        check_share("n", n)
    else:
        check_count("n", n)
    numbered, total = number_rows(elements, ["seq"])
    return numbered.filter(
        F.col("ordinal") <= (math.floor(n * total) if isinstance(n, Fraction) else n)
    )


def frequent_items(elements: DataFrame, phi: float, n: int | None = None) -> DataFrame:
    """Return ``item, freq, share`` for items that occur at least ``n * phi`` times.

    ``n`` defaults to the total element count.
    """
    check_share("phi", phi)
    if n is not None:
        check_count("n", n, 1)
    counts = item_counts(elements)
    with_total = counts.withColumn(
        "n", counts.agg(total_count()).scalar() if n is None else F.lit(n)
    )
    frequent = with_total.filter(F.col("freq") >= F.col("n") * phi)
    return frequent.select("item", "freq", (F.col("freq") / F.col("n")).alias("share"))


def frequent_in_groups(counts: DataFrame, phi: float, by: Sequence[str]) -> DataFrame:
    """Filter grouped :func:`item_counts` to each group's frequent items, adding the group total as ``elements``.

    At most ``1 / phi`` items can be frequent, so only that many per group are joined to the totals.
    This avoids shuffling all the rows of a skewed group.
    """
    check_share("phi", phi)
    top_items = top_rows(counts, [F.desc("freq"), "item"], math.ceil(1 / phi), by).drop(
        "rank"
    )
    totals = counts.groupBy(*by).agg(total_count().alias("elements"))
    return null_safe_join(top_items, totals, by).filter(
        F.col("freq") >= F.col("elements") * phi
    )


def local_and_overall_frequent(
    elements: DataFrame, phi: float, by: Sequence[str]
) -> DataFrame:
    """Return each group's frequent items, with ``frequent_overall`` flagging those also frequent globally."""
    counts = materialize(item_counts(elements, by))
    overall = counts.groupBy("item").agg(F.sum("freq").alias("overall"))
    overall = overall.filter(
        F.col("overall") >= counts.agg(total_count()).scalar() * phi
    )
    flagged = frequent_in_groups(counts, phi, by).join(overall, "item", "left")
    return flagged.select(
        *by,
        "item",
        "freq",
        "elements",
        F.col("overall").isNotNull().alias("frequent_overall")
    )


def label_estimates(
    estimates: DataFrame, counts: DataFrame, min_freq: float
) -> DataFrame:
    """Add ``true_freq`` and ``is_frequent`` to estimated items, using the exact ``counts``."""
    matched_counts = counts.join(
        broadcast_if_small(estimates.select("item")), "item", "left_semi"
    )
    labelled = estimates.join(
        matched_counts.select("item", F.col("freq").alias("true_freq")), "item", "left"
    )
    labelled = labelled.select(
        *estimates.columns, F.zeroifnull("true_freq").alias("true_freq")
    )
    return labelled.withColumn("is_frequent", F.col("true_freq") >= min_freq)


def support_sweep(elements: DataFrame, phis: Sequence[float]) -> DataFrame:
    """Return ``phi, n, frequent_items, covered_elements`` for each support threshold."""
    for phi in phis:
        check_share("phi", phi)
    counts = item_counts(elements)
    with_total = counts.withColumn("n", counts.agg(total_count()).scalar())

    def summarize_threshold(phi: float) -> Column:
        frequent = F.when(F.col("freq") >= F.col("n") * phi, F.col("freq"))
        return F.struct(
            F.lit(float(phi)).alias("phi"),
            total_count().alias("n"),
            F.count(frequent).alias("frequent_items"),
            F.coalesce(F.sum(frequent), F.lit(0)).alias("covered_elements"),
        )

    return aggregate_to_rows(with_total, map(summarize_threshold, phis))


def frequent_item_churn(elements: DataFrame, phi: float, day: str) -> DataFrame:
    """Find items that ``entered`` or ``left`` the frequent set since the previous day, if both days have data.

    Returns the ``day`` column and ``item, movement, freq, previous_freq``.
    """
    counts = materialize(item_counts(elements, [day]))

    def shift_to_next_day(df: DataFrame) -> DataFrame:
        return df.withColumn(day, F.date_add(day, 1))

    days = counts.select(day).distinct()
    frequent = frequent_in_groups(counts, phi, [day]).select(day, "item")
    deltas = frequent.withColumn("sign", F.lit(1)).union(
        shift_to_next_day(frequent).withColumn("sign", F.lit(-1))
    )
    changes = (
        deltas.groupBy(day, "item")
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )
    changes = changes.join(days.intersect(shift_to_next_day(days)), day).withColumn(
        "days_back", F.explode(F.lit([0, 1]))
    )
    lookups = broadcast_if_small(
        changes.withColumn("counted_on", F.date_sub(day, "days_back"))
    )
    return (
        counts.withColumnRenamed(day, "counted_on")
        .join(lookups, ["counted_on", "item"])
        .groupBy(
            day,
            "item",
            F.when(F.col("sign") > 0, "entered").otherwise("left").alias("movement"),
        )
        .agg(
            F.sum(F.col("freq") * (1 - F.col("days_back"))).alias("freq"),
            F.sum(F.col("freq") * F.col("days_back")).alias("previous_freq"),
        )
    )
