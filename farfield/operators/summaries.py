"""Compact summaries of item streams that can be stored and merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.operators.frequency import item_counts, total_count
from farfield.parameters import check_count, check_tolerance
from farfield.plans.joins import null_safe_join
from farfield.plans.ordering import top_rows
from farfield.plans.staging import broadcast_if_small, materialize

SKETCH_BITS = 15


def summarize_periods(
    elements: DataFrame, capacity: int, by: Sequence[str]
) -> DataFrame:
    """Return one row per period: its ``elements`` count, the ``capacity``, and up to that many ``items`` with counts.

    An item is dropped only if it accounts for at most ``1 / (capacity + 1)`` of the period's elements,
    so merged summaries undercount by at most that fraction of the total.
    """
    check_count("capacity", capacity, 1)
    counts = materialize(item_counts(elements, by))
    with_totals = null_safe_join(
        counts,
        broadcast_if_small(counts.groupBy(*by).agg(total_count().alias("elements"))),
        by,
    )
    heavy_hitter = F.when(
        F.col("freq") * (capacity + 1) > F.col("elements"), F.struct("item", "freq")
    )
    return with_totals.groupBy(*by, "elements").agg(
        F.lit(capacity).alias("capacity"), F.collect_list(heavy_hitter).alias("items")
    )


def frequent_from_summaries(
    summaries: DataFrame, phi: float, epsilon: float
) -> DataFrame:
    """Merge all periods from :func:`summarize_periods` and return ``item, est_freq, n``.

    The result includes every frequent item and none below ``phi - epsilon``. Counts are never overestimated.
    """
    check_tolerance(phi, epsilon)
    n, capacity = summaries.agg(
        F.coalesce(F.sum("elements"), F.lit(0)), F.min("capacity")
    ).first()
    if n and (capacity + 1) * epsilon < 1:
        raise ValueError(
            f"summaries of {capacity} items are too coarse for epsilon = {epsilon}"
        )
    merged = (
        summaries.select(F.inline("items"))
        .groupBy("item")
        .agg(F.sum("freq").alias("freq"))
    )
    return frequent_from_undercounts(merged, n, phi, epsilon)


def frequent_from_undercounts(
    counts: DataFrame, n: int, phi: float, epsilon: float
) -> DataFrame:
    """Return ``item, est_freq, n`` for candidate frequent items, given an undercount of at most ``epsilon * n``."""
    reported = counts.filter(F.col("freq") >= (phi - epsilon) * n)
    return reported.select(
        "item", F.col("freq").alias("est_freq"), F.lit(n).cast("bigint").alias("n")
    )


def prune_misra_gries_counts(counts: DataFrame, capacity: int) -> DataFrame:
    """Prune ``item, freq`` to at most ``capacity`` rows by subtracting the next largest count from each.

    This is the merge step of Misra-Gries summaries (Agarwal et al. 2012). Even after repeated
    merges, the undercount is at most ``1 / (capacity + 1)`` of all elements.
    """
    check_count("capacity", capacity, 1)
    top_items = materialize(top_rows(counts, [F.desc("freq"), "item"], capacity + 1))
    decrement = top_items.filter(F.col("rank") > capacity).agg(total_count()).scalar()
    return top_items.select("item", (F.col("freq") - decrement).alias("freq")).filter(
        F.col("freq") > 0
    )


def approx_distinct_items(df: DataFrame, group_col: str) -> DataFrame:
    """Return ``is_total``, the group column and ``est_distinct`` per group, always including a total row.

    Tolerates duplicate rows. The HyperLogLog sketches have a standard error of about 0.6%.
    """
    sketches = df.groupBy(group_col).agg(
        F.hll_sketch_agg("item", SKETCH_BITS).alias("sketch")
    )
    overall = sketches.agg(F.hll_union_agg("sketch", True).alias("sketch")).withColumn(
        "is_total", F.lit(True)
    )
    combined = sketches.withColumn("is_total", F.lit(False)).unionByName(
        overall, allowMissingColumns=True
    )
    return combined.select(
        "is_total",
        group_col,
        F.zeroifnull(F.hll_sketch_estimate("sketch")).alias("est_distinct"),
    )
