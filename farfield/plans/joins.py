"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from farfield.functions.draws import salt_bucket
from farfield.plans import staging
from farfield.plans.staging import (
    broadcast_if_small,
    materialize,
    materialize_and_count,
)

LANE_ROWS = 20_000
MAX_SALT_BUCKETS = 10_000
MAX_HOT_KEYS = 10_000


def join_results_by_key(
    rows: DataFrame,
    results: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join precomputed per-key results onto ``rows``, salting hot keys.

    ``key_counts`` and ``results`` have one row per key, with the key's row count in the column named
    by ``size``. Rows of the largest keys are salted by ``id``. At most ``MAX_HOT_KEYS`` keys are
    broadcast; any other key accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    num_salts = F.least(F.ceil(F.col(size) / LANE_ROWS), F.lit(MAX_SALT_BUCKETS))
    hot_keys = (
        key_counts.filter(F.col(size) > LANE_ROWS)
        .orderBy(F.desc(size), *keys)
        .limit(MAX_HOT_KEYS)
    )
    salted = rows.join(
        F.broadcast(hot_keys.select(*keys, num_salts.alias("_lanes"))),
        list(keys),
        "left",
    )
    salted = salted.withColumn(
        "_lane", salt_bucket(F.coalesce("_lanes", F.lit(1)), "id")
    )
    replicated = results.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane", "_lanes")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows with no match in ``keys`` before an inner join, unless ``keys`` is too large to broadcast."""
    keys_df, count = materialize_and_count(keys)
    return (
        rows.join(F.broadcast(keys_df), keys.columns, "left_semi")
        if count <= staging.BROADCAST_ROWS
        else rows
    )


def null_safe_join(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Inner join on the ``by`` columns, treating nulls as equal."""
    aliases = {name: f"_right_{name}" for name in by}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions).drop(
        *aliases.values()
    )


def visit_groups(
    visitors: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    visit: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    load: Column | None = None,
) -> DataFrame:
    """Cogroup by ``keys`` and call ``visit(visitors, members)`` for every key present on both sides.

    ``members`` must have few rows per key. Hot keys in ``visitors`` are salted to bound the input of
    each call. If rows differ in size, ``load`` is the fraction of a salt bucket that each ``visitors``
    row fills. Unmatched ``members`` rows are dropped before the cogroup shuffle.
    """
    visitors = materialize(visitors)
    total_load = F.count("*") / LANE_ROWS if load is None else F.sum(load)
    salt_counts = broadcast_if_small(
        visitors.groupBy(*keys).agg(F.ceil(total_load).alias("_lanes"))
    )

    def group_by_salted_key(rows: DataFrame, salt: Column) -> GroupedData:
        # Alias the columns to avoid ambiguous references in cogroup when both sides share a source table.
        columns = (F.col(name).alias(name) for name in rows.columns)
        return (
            rows.join(salt_counts, list(keys))
            .select(*columns, salt.alias("_lane"))
            .groupBy(*keys, "_lane")
        )

    def apply_if_matched(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return (
            visit(left_table, right_table)
            if left_table.num_rows and right_table.num_rows
            else pa.table({})
        )

    left = group_by_salted_key(
        visitors, salt_bucket(F.col("_lanes"), *visitors.columns)
    )
    right = group_by_salted_key(
        members, F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    )
    return left.cogroup(right).applyInArrow(apply_if_matched, schema)
