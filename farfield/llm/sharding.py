"""Partition a corpus into shards, minimizing the largest shard while keeping identical texts together.

Groups of identical texts are sorted by hash, which also randomizes the corpus order, and each shard is
a contiguous range of that order. Binary search finds the minimum capacity at which greedy packing fits.
It runs on a summary of group end offsets, which Spark refines near shard boundaries until the result is exact.
"""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farfield.llm.corpus import quoted, row_digest, text_or_empty
from farfield.parameters import DEFAULT_SEED, check_count, check_seed
from farfield.plans import joins
from farfield.plans.ordering import add_exclusive_prefix_sums
from farfield.plans.staging import (
    materialize,
    materialize_and_count,
    hint_join_strategy,
)

STRETCHES_PER_PASS = 16_384


def assign_shards(
    docs: DataFrame, shards: int, seed: int = DEFAULT_SEED, **extra_columns: Column
) -> DataFrame:
    """Return ``doc_id, size, shard, slot`` and ``extra_columns`` for every row, without shuffling any text.

    A row's size is its UTF-8 byte length plus 1, so null and empty texts, which form one group, have
    nonzero weight. Slots are numbered from 0 per shard, by group and then ``doc_id``. Rows with null or
    duplicate IDs each get a slot. Shards may be empty if there are few groups or one is very large.
    """
    check_count("shards", shards, minimum=1)
    check_seed(seed)
    size = F.octet_length(text_or_empty()).cast("bigint") + 1
    group_key = F.xxhash64(F.lit(seed), text_or_empty())
    aliased_columns = (value.alias(name) for name, value in extra_columns.items())
    rows = materialize(
        docs.select(
            "doc_id", size.alias("size"), group_key.alias("_group"), *aliased_columns
        )
    )
    rows = rows.withColumn("_copy", F.monotonically_increasing_id())
    sort_columns = ["_group", "doc_id", *extra_columns, "_copy"]
    rows = materialize(
        add_exclusive_prefix_sums(
            rows, sort_columns, _start=F.col("size"), _number=F.lit(1)
        )
    )

    ends = (
        rows.groupBy("_group")
        .agg(F.max(F.col("_start") + F.col("size")).alias("end"))
        .select("end")
    )
    rows = rows.withColumn(
        "shard", _count_up_to(minimax_boundaries(ends, shards), F.col("_start"))
    )
    shard_starts = hint_join_strategy(
        rows.groupBy("shard").agg(F.min("_number").alias("_first")), shards
    )
    slot = F.col("_number") - F.col("_first")
    return rows.join(shard_starts, "shard").select(
        "doc_id", "size", "shard", slot.alias("slot"), *extra_columns
    )


def shard_documents(
    docs: DataFrame, shards: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns to ``docs``, replacing any existing columns with those names.

    Identical rows are deduplicated for the shuffle. Heavily duplicated rows are re-expanded across several tasks.
    """
    docs = docs.drop("shard", "slot")
    row_key = F.struct("doc_id", row_digest(docs).alias("digest"))
    assignments = assign_shards(docs, shards, seed, identity=row_key).select(
        "identity", "shard", "slot"
    )
    rows = docs.select(
        row_key.alias("identity"), F.struct(*map(quoted, docs.columns)).alias("row")
    )
    rows = rows.groupBy("identity").agg(
        F.first("row").alias("row"), F.count("*").alias("count")
    )
    hot_keys, n_hot_keys = materialize_and_count(
        assignments.groupBy("identity").count().filter(F.col("count") > joins.LANE_ROWS)
    )
    if n_hot_keys:
        sharded = joins.join_results_by_key(
            assignments.withColumn("id", F.col("slot")),
            rows,
            ["identity"],
            hot_keys,
            "count",
        )
    else:
        sharded = rows.join(assignments, "identity")
    return sharded.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``. A shard can span tasks, each writing a range of slots."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def minimax_boundaries(ends: DataFrame, shards: int) -> list[int]:
    """Return the start offset of every shard but the first, given the allowed split offsets in ``end``.

    Splitting only at known offsets gives an upper bound on the capacity. Splitting anywhere inside
    unresolved intervals gives a lower bound. Each pass refines the intervals that could contain a boundary,
    until the bounds converge. The number of such intervals depends on ``shards``, not on the row count.
    """
    ends = materialize(ends)
    total = ends.agg(F.max("end")).first()[0] or 0
    intervals = _Stretches(
        np.array([0, min(1, total), total]),
        np.array([0, max(total - 1, 0), total]),
        np.zeros(3, bool),
    )
    refine_mask = np.array([False, True, False])
    while True:
        intervals = intervals.refined(ends, refine_mask)
        lower_bound = _min_capacity(intervals.possible_end, total, shards)
        upper_bound = _min_capacity(intervals.sure_end, total, shards)
        if lower_bound == upper_bound:
            return _balanced_boundaries(
                np.union1d(intervals.firsts, intervals.lasts), upper_bound, shards
            )
        refine_mask = intervals.open_between(
            _greedy_shard_ends(intervals.sure_end, lower_bound, shards),
            _greedy_shard_ends(intervals.possible_end, upper_bound, shards),
        )


@dataclass(frozen=True)
class _Stretches:
    """Sorted intervals covering all split offsets: each one's first and last offset, and whether more lie between."""

    firsts: np.ndarray
    lasts: np.ndarray
    is_open: np.ndarray

    def sure_end(self, limit: int) -> int:
        idx = np.searchsorted(self.firsts, limit, "right") - 1
        return int(self.lasts[idx] if self.lasts[idx] <= limit else self.firsts[idx])

    def possible_end(self, limit: int) -> int:
        idx = np.searchsorted(self.firsts, limit, "right") - 1
        return (
            min(limit, int(self.lasts[idx]))
            if self.is_open[idx]
            else self.sure_end(limit)
        )

    def open_between(self, lows: list[int], highs: list[int]) -> np.ndarray:
        """Return a mask of the unresolved intervals that overlap any of the sorted ranges."""
        return self.is_open & (
            np.searchsorted(lows, self.lasts, "right")
            > np.searchsorted(highs, self.firsts)
        )

    def refined(self, ends: DataFrame, refine_mask: np.ndarray) -> "_Stretches":
        """Return a copy with the intervals selected by ``refine_mask`` subdivided."""
        firsts = self.firsts[refine_mask]
        lasts = self.lasts[refine_mask]
        bucket_width = max(
            1,
            int((lasts - firsts + 1).sum()) // max(STRETCHES_PER_PASS, 2 * len(firsts)),
        )
        edges = np.flatnonzero(np.diff(refine_mask, prepend=False, append=False))
        range_bounds = np.column_stack(
            [self.firsts[edges[::2]], self.lasts[edges[1::2] - 1] + 1]
        ).ravel()
        ends_in_range = ends.withColumn(
            "range", _count_up_to(range_bounds.tolist(), F.col("end"))
        ).filter(F.col("range") % 2 == 1)
        subintervals = ends_in_range.groupBy(
            "range", F.floor(F.col("end") / bucket_width)
        ).agg(
            F.min("end").alias("firsts"),
            F.max("end").alias("lasts"),
            (F.count("*") > 2).alias("is_open"),
        )
        subintervals = subintervals.toArrow()
        merged = {
            name: np.append(old[~refine_mask], subintervals[name].to_numpy())
            for name, old in vars(self).items()
        }
        order = np.argsort(merged["firsts"])
        return _Stretches(**{name: values[order] for name, values in merged.items()})


def _greedy_shard_ends(
    last_end_within: Callable[[int], int], capacity: int, shards: int
) -> list[int]:
    """Return the end offset of each shard when groups are packed greedily up to ``capacity``."""
    ends = [0]
    for _ in range(shards):
        ends.append(last_end_within(ends[-1] + capacity))
    return ends[1:]


def _min_capacity(
    last_end_within: Callable[[int], int], total: int, shards: int
) -> int:
    return bisect_left(
        range(total),
        True,
        key=lambda capacity: _greedy_shard_ends(last_end_within, capacity, shards)[-1]
        == total,
    )


def _balanced_boundaries(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Choose boundaries that balance shard sizes within ``capacity``. Greedy packing would underfill the last shards."""
    total = int(ends[-1])
    min_indices = [len(ends) - 1]
    for _ in range(shards - 1):
        min_indices.append(np.searchsorted(ends, ends[min_indices[-1]] - capacity))
    boundaries = [0]
    for n_remaining in range(shards - 1, 0, -1):
        max_idx = np.searchsorted(ends, boundaries[-1] + capacity, "right") - 1
        next_idx = min(np.searchsorted(ends, boundaries[-1], "right"), max_idx)
        candidates = ends[max(min_indices[n_remaining], next_idx) : max_idx + 1]
        boundaries.append(
            int(
                candidates[
                    np.abs(
                        candidates
                        - boundaries[-1]
                        - (total - boundaries[-1]) / (n_remaining + 1)
                    ).argmin()
                ]
            )
        )
    return boundaries[1:]


def _count_up_to(sorted_values: list[int], value: Column) -> Column:
    """Count the entries of the ascending ``sorted_values`` that are at most ``value``, using binary search."""
    sorted_array = F.lit(np.array(sorted_values, np.int64))
    steps = F.lit([1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
