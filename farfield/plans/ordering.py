"""Ranking and row numbering without moving a whole table or group into a single partition."""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farfield.functions.draws import salt_bucket
from farfield.plans.joins import null_safe_join
from farfield.plans.staging import (
    broadcast_if_small,
    fetch_if_small,
    repartition_by_row_count,
    materialize,
    materialize_and_count,
)

TOP_N_SALT_BUCKETS = 256
MAX_RANK = 2**31 - 1
SKETCH_ACCURACY = 1_000
SORTED_IN_ONE_TASK = 50_000


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def top_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    limit: int,
    by: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark pushes a small limit into every map task, which shrinks skewed groups before the shuffle.
    A larger limit is first applied per salt bucket. If the limit is too large for one task, all rows
    are numbered by a range sort. ``size`` is the input row count, if known, used to size the salted shuffle.
    """
    if limit > SORTED_IN_ONE_TASK:
        numbered = (
            number_rows_per_group(df, order, by) if by else number_rows(df, order).rows
        )
        top_n = numbered.filter(F.col("ordinal") <= min(limit, MAX_RANK))
        return top_n.withColumn("rank", F.col("ordinal").cast("int")).drop("ordinal")

    def with_rank(input_df: DataFrame, *group_cols: str | Column) -> DataFrame:
        return input_df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        )

    if not by:
        return with_rank(df.orderBy(*order).limit(limit))
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = repartition_by_row_count(
            df.withColumn("_salt", salt_bucket(TOP_N_SALT_BUCKETS, *df.columns)),
            size,
            *by,
            "_salt",
        )
        df = (
            with_rank(salted, *by, "_salt").filter(F.col("rank") <= limit).drop("_salt")
        )
    return with_rank(df, *by).filter(F.col("rank") <= limit)


def add_exclusive_prefix_sums(
    df: DataFrame, order: Sequence[str | Column], **values: Column
) -> DataFrame:
    """Add one column per keyword argument, holding the sum of that expression over all preceding rows.

    Rows are range partitioned by ``order``, so a skewed leading key spans many tasks. One sum per shuffle
    partition is collected. ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    sums = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    sums = {row["_range"]: row for row in sums.collect()}
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_prefix_sum(name: str) -> Column:
        subtotals = (
            sums[partition][name] if partition in sums else 0
            for partition in range(max(sums, default=0))
        )
        offsets = F.lit(list(accumulate(subtotals, initial=0)))
        return offsets[F.col("_range")] + F.zeroifnull(
            F.sum(values[name]).over(preceding_window)
        )

    return partitioned.withColumns(
        {name: build_prefix_sum(name) for name in values}
    ).drop("_range")


def number_runs(df: DataFrame, run: str) -> NumberedRows:
    """Replace the ``run`` column with a 1-based ``ordinal``, without shuffling already ordered rows.

    A run is a sequence of consecutive rows within one partition, such as a file split. Runs are
    ordered by their value in the ``run`` column.
    """
    return number_slots(
        materialize(df.withColumn("_slot", F.monotonically_increasing_id())),
        run,
        "_slot",
        run,
    )


def number_slots(
    materialized: DataFrame, run: str, slot: str, order: str
) -> NumberedRows:
    """Replace the ``run``, ``slot`` and ``order`` columns with a 1-based ``ordinal``.

    ``slot`` is a consecutive row index within each ``run``, and ``order`` is the sort key of the runs.
    """
    runs = materialized.groupBy(*dict.fromkeys([run, order])).agg(
        F.min(slot).alias("first"), F.count("*").alias("rows")
    )
    if (local_runs := fetch_if_small(runs.orderBy(order))) is not None:
        sizes = local_runs["rows"].to_numpy()
        offsets = pa.table(
            {
                run: local_runs[run],
                "_shift": sizes.cumsum() - sizes - local_runs["first"].to_numpy(),
            }
        )
        offsets = F.broadcast(materialized.sparkSession.createDataFrame(offsets))
        total = int(sizes.sum())
    else:
        runs = materialize(
            add_exclusive_prefix_sums(runs, [order], before=F.col("rows"))
        )
        offsets = runs.selectExpr(run, "before - first AS _shift")
        total = runs.agg(F.sum("rows")).first()[0]
    ordinal = (F.col(slot) + F.col("_shift") + 1).alias("ordinal")
    return NumberedRows(
        materialized.join(offsets, run).select(
            *materialized.drop(run, slot, order).columns, ordinal
        ),
        total,
    )


def number_rows(df: DataFrame, order: Sequence[str | Column]) -> NumberedRows:
    """Add a consecutive 1-based ``ordinal`` in the given order, using a range sort and partition offsets."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return number_runs(sorted_df.withColumn("_run", F.spark_partition_id()), "_run")


def number_rows_per_group(
    df: DataFrame, order: Sequence[str | Column], by: Sequence[str]
) -> DataFrame:
    """Add an ``ordinal`` that restarts at 1 in each group. A large group spans many tasks."""
    numbered = number_rows(df, [*by, *order]).rows
    starts = broadcast_if_small(
        numbered.groupBy(*by).agg(F.min("ordinal").alias("_start"))
    )
    return (
        null_safe_join(numbered, starts, by)
        .withColumn("ordinal", F.col("ordinal") - F.col("_start") + 1)
        .drop("_start")
    )


def fetch_in_chunks(
    df: DataFrame, order: Sequence[str], max_rows: int
) -> Iterator[pa.Table]:
    """Collect ``df`` in chunks of at most ``max_rows``, for use against another table without shuffling that table."""
    materialized, count = materialize_and_count(df)
    if count <= max_rows:
        yield materialized.toArrow()
        return
    numbered = number_rows(materialized, order).rows
    for start in range(0, count, max_rows):
        yield numbered.filter(
            F.col("ordinal").between(start + 1, start + max_rows)
        ).drop("ordinal").toArrow()


def exact_percentile(df: DataFrame, column: str, percent: int) -> float | None:
    """Return the exact nearest-rank percentile of ``column``, or None if there are no values.

    A quantile sketch with bounded rank error narrows the candidate range until few enough values
    remain to sort. The exact ``percentile`` aggregate would hold all values in one task.
    """
    if percent not in range(1, 101):
        raise ValueError(
            f"percent must be a whole number from 1 to 100, got {percent!r}"
        )
    value, row_count = F.col(column), df.count()
    target_rank = (percent * row_count + 99) // 100
    while row_count > SORTED_IN_ONE_TASK:
        quantiles = [
            min(max(target_rank / row_count + sign * 2 / SKETCH_ACCURACY, 0.0), 1.0)
            for sign in (-1, 1)
        ]
        low, high = df.agg(
            F.percentile_approx(column, quantiles, SKETCH_ACCURACY)
        ).first()[0]
        count_le_low, count_lt_high = df.agg(
            F.count_if(value <= low), F.count_if(value < high)
        ).first()
        if target_rank <= count_le_low or target_rank > count_lt_high:
            return low if target_rank <= count_le_low else high
        df = df.filter((value > low) & (value < high))
        row_count, target_rank = (
            count_lt_high - count_le_low,
            target_rank - count_le_low,
        )
    return df.orderBy(column).limit(target_rank).agg(F.max(column)).first()[0]
