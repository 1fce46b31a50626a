"""Hot key detection for high-cardinality data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.draws import salt_bucket
from farfield.plans import joins
from farfield.plans.staging import broadcast_if_small


def find_hot_keys(df: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Return each key with more than ``LANE_ROWS`` rows, along with its count as ``size``.

    ``df`` should be materialized and have ``row_count`` rows. Rows are first counted in hash buckets
    averaging ``LANE_ROWS / 4`` rows. Only keys in oversized buckets are counted individually, so no
    task holds an entry for every key.
    """
    bucketed = df.select(
        *keys,
        salt_bucket(math.ceil(4 * (row_count + 1) / joins.LANE_ROWS), *keys).alias(
            "_bucket"
        )
    )

    def find_large_groups(input_df: DataFrame, *by: str) -> DataFrame:
        return (
            input_df.groupBy(*by)
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > joins.LANE_ROWS)
        )

    return find_large_groups(
        bucketed.join(
            broadcast_if_small(find_large_groups(bucketed, "_bucket")),
            "_bucket",
            "left_semi",
        ),
        *keys
    )
