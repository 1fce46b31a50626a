"""Compute multiple aggregations of a DataFrame in a single pass."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_to_rows(df: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, even for empty input, without replicating or joining input rows."""
    return df.agg(F.array(*agg_structs).alias("summaries")).select(
        F.inline("summaries")
    )
