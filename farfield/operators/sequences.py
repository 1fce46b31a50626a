"""Mine frequent contiguous sequences of any length."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.operators.frequency import item_counts
from farfield.parameters import check_share
from farfield.plans.ordering import number_rows
from farfield.plans.staging import (
    broadcast_if_nonempty,
    broadcast_if_small,
    materialize,
)


def frequent_sequences(
    elements: DataFrame, phi: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``items, freq, confidence`` for sequences of two or more items with ``freq >= max(2, n * phi)``.

    Each group is read in ``seq`` order, and overlapping occurrences count separately. ``confidence`` is the
    sequence's frequency divided by the frequency of its prefix (all items but the last).

    Every contiguous subsequence of a frequent sequence is also frequent, so only occurrences of frequent sequences
    of the current length are extended. Each pass appends the sequences known to follow them, doubling the length.
    """
    check_share("phi", phi)
    numbered, n = number_rows(elements.select(*by, "seq", "item"), [*by, "seq"])
    is_frequent = F.col("freq") >= max(2, n * phi)
    occurrence_keys = ["group", "ordinal"]
    frequent_items = broadcast_if_small(item_counts(numbered).filter(is_frequent))
    group_key = F.struct(F.lit(True), *by).alias("group")
    frontier = numbered.join(frequent_items, "item", "left_semi").select(
        group_key, "ordinal", F.array("item").alias("items")
    )

    occurrence_dfs = [frontier]
    frequent_dfs = [frequent_items.select(F.array("item").alias("items"), "freq")]
    length = 1
    while frontier is not None:
        suffixes = reduce(DataFrame.union, occurrence_dfs).selectExpr(
            "group", f"ordinal - {length} AS ordinal", "items AS tail"
        )
        extended = frontier.join(suffixes, occurrence_keys).select(
            *occurrence_keys, F.concat("items", "tail").alias("items")
        )
        occurrence_dfs.append(
            materialize(
                extended.groupBy(*occurrence_keys).agg(F.max("items").alias("items"))
                if length > 1
                else extended
            )
        )
        frequent_dfs.append(
            materialize(
                _count_prefixes(occurrence_dfs[-1], length + 1).filter(is_frequent)
            )
        )
        length *= 2
        extendable = broadcast_if_nonempty(
            frequent_dfs[-1].filter(F.size("items") == length).select("items")
        )
        frontier = (
            None
            if extendable is None
            else occurrence_dfs[-1].join(extendable, "items", "left_semi")
        )

    sequences = reduce(DataFrame.union, frequent_dfs)
    prefixes = sequences.selectExpr("items AS start", "freq AS start_freq")
    with_prefix = sequences.withColumn(
        "start", F.slice("items", 1, F.size("items") - 1)
    ).join(prefixes, "start")
    return with_prefix.select(
        "items", "freq", (F.col("freq") / F.col("start_freq")).alias("confidence")
    )


def _count_prefixes(occurrences: DataFrame, min_length: int) -> DataFrame:
    """Return ``items, freq`` for each prefix of ``items`` with at least ``min_length`` elements.

    Identical sequences are aggregated first so that each is exploded only once.
    """
    sequence_counts = occurrences.groupBy("items").count()
    prefixes = sequence_counts.withColumn(
        "length", F.explode(F.sequence(F.lit(min_length), F.size("items")))
    )
    return prefixes.groupBy(F.slice("items", 1, "length").alias("items")).agg(
        F.sum("count").alias("freq")
    )
