"""Shared logic for item stream jobs: quarantining invalid lines and assigning sequence numbers."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.plans.ordering import NumberedRows, number_rows, number_slots
from farfield.plans.staging import materialize
from farfield.sources.streams import ORIGIN_SCHEMA
from farfield.streaming.base import ARRIVALS, OutOfOrderError, Result, StreamJob
from farfield.streaming.state import Table

ELEMENT_SCHEMA = "seq bigint, item bigint"


def only_elements(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("item").isNotNull()).drop("line")


class ItemJob(StreamJob[Result]):
    """Base class for jobs on rows with an ``item`` and either a ``seq`` or an ``origin`` from ``read_item_stream``.

    Raw text elements are assigned ``seq`` values 1, 2, ... with no gaps across files, batches and restarts.
    A ``line`` without a valid item is written to the ``rejected`` table.
    """

    element_schema = ELEMENT_SCHEMA
    # Maximum number of elements to process, or None for no limit.
    limit: int | None = None

    def __init__(self, spark: SparkSession, folder: str, **settings: Any):
        arrivals_schema = f"{self.element_schema}, line string, origin {ORIGIN_SCHEMA}, run bigint, slot bigint"
        self.tables = {
            **self.tables,
            ARRIVALS: Table(arrivals_schema, optional=("seq", "origin", "run", "slot")),
            "rejected": Table("origin string, seq bigint, line string"),
        }
        super().__init__(spark, folder, **settings)

    @property
    def seen(self) -> int:
        """The number of elements assigned an ordinal so far."""
        return self.state.counters.get("seen", 0)

    def is_finished(self) -> bool:
        return self.limit is not None and self.seen >= self.limit

    def elements(self, batch: DataFrame) -> DataFrame:
        """Return the valid elements of a batch, assigning ``seq`` if it is missing."""
        if "seq" not in batch.columns:
            return self.numbered(batch)
        if "line" not in batch.columns:
            return only_elements(batch)
        return self._set_rejected_aside(batch).drop("origin", "run", "slot")

    def numbered(self, batch: DataFrame) -> DataFrame:
        """Return :meth:`elements` up to the limit, assigning a stream-wide ``ordinal`` if it is missing."""
        offset = self.seen
        is_raw_text = "seq" not in batch.columns
        if "ordinal" in batch.columns:
            elements, count = batch, self.advance(batch)
        else:
            elements, count = (
                self._number_text(batch)
                if is_raw_text
                else number_rows(self.elements(batch), ["seq"])
            )
            elements = elements.withColumn("ordinal", F.col("ordinal") + offset)
            if is_raw_text:
                elements = materialize(elements).withColumn("seq", F.col("ordinal"))
            else:
                self.advance(elements)
        self.state.counters["seen"] = (
            offset + count if self.limit is None else min(offset + count, self.limit)
        )
        return elements.filter(F.col("ordinal") <= self.seen)

    def advance(self, elements: DataFrame) -> int:
        """Validate that every ``seq`` exceeds the high-water mark, advance the mark and return the row count."""
        min_seq, max_seq, count = elements.agg(
            F.min("seq"), F.max("seq"), F.count("*")
        ).first()
        last_seq = self.state.counters.get("last_seq")
        if count:
            if last_seq is not None and min_seq <= last_seq:
                raise OutOfOrderError(f"seq {min_seq} arrived after seq {last_seq}")
            self.state.counters["last_seq"] = max_seq
        return count

    def _number_text(self, batch: DataFrame) -> NumberedRows:
        if "origin" not in batch.columns:
            raise ValueError(
                f"items need a column seq or origin to tell their order, got {batch.columns}"
            )
        # monotonically_increasing_id() increments only when evaluated, so rejected lines leave no gaps.
        slot = F.when(F.col("item").isNotNull(), F.monotonically_increasing_id())
        valid_df = self._set_rejected_aside(
            batch.withColumns({"run": F.xxhash64("origin"), "slot": slot})
        )
        return number_slots(valid_df.drop("seq"), "run", "slot", "origin")

    def _set_rejected_aside(self, batch: DataFrame) -> DataFrame:
        """Stage the batch so it is parsed only once, quarantine rejected lines and return the valid elements."""
        is_rejected = F.col("item").isNull()
        staged_df = self.state.replace(
            ARRIVALS, batch.withColumn("line", F.when(is_rejected, F.col("line")))
        )
        self.state.add(
            "rejected",
            staged_df.filter(is_rejected).withColumn("origin", F.col("origin.file")),
        )
        return only_elements(staged_df)
