"""Ingestion and exact counting jobs for item streams."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.operators.frequency import item_counts
from farfield.parameters import check_count, check_share
from farfield.plans.ordering import number_rows_per_group
from farfield.plans.staging import broadcast_if_nonempty, materialize
from farfield.streaming.arrivals import ELEMENT_SCHEMA, ItemJob, only_elements
from farfield.streaming.base import StreamJob
from farfield.streaming.state import Table

COUNTS_TABLE = Table("item bigint, freq bigint", keys=("item",))


class ItemIngest(ItemJob[DataFrame]):
    """Append each valid element to the ``elements`` table exactly once, and invalid lines to ``rejected``."""

    tables = {"elements": Table(ELEMENT_SCHEMA)}

    def step(self, batch: DataFrame) -> None:
        self.state.add("elements", self.elements(batch))

    def result(self) -> DataFrame:
        return self.state.read("elements")


class ItemCounts(StreamJob[DataFrame]):
    """Maintain exact counts as ``item, freq``. Each batch upserts only the counts that changed."""

    tables = {"counts": COUNTS_TABLE}
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return item_counts(only_elements(stream))

    def step(self, batch: DataFrame) -> None:
        self.state.add("counts", batch)

    def result(self) -> DataFrame:
        return self.state.read("counts")


class BlockFrequentItems(ItemJob[DataFrame]):
    """Report frequent items per block of ``n`` consecutive elements. Batches must arrive in ``seq`` order.

    Results for complete blocks are appended to ``report``. Only the open block's counts are kept in state.
    """

    tables = {
        "report": Table(
            "block_no bigint, item bigint, freq bigint, block_elements bigint, first_seq bigint"
        ),
        "open_block": Table(
            "block_no bigint, item bigint, freq bigint, first_seq bigint"
        ),
    }

    def __init__(self, spark: SparkSession, folder: str, n: int, phi: float):
        check_count("n", n, 1)
        check_share("phi", phi)
        super().__init__(spark, folder, n=n, phi=phi)
        self._n, self._phi = n, phi

    def step(self, batch: DataFrame) -> None:
        new_rows = self.numbered(batch).selectExpr(
            f"(ordinal - 1) div {self._n} + 1", "item", "1", "seq"
        )
        grouped = (
            self.state.read("open_block").union(new_rows).groupBy("block_no", "item")
        )
        counts = grouped.agg(
            F.sum("freq").alias("freq"), F.min("first_seq").alias("first_seq")
        )
        is_complete = F.col("block_no") <= self.seen // self._n
        self.state.add("report", self._frequent(counts.filter(is_complete), self._n))
        self.state.replace("open_block", counts.filter(~is_complete))

    def result(self) -> DataFrame:
        """Return ``block_no, item, freq, block_elements, first_seq``. The open block uses the full-block threshold."""
        open_block_items = self._frequent(
            self.state.read("open_block"), self.seen % self._n
        )
        return self.state.read("report").unionByName(open_block_items)

    def _frequent(self, counts: DataFrame, block_size: int) -> DataFrame:
        frequent_items = counts.filter(F.col("freq") >= self._n * self._phi)
        return frequent_items.withColumn(
            "block_elements", F.lit(block_size).cast("bigint")
        )


class FrequentAlerts(ItemJob[DataFrame]):
    """Emit one alert per item when its count reaches the frequency threshold for ``n`` expected elements.

    Batches must arrive in ``seq`` order.
    """

    tables = {
        "counts": COUNTS_TABLE,
        "alerts": Table("item bigint, alert_seq bigint, elements_seen bigint"),
    }

    def __init__(self, spark: SparkSession, folder: str, n: int, phi: float):
        check_count("n", n)
        check_share("phi", phi)
        super().__init__(spark, folder, n=n, phi=phi)
        self._threshold = max(1, math.ceil(n * phi))

    def step(self, batch: DataFrame) -> None:
        elements = self.numbered(batch)
        batch_counts = item_counts(elements).withColumnRenamed("freq", "added")
        previous_counts = self.state.read(
            "counts", matching=batch_counts.select("item")
        )
        joined_counts = materialize(
            batch_counts.join(previous_counts, "item", "left").fillna(0, ["freq"])
        )
        self.state.add(
            "counts", joined_counts.withColumn("freq", F.col("freq") + F.col("added"))
        )

        threshold_gaps = joined_counts.withColumn(
            "missing", self._threshold - F.col("freq")
        )
        newly_frequent = broadcast_if_nonempty(
            threshold_gaps.filter(F.col("missing").between(1, F.col("added")))
        )
        if newly_frequent is None:
            return
        occurrences = elements.selectExpr(
            "item", "seq AS alert_seq", "ordinal AS elements_seen"
        ).join(newly_frequent, "item")
        alerts = number_rows_per_group(occurrences, ["alert_seq"], ["item"]).filter(
            F.col("ordinal") == F.col("missing")
        )
        self.state.add("alerts", alerts)

    def result(self) -> DataFrame:
        """Return all alerts emitted so far as ``item, alert_seq, elements_seen``."""
        return self.state.read("alerts")
