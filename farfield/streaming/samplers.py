"""Samples and summaries of an item stream that need little state, and their comparison with exact counts."""

import math
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.operators.comparison import MethodReport, report_methods
from farfield.operators.frequency import item_counts, total_count
from farfield.operators.reservoir import (
    sample_bottom_k,
    reservoir_draw,
    reservoir_sample,
)
from farfield.operators.sticky import extend_sticky_table
from farfield.operators.summaries import (
    frequent_from_undercounts,
    prune_misra_gries_counts,
)
from farfield.parameters import (
    DEFAULT_SEED,
    Support,
    check_count,
    check_seed,
    check_share,
    check_tolerance,
    reservoir_size,
)
from farfield.plans.staging import materialize
from farfield.streaming.arrivals import ELEMENT_SCHEMA, ItemJob, only_elements
from farfield.streaming.base import StreamJob
from farfield.streaming.state import Table

STICKY_TABLE = Table("item bigint, admitted_seq bigint, est_freq bigint")


class Reservoir(ItemJob[DataFrame]):
    """Maintain a uniform sample of ``size`` rows with the given ``schema``. Tolerates redelivered rows.

    The result matches the batch sample for the same seed, regardless of batch boundaries and order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        size: int,
        seed: int = DEFAULT_SEED,
        schema: str = ELEMENT_SCHEMA,
    ):
        check_count("size", size, 1)
        check_seed(seed)
        self.tables = {"sample": Table(schema)}
        self.element_schema = schema
        super().__init__(spark, folder, size=size, seed=seed, schema=schema)
        self._size, self._seed = size, seed

    def step(self, batch: DataFrame) -> None:
        random_key = reservoir_draw(self._seed)
        sample = self.state.read("sample")
        candidates = (
            self.elements(batch)
            .filter(random_key <= self.state.counters.get("cut", 1.0))
            .select(*sample.columns)
        )
        merged_sample = reservoir_sample(
            sample.union(candidates), self._size, self._seed
        )
        row_count, max_key = (
            self.state.replace("sample", merged_sample)
            .agg(F.count("*"), F.max(random_key))
            .first()
        )
        if row_count == self._size:
            self.state.counters["cut"] = max_key

    def result(self) -> DataFrame:
        return self.state.read("sample")


class StickyTable(ItemJob[DataFrame]):
    """Maintain the sticky sampling table ``item, admitted_seq, est_freq``. Batches must arrive in ``seq`` order.

    The result matches the batch table for the same rate and seed. Only sampled items are kept in state.
    """

    tables = {"sticky": STICKY_TABLE}

    def __init__(
        self, spark: SparkSession, folder: str, rate: float, seed: int = DEFAULT_SEED
    ):
        check_share("rate", rate)
        check_seed(seed)
        super().__init__(spark, folder, rate=rate, seed=seed)
        self._rate, self._seed = rate, seed

    def step(self, batch: DataFrame) -> None:
        elements = self.elements(batch)
        self.advance(elements)
        self.state.replace(
            "sticky",
            extend_sticky_table(
                self.state.read("sticky"), elements, self._rate, self._seed
            ),
        )

    def result(self) -> DataFrame:
        return self.state.read("sticky")


class HeavyHitters(StreamJob[DataFrame]):
    """Track frequent items in a stream of unknown length using ``1 / epsilon`` Misra-Gries counters."""

    tables = {"summary": Table("item bigint, freq bigint")}

    def __init__(self, spark: SparkSession, folder: str, phi: float, epsilon: float):
        check_tolerance(phi, epsilon)
        super().__init__(spark, folder, phi=phi, epsilon=epsilon)
        self._phi, self._epsilon = phi, epsilon

    def step(self, batch: DataFrame) -> None:
        counts = materialize(item_counts(only_elements(batch)))
        self.state.counters["seen"] = (
            self.state.counters.get("seen", 0) + counts.agg(total_count()).first()[0]
        )
        merged_counts = (
            self.state.read("summary")
            .union(counts)
            .groupBy("item")
            .agg(F.sum("freq").alias("freq"))
        )
        self.state.replace(
            "summary",
            prune_misra_gries_counts(merged_counts, math.ceil(1 / self._epsilon)),
        )

    def result(self) -> DataFrame:
        """Return ``item, est_freq, n``, including every frequent item and none with support below ``phi - epsilon``."""
        element_count = self.state.counters.get("seen", 0)
        return frequent_from_undercounts(
            self.state.read("summary"), element_count, self._phi, self._epsilon
        )


class FrequencyMethodComparison(ItemJob[MethodReport]):
    """Run exact counting, reservoir sampling and sticky sampling on the first ``n`` elements, then stop.

    Random draws depend on an element's position in the stream, so batch boundaries do not affect the result. Each
    batch appends partial counts that are compacted periodically, so state scales with the number of distinct items.
    """

    tables = {
        "counts": Table("item bigint, freq bigint", keys=("item",), summed=True),
        "sample": Table(ELEMENT_SCHEMA),
        "sticky": STICKY_TABLE,
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        support: Support,
        seed: int = DEFAULT_SEED,
    ):
        check_count("n", n, 1)
        check_seed(seed)
        super().__init__(spark, folder, n=n, seed=seed, **asdict(support))
        self.limit = n
        self._support = support
        self._seed = seed

    def step(self, batch: DataFrame) -> None:
        state = self.state
        elements = self.numbered(batch).selectExpr("ordinal AS seq", "item")
        sample_size = reservoir_size(self._support.phi)
        sticky_rate = self._support.sticky_rate(self.limit)
        state.add("counts", item_counts(elements))
        state.replace(
            "sample",
            sample_bottom_k(
                state.read("sample").union(elements), sample_size, self._seed
            ),
        )
        state.replace(
            "sticky",
            extend_sticky_table(
                state.read("sticky"), elements, sticky_rate, self._seed
            ),
        )

    def result(self) -> MethodReport:
        """Return the results of each method. Thresholds use ``n`` even if the stream had fewer elements."""
        return report_methods(
            *map(self.state.read, ("counts", "sample", "sticky")),
            self._support,
            self.limit
        )
