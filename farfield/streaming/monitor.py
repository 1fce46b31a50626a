"""Maintain five views of an item stream in a single pass."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from farfield.parameters import DEFAULT_SEED, Support, check_count
from farfield.streaming.arrivals import ItemJob
from farfield.streaming.items import BlockFrequentItems, FrequentAlerts, ItemIngest
from farfield.streaming.samplers import Reservoir, StickyTable


class ItemMonitor(ItemJob[dict[str, DataFrame]]):
    """Number the first ``n`` elements once and fan them out to five jobs that can also run standalone.

    Each child job commits a batch to its own folder before this job commits. If a failure occurs in between,
    the retried batch gets the same numbering, and jobs that have already committed it skip it.
    """

    tables = {}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int,
        support: Support,
        sample_size: int,
        block_size: int,
        seed: int = DEFAULT_SEED,
    ):
        for name, value in {
            "n": n,
            "sample_size": sample_size,
            "block_size": block_size,
        }.items():
            check_count(name, value, 1)
        self.limit = n
        self.views = {
            "elements": ItemIngest(spark, f"{folder}/views/elements"),
            "reservoir": Reservoir(
                spark, f"{folder}/views/reservoir", sample_size, seed
            ),
            "sticky": StickyTable(
                spark, f"{folder}/views/sticky", support.sticky_rate(n), seed
            ),
            "blocks": BlockFrequentItems(
                spark, f"{folder}/views/blocks", block_size, support.phi
            ),
            "alerts": FrequentAlerts(spark, f"{folder}/views/alerts", n, support.phi),
        }
        super().__init__(spark, folder, n=n, **asdict(support))

    def step(self, batch: DataFrame) -> None:
        elements = self.numbered(batch)
        for view in self.views.values():
            view.apply(elements, self.state.batch_id)

    def result(self) -> dict[str, DataFrame]:
        """Return each view's result keyed by name, plus the ``rejected`` lines."""
        return {name: view.result() for name, view in self.views.items()} | {
            "rejected": self.state.read("rejected")
        }
