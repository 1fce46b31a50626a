"""Shared logic for streaming jobs: single-pass source reads, checkpointing and micro-batch processing."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from threading import Event
from typing import Any, Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farfield.sources.sinks import write_result
from farfield.sources.streams import Replay
from farfield.streaming.state import JobState, Table

POLL_SECONDS = 0.1
# Optional staging table for the current batch, used to avoid recomputing it.
ARRIVALS = "arrivals"

Result = TypeVar("Result")


class OutOfOrderError(ValueError):
    """Raised when a job that depends on arrival order receives an out-of-order row."""


class StreamJob(ABC, Generic[Result]):
    """Base class for jobs that store their state tables and checkpoint in ``folder`` on shared storage.

    To resume after a stop or failure, recreate the job with the same folder and settings.
    Do the same to read the last committed result of a job running in the background.
    """

    tables: Mapping[str, Table]
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        parts: int | None = None,
        **settings: Any,
    ):
        self.state = JobState(spark, folder, self.tables, settings, parts)
        self._checkpoint = f"{folder}/checkpoint"
        self._finished = Event()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply native Structured Streaming transformations before ``foreachBatch``."""
        return stream

    @abstractmethod
    def step(self, batch: DataFrame) -> None:
        """Merge one prepared batch into the state."""

    @abstractmethod
    def result(self) -> Result:
        """Return the result as of the last committed batch."""

    def is_finished(self) -> bool:
        """Return whether the job needs no more input."""
        return False

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process and commit one batch idempotently: an already committed batch is not applied again."""
        if self.state.has_committed(batch_id):
            # Spark's state stores advance only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
        elif not self.is_finished():
            with self.state.batch(batch_id):
                self.step(batch)
                self.state.counters["query_id"] = (
                    self.state.counters.get("query_id") or self._query_id()
                )
        if self.is_finished():
            self._finished.set()

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset."""
        committed_query_id = self.state.counters.get("query_id")
        if self.state.has_committed(0) and (
            committed_query_id is None or committed_query_id != self._query_id()
        ):
            # Batch IDs restart under a different checkpoint, so new batches would be mistaken for committed ones.
            raise ValueError(
                f"the tables in {self.state.folder} were not written under the checkpoint beside them"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        return (
            writer.option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, source: DataFrame | Replay, every: str | None = None) -> Result:
        """Run until the input ends or the job finishes, and return the result. Replays ignore ``every``."""
        if isinstance(source, Replay):
            for stream in source:
                self._consume(stream, None)
        else:
            self._consume(source, every)
        return self.result()

    def export(self, output_dir: str) -> None:
        """Export the job's tables, such as rejected lines or late rows, to ``output_dir`` as plain Parquet."""
        for name in self.tables.keys() - {ARRIVALS}:
            write_result(self.state.read(name), output_dir, name)

    def _consume(self, stream: DataFrame, every: str | None) -> None:
        if self.is_finished():
            return
        query = self.start(stream, every)
        try:
            while (
                not query.awaitTermination(POLL_SECONDS) and not self._finished.is_set()
            ):
                continue
        finally:
            query.stop()

    def _query_id(self) -> str | None:
        metadata_paths = self.state.storage.glob(f"{self._checkpoint}/metadata")
        return (
            json.loads(self.state.storage.read_text(metadata_paths[0]))["id"]
            if metadata_paths
            else None
        )
