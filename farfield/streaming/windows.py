"""Sliding event-time windows over streams with late, future-dated and duplicate rows.

An event-time watermark is unsuitable here: a single future-dated row would advance it and
cause Spark to drop on-time rows. The ingestion time ``received_at`` is used instead. Once it
passes the end of a window by the allowed lateness, the window closes: its results are emitted
and its rows are evicted from state.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.operators.frequency import frequent_in_groups, item_counts
from farfield.operators.outliers import exact_outliers
from farfield.parameters import Windows, check_count, check_distance, check_share
from farfield.plans.staging import materialize
from farfield.streaming.base import StreamJob
from farfield.streaming.state import Table

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECOND = timedelta(seconds=1)


def _from_epoch_seconds(seconds: int) -> Column:
    return F.expr(f"{_EPOCH} + INTERVAL '{seconds}' SECOND")


def _seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` column to whole epoch seconds, independent of the session time zone."""
    return F.floor((timestamp - F.expr(_EPOCH)).cast("decimal(20,6)")).cast("bigint")


class WindowedJob(StreamJob[DataFrame]):
    """Buffer the rows of open windows and append each window's results to ``report`` when it closes.

    Rows should arrive in ``received_at`` order. Any row excluded from one of its windows is written
    to the ``late`` table with a ``reason``: ``no_time``, ``late``, or ``window_closed``
    for a row that was delivered or redelivered out of order.
    """

    key: str
    event_time: str
    row_schema: str
    report_schema: str

    def __init__(
        self, spark: SparkSession, folder: str, windows: Windows, **settings: float
    ):
        self.tables = {
            "open_rows": Table(self.row_schema),
            "late": Table(
                f"{self.row_schema}, received_at timestamp_ntz, reason string"
            ),
            "report": Table(f"window_start timestamp_ntz, {self.report_schema}"),
        }
        seconds = [
            duration // _SECOND
            for duration in (windows.length, windows.slide, windows.lateness)
        ]
        self._length, self._slide, self._lateness = seconds
        super().__init__(spark, folder, windows=seconds, **settings)

    @abstractmethod
    def evaluate(self, rows: DataFrame) -> DataFrame:
        """Compute the report from deduplicated rows, each assigned to one ``window_start``."""

    def step(self, batch: DataFrame) -> None:
        state = self.state
        event_time = F.col(self.event_time)
        first_open = state.counters.get("first_open")
        is_late = F.col("received_at") - event_time > F.expr(
            f"INTERVAL '{self._lateness}' SECOND"
        )
        reason = F.when(event_time.isNull(), "no_time").when(is_late, "late")
        on_time_rows = batch.filter(reason.isNull())
        if first_open is not None:
            reason = reason.when(
                event_time
                < _from_epoch_seconds(first_open - self._slide + self._length),
                "window_closed",
            )
        state.add(
            "late",
            batch.withColumn("reason", reason).filter(F.col("reason").isNotNull()),
        )

        watermark = batch.agg(_seconds(F.max("received_at")) - self._lateness).first()[
            0
        ]
        next_open = (
            None
            if watermark is None
            else ((watermark - self._length) // self._slide + 1) * self._slide
        )
        if next_open is None or (first_open is not None and next_open <= first_open):
            state.add("open_rows", on_time_rows)
            return
        buffered_rows = state.read("open_rows")
        rows = materialize(
            buffered_rows.union(
                on_time_rows.select(*buffered_rows.columns)
            ).dropDuplicates([self.key])
        )
        state.add(
            "report",
            self.evaluate(
                self._in_open_windows(rows).filter(
                    F.col("window_start") < _from_epoch_seconds(next_open)
                )
            ),
        )
        state.replace(
            "open_rows", rows.filter(event_time >= _from_epoch_seconds(next_open))
        )
        state.counters["first_open"] = next_open

    def result(self) -> DataFrame:
        """Return final results for closed windows and partial results for open ones."""
        buffered_rows = self.state.read("open_rows").dropDuplicates([self.key])
        return self.state.read("report").unionByName(
            self.evaluate(self._in_open_windows(buffered_rows))
        )

    def _in_open_windows(self, rows: DataFrame) -> DataFrame:
        window = F.window(
            self.event_time, f"{self._length} seconds", f"{self._slide} seconds"
        )
        windowed = rows.withColumn("window", window).select(
            *rows.columns, F.col("window.start").alias("window_start")
        )
        first_open = self.state.counters.get("first_open")
        return (
            windowed
            if first_open is None
            else windowed.filter(
                F.col("window_start") >= _from_epoch_seconds(first_open)
            )
        )


class WindowFrequentItems(WindowedJob):
    """Find items with support of at least ``phi`` in each window of ``seq, item, sent_at, received_at`` rows."""

    key = "seq"
    event_time = "sent_at"
    row_schema = "seq bigint, item bigint, sent_at timestamp_ntz"
    report_schema = "item bigint, freq bigint, window_elements bigint"

    def __init__(self, spark: SparkSession, folder: str, windows: Windows, phi: float):
        check_share("phi", phi)
        super().__init__(spark, folder, windows, phi=phi)
        self._phi = phi

    def evaluate(self, rows: DataFrame) -> DataFrame:
        frequent_items = frequent_in_groups(
            item_counts(rows, ["window_start"]), self._phi, ["window_start"]
        )
        return frequent_items.withColumnRenamed("elements", "window_elements")


class WindowOutliers(WindowedJob):
    """Find the exact outliers in each window of ``id, x, y, observed_at, received_at`` rows."""

    key = "id"
    event_time = "observed_at"
    row_schema = "id bigint, x double, y double, observed_at timestamp_ntz"
    report_schema = "id bigint, neighbors bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        windows: Windows,
        distance: float,
        max_neighbors: int,
    ):
        check_distance(distance)
        check_count("max_neighbors", max_neighbors)
        super().__init__(
            spark, folder, windows, distance=distance, max_neighbors=max_neighbors
        )
        self._distance = distance
        self._max_neighbors = max_neighbors

    def evaluate(self, rows: DataFrame) -> DataFrame:
        return exact_outliers(
            rows, self._distance, self._max_neighbors, ["window_start"]
        ).drop("x", "y")
