"""Staging of intermediate results: checkpointed to shared storage if large, inlined in the plan if small."""

import math
import tempfile
import threading
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 200_000
TASK_ROWS = 400_000
STEP_SETTINGS = {
    # Checkpointing an adaptive (AQE) plan loses its output partitioning.
    "spark.sql.adaptive.enabled": "false",
    # Without this, shuffle files remain on disk until garbage collection runs on the driver.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_PLANNING_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors."""
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if root_dir and urlsplit(root_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(root_dir)
    elif not root_dir and current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farfield-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` and truncate its lineage. The checkpoint survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_step(frame: DataFrame) -> DataFrame:
    """Run :func:`materialize` for one of several large steps, keeping only its checkpoint on disk.

    Spark deletes the step's shuffle files when it ends. The checkpoint preserves partitioning, so grouping
    by the same key needs no further shuffle. ``STEP_SETTINGS`` apply only while the step is planned.
    """
    conf = frame.sparkSession.conf
    with _PLANNING_LOCK:
        original_settings = {key: conf.get(key) for key in STEP_SETTINGS}
        try:
            for key, value in STEP_SETTINGS.items():
                conf.set(key, value)
            # A new DataFrame picks up the settings, and requesting its partitions forces physical planning.
            step_df = frame.select("*")
            step_df.rdd.getNumPartitions()
        finally:
            for key, value in original_settings.items():
                conf.set(key, value)
    return materialize(step_df)


def fetch_if_small(frame: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    limit = BROADCAST_ROWS if max_rows is None else max_rows
    table = frame.limit(limit + 1).toArrow()
    return table if table.num_rows <= limit else None


def materialize_and_count(frame: DataFrame, column: str = "*") -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows, or the non-null values of ``column``, during the write."""
    observation = Observation()
    materialized = materialize(
        frame.observe(observation, F.count(column).alias("rows"))
    )
    return materialized, observation.get["rows"]


def broadcast_if_small(frame: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize a join input and hint a broadcast join if it is small, or a sort-merge join otherwise."""
    return hint_join_strategy(*materialize_and_count(frame), max_rows)


def broadcast_if_nonempty(frame: DataFrame) -> DataFrame | None:
    """Like :func:`broadcast_if_small`, but return None for empty input so the join can be skipped."""
    materialized, row_count = materialize_and_count(frame)
    return hint_join_strategy(materialized, row_count) if row_count else None


def hint_join_strategy(
    frame: DataFrame, rows: int, max_rows: int | None = None
) -> DataFrame:
    """Hint a broadcast join if ``rows``, an upper bound on the row count, is small, or a sort-merge join otherwise."""
    return frame.hint(
        "broadcast"
        if rows <= (BROADCAST_ROWS if max_rows is None else max_rows)
        else "merge"
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count.

    Passing it explicitly prevents Spark from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count that limits each task to sorting or grouping about ``TASK_ROWS`` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))


def repartition_by_row_count(
    frame: DataFrame, rows: int | None, *keys: str | Column
) -> DataFrame:
    """Repartition by ``keys`` for an aggregation or join, scaling the partition count with ``rows``.

    If the row count is small or unknown, the shuffle is left to Spark.
    """
    if rows is None or rows <= TASK_ROWS:
        return frame
    return frame.repartition(estimate_partition_count(frame.sparkSession, rows), *keys)


def create_literal_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of settings or totals as a local relation, which needs no Spark task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
