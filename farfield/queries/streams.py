"""Streaming jobs run as backfills: each replays a full historical table and returns the final result.

Every run starts with empty state. If ``output`` is set, the job's tables are exported there,
including rejected lines and late rows.
"""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.jobs import frequent_items, item_monitor
from farfield.operators.kcenter import with_radius
from farfield.parameters import DEFAULT_SEED, Support, Windows
from farfield.plans.staging import create_literal_df, materialize, scratch_folder
from farfield.queries import standard
from farfield.queries.standard import DISTANCE, MAX_NEIGHBORS, SUPPORT
from farfield.sources import tables
from farfield.sources.streams import (
    Replay,
    parse_items,
    replay,
    replay_item_text,
    get_source_session,
)
from farfield.sources.tables import Folder
from farfield.streaming import cells, items, points, samplers, windows
from farfield.streaming.arrivals import only_elements
from farfield.streaming.base import StreamJob


def _run_backfill(
    source: Replay,
    output: str | None,
    kind: Callable[..., StreamJob],
    *settings: object,
) -> DataFrame:
    spark = get_source_session(source)
    job = kind(spark, scratch_folder(spark, "backfill"), *settings)
    result = job.run(source)
    if output is not None:
        job.export(output)
    return result


def _item_stream(spark: SparkSession, folder: Folder) -> Replay:
    return replay(tables.read_table(spark, folder, "item_lines"), "seq").transform(
        parse_items
    )


def _text_stream(spark: SparkSession, folder: Folder) -> Replay:
    return replay_item_text(tables.read_table(spark, folder, "item_lines"))


def _item_stream_length(spark: SparkSession, folder: Folder) -> int:
    return only_elements(
        parse_items(tables.read_table(spark, folder, "item_lines"))
    ).count()


def _point_stream(
    spark: SparkSession, folder: Folder, order: str, *keep: str
) -> Replay:
    columns = dict.fromkeys(["point_id", "x", "y", order, *keep])
    points_df = tables.read_table(spark, folder, "plane_points").select(*columns)
    return replay(points_df, order).transform(tables.usable_points, "point_id", *keep)


def _arrival_stream(spark: SparkSession, folder: Folder, *keep: str) -> Replay:
    arrivals_df = tables.read_table(spark, folder, "item_arrivals").select(
        "seq", "item", "received_at", *keep
    )
    return replay(arrivals_df, "received_at").transform(only_elements)


def frequent_items_stream_job(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    n: int | None = None,
    phi: float = SUPPORT.phi,
    epsilon: float = SUPPORT.epsilon,
    delta: float = SUPPORT.delta,
) -> DataFrame:
    """Find frequent items in the first ``n`` text stream elements (default: 80%) with all three methods."""
    n = n or math.floor(standard.PREFIX_SHARE * _item_stream_length(spark, folder))
    if not n:
        return create_literal_df(spark, [], frequent_items.RESULT_SCHEMA)
    source = _text_stream(spark, folder)
    work_dir = scratch_folder(spark, "frequent")
    settings = (n, phi, epsilon, delta, seed)
    return frequent_items.find_frequent_items(
        source, output or work_dir, *settings, state=f"{work_dir}/state"
    )


def bare_text_stream_job(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    n: int | None = None,
    phi: float = SUPPORT.phi,
    epsilon: float = SUPPORT.epsilon,
    delta: float = SUPPORT.delta,
    sample_size: int = standard.SAMPLE_SIZE,
    block_size: int = standard.BLOCK_SIZE,
) -> DataFrame:
    """Number raw text elements and compute their sample, sticky sampling table, block reports and alerts."""
    n = n or _item_stream_length(spark, folder)
    if not n:
        return create_literal_df(spark, [], item_monitor.RESULT_SCHEMA)
    source = _text_stream(spark, folder)
    work_dir = scratch_folder(spark, "monitor")
    settings = (n, phi, epsilon, delta, sample_size, block_size, seed)
    return item_monitor.monitor_items(
        source, output or work_dir, *settings, state=f"{work_dir}/state"
    )


def item_stream_ingest(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Ingest the text stream into a typed table with exactly-once semantics."""
    return _run_backfill(_item_stream(spark, folder), output, items.ItemIngest)


def stream_item_counts(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Incrementally compute exact item counts from the text stream."""
    return _run_backfill(_item_stream(spark, folder), output, items.ItemCounts)


def stream_block_frequent_items(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    n: int = standard.BLOCK_SIZE,
    phi: float = SUPPORT.phi,
) -> DataFrame:
    """Find the frequent items in each block of ``n`` consecutive elements."""
    return _run_backfill(
        _item_stream(spark, folder), output, items.BlockFrequentItems, n, phi
    ).drop("first_seq")


def stream_frequent_alerts(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    n: int | None = None,
    phi: float = standard.LOW_PHI,
) -> DataFrame:
    """Emit one alert per item as soon as its count reaches the frequency threshold."""
    n = n or _item_stream_length(spark, folder)
    return _run_backfill(
        _item_stream(spark, folder), output, items.FrequentAlerts, n, phi
    )


def stream_reservoir(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    sample_size: int = standard.SAMPLE_SIZE,
) -> DataFrame:
    """Maintain a uniform reservoir sample of an arrival stream of unknown length."""
    source = _arrival_stream(spark, folder, "stream_id")
    schema = "seq bigint, stream_id bigint, item bigint"
    return _run_backfill(source, output, samplers.Reservoir, sample_size, seed, schema)


def stream_sticky(
    spark: SparkSession,
    folder: Folder,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
    n: int | None = None,
    phi: float = SUPPORT.phi,
    epsilon: float = SUPPORT.epsilon,
    delta: float = SUPPORT.delta,
) -> DataFrame:
    """Maintain the sticky sampling table for a text stream of known length."""
    rate = Support(phi, epsilon, delta).sticky_rate(
        n or _item_stream_length(spark, folder)
    )
    return _run_backfill(
        _item_stream(spark, folder), output, samplers.StickyTable, rate, seed
    )


def stream_frequent_unknown_length(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    phi: float = standard.LOW_PHI,
    epsilon: float = standard.LOW_EPSILON,
) -> DataFrame:
    """Find frequent items in a text stream of unknown length using ``1 / epsilon`` counters."""
    return _run_backfill(
        _item_stream(spark, folder), output, samplers.HeavyHitters, phi, epsilon
    )


def stream_window_frequent_items(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    phi: float = SUPPORT.phi,
) -> DataFrame:
    """Find frequent items in 6-hour windows that slide every 3 hours."""
    window_config = Windows(timedelta(hours=6), timedelta(hours=3), standard.LATENESS)
    return _run_backfill(
        _arrival_stream(spark, folder, "sent_at"),
        output,
        windows.WindowFrequentItems,
        window_config,
        phi,
    )


def stream_window_outliers(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Find exact outliers in 24-hour sliding windows that start at midnight and noon."""
    window_config = Windows(timedelta(hours=24), timedelta(hours=12), standard.LATENESS)
    source = _point_stream(spark, folder, "received_at", "observed_at", "received_at")
    outliers = _run_backfill(
        source, output, windows.WindowOutliers, window_config, distance, max_neighbors
    )
    return outliers.withColumnRenamed("id", "point_id")


def stream_grid_outlier_cells(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Incrementally update the sure and uncertain outlier cells from the point stream."""
    source = _point_stream(spark, folder, "received_at")
    return _run_backfill(
        source, output, cells.GridOutlierCells, distance, max_neighbors
    )


def stream_probe_classes(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Classify a stream of probes against the stored grid of reference points."""
    probe_replay = replay(tables.read_table(spark, folder, "probe_points"), "probe_id")
    source = probe_replay.transform(tables.usable_points, "probe_id")
    reference_points = tables.points(spark, folder)
    labels = _run_backfill(
        source, output, cells.ProbeClasses, reference_points, distance, max_neighbors
    )
    return labels.withColumnRenamed("id", "probe_id")


def cell_table_merge(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    distance: float = DISTANCE,
) -> DataFrame:
    """Merge all point changes into the stored cell table in micro-batches and return the table."""
    source = replay(tables.read_changes(spark, folder), "change_id")
    return _run_backfill(
        source, output, cells.CellTableMerge, tables.points(spark, folder), distance
    )


def stream_outlier_alerts(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    distance: float = DISTANCE,
    max_neighbors: int = MAX_NEIGHBORS,
) -> DataFrame:
    """Return the points that were outliers on arrival, with the point that cleared each alert."""
    alerts = _run_backfill(
        _point_stream(spark, folder, "point_id"),
        output,
        points.OutlierAlerts,
        distance,
        max_neighbors,
    )
    return alerts.withColumnRenamed("id", "point_id")


def stream_kcenter(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    k: int = standard.NUM_CENTERS,
) -> DataFrame:
    """Select centers in a single pass over the point stream, then compute the radius over all points."""
    centers = materialize(
        _run_backfill(
            _point_stream(spark, folder, "received_at"),
            output,
            points.StreamingCenters,
            k,
        )
    )
    centers_with_count = centers.withColumn(
        "points", F.lit(tables.points(spark, folder).count()).cast("bigint")
    )
    return with_radius(
        centers_with_count, tables.read_delivered_points(spark, folder)
    ).withColumnRenamed("id", "point_id")
