"""Verify that streaming results are unaffected by batch boundaries, failures and restarts."""

import os
import re
import shutil
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema

from farfield.operators import frequency, sticky
from farfield.parameters import Support, Windows
from farfield.plans.staging import create_literal_df
from farfield.sources.streams import ORIGIN_SCHEMA, read_item_stream, replay_item_text
from farfield.streaming import cells, items, monitor, points, samplers, state, windows
from farfield.streaming.base import OutOfOrderError
from tests.support import (
    create_elements_df,
    get_executed_plan,
    pairwise_distances,
    create_points_df,
    collect_sorted_rows,
    get_selected_param_values,
    reference_farthest_first,
    run_concurrently,
)

HOUR = timedelta(hours=1)
WINDOWS = Windows(6 * HOUR, 3 * HOUR, HOUR)
MIDNIGHT = datetime(2025, 3, 9)
SIZE = 600


@pytest.fixture(scope="module")
def recording():
    """Return synthetic rows containing the columns of every stream type."""
    rng = np.random.default_rng(9)
    arrival_times = [MIDNIGHT + i * HOUR / 20 for i in range(SIZE)]
    event_times = [
        time - HOUR * delay
        for time, delay in zip(arrival_times, rng.uniform(-0.5, 1.2, SIZE), strict=True)
    ]
    values = [
        None if i % 41 == 0 else int(value)
        for i, value in enumerate(rng.zipf(1.4, SIZE) % 1000)
    ]
    id_cols = {name: np.arange(SIZE) * 3 for name in ("seq", "id", "change_id")}
    time_cols = {
        "received_at": arrival_times,
        "sent_at": event_times,
        "observed_at": event_times,
        "changed_at": event_times,
    }
    coordinate_cols = {axis: rng.normal(0, 15, SIZE).round() for axis in "xy"}
    payload_cols = {
        "item": values,
        "line": list(map(str, values)),
        "is_deleted": rng.random(SIZE) < 0.3,
    }
    return pa.table(id_cols | time_cols | coordinate_cols | payload_cols)


class BatchInputDirectory:
    """A streaming source directory that receives one file per micro-batch."""

    def __init__(self, folder):
        self.folder = folder
        folder.mkdir()

    def deliver(self, content):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{99 - file_index}"
        if isinstance(content, str):
            path.write_text(content)
        else:
            pq.write_table(content, path)
        os.utime(path, (1e9 + file_index, 1e9 + file_index))

    def stream(self, spark, schema):
        reader = spark.readStream.schema(
            from_arrow_schema(schema, prefer_timestamp_ntz=True)
        )
        return reader.option("maxFilesPerTrigger", 1).parquet(str(self.folder))


def inject_failure_after(job, method_name):
    original = getattr(job, method_name)

    def call_then_fail(*args):
        original(*args)
        raise RuntimeError("made-up failure")

    setattr(job, method_name, call_then_fail)
    return job


def base(spark):
    return create_points_df(spark, [(i % 11, i % 7) for i in range(200)])


JOBS = {
    "ingest": (False, lambda spark, folder: items.ItemIngest(spark, folder)),
    "counts": (False, lambda spark, folder: items.ItemCounts(spark, folder)),
    "blocks": (
        False,
        lambda spark, folder: items.BlockFrequentItems(spark, folder, 170, 0.05),
    ),
    "item_alerts": (
        False,
        lambda spark, folder: items.FrequentAlerts(spark, folder, SIZE, 0.02),
    ),
    "sticky": (False, lambda spark, folder: samplers.StickyTable(spark, folder, 0.1)),
    "reservoir": (True, lambda spark, folder: samplers.Reservoir(spark, folder, 50)),
    "item_windows": (
        True,
        lambda spark, folder: windows.WindowFrequentItems(spark, folder, WINDOWS, 0.05),
    ),
    "point_windows": (
        True,
        lambda spark, folder: windows.WindowOutliers(spark, folder, WINDOWS, 5.0, 3),
    ),
    "flagged_cells": (
        True,
        lambda spark, folder: cells.GridOutlierCells(spark, folder, 5.0, 3),
    ),
    "probes": (
        True,
        lambda spark, folder: cells.ProbeClasses(spark, folder, base(spark), 5.0, 3),
    ),
    "merge": (
        True,
        lambda spark, folder: cells.CellTableMerge(spark, folder, base(spark), 5.0),
    ),
    "point_alerts": (
        True,
        lambda spark, folder: points.OutlierAlerts(spark, folder, 5.0, 3),
    ),
    "centers": (True, lambda spark, folder: points.StreamingCenters(spark, folder, 5)),
}


def fail_and_resume(spark, tmp_path, recording, job_name):
    """Return a job's result after recovering from two failures, and the expected single-batch result."""
    accepts_redeliveries, create_job = JOBS[job_name]
    single_batch_job = create_job(spark, str(tmp_path / "at-once"))
    input_df = spark.createDataFrame(
        recording, from_arrow_schema(recording.schema, prefer_timestamp_ntz=True)
    )
    single_batch_job.apply(single_batch_job.prepare(input_df), 0)
    expected = collect_sorted_rows(single_batch_job.result())

    input_dir = BatchInputDirectory(tmp_path / "inbox")
    folder = str(tmp_path / "resumed")
    input_dir.deliver(recording[:250])
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        inject_failure_after(create_job(spark, folder), "apply").run(
            input_dir.stream(spark, recording.schema)
        )
    input_dir.deliver(recording[50 if accepts_redeliveries else 250 :])
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        inject_failure_after(create_job(spark, folder), "step").run(
            input_dir.stream(spark, recording.schema)
        )
    return (
        collect_sorted_rows(
            create_job(spark, folder).run(input_dir.stream(spark, recording.schema))
        ),
        expected,
    )


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory, recording):
    job_names = get_selected_param_values(
        request, test_failures_before_and_after_a_commit_lose_and_repeat_nothing, "name"
    )
    folders = {name: tmp_path_factory.mktemp(name) for name in job_names}
    return run_concurrently(
        lambda name: fail_and_resume(spark, folders[name], recording, name), job_names
    )


@pytest.mark.parametrize("name", JOBS)
def test_failures_before_and_after_a_commit_lose_and_repeat_nothing(resumed, name):
    actual, expected = resumed[name].result()
    assert actual == expected != []


def test_method_comparison_resumes_and_stops_mid_batch(spark, tmp_path, recording):
    lines = [f"{line}\n" for line in recording["line"].to_pylist()]
    support = Support(0.1, 0.09, 0.5)

    def run_job(input_dir, folder, every=None):
        job = samplers.FrequencyMethodComparison(
            spark, str(tmp_path / folder), 400, support, seed=1
        )
        report = job.run(
            read_item_stream(spark, str(input_dir.folder), files_per_batch=3), every
        )
        return job, [
            collect_sorted_rows(df)
            for df in (*report, job.state.read("sticky"), job.state.read("sample"))
        ]

    single_file_dir = BatchInputDirectory(tmp_path / "whole")
    multi_file_dir = BatchInputDirectory(tmp_path / "pieces")
    single_file_dir.deliver("".join(lines))
    multi_file_dir.deliver("".join(lines[:100]))
    job, _ = run_job(multi_file_dir, "resumed")
    assert (job.seen, collect_sorted_rows(job.state.read("rejected"), "line")) == (
        97,
        [("None",)] * 3,
    )
    for start, stop in [
        (100, 110),
        (110, 300),
        (300, 350),
        (350, 360),
        (360, 500),
        (500, 550),
        (550, 600),
    ]:
        multi_file_dir.deliver("".join(lines[start:stop]))
    job, tables = run_job(multi_file_dir, "resumed", every="1 second")
    assert job.seen == 400 and tables == run_job(single_file_dir, "at-once")[1]

    prefix_counts_df = frequency.count_elements(
        create_elements_df(
            spark, recording["item"].drop_null().to_pylist()[:400], first_seq=1
        )
    )
    assert tables[2] == collect_sorted_rows(
        sticky.sticky_counts(prefix_counts_df, support.sticky_rate(400), seed=1).drop(
            "true_freq"
        )
    )


def test_preserves_line_order_across_file_splits_and_within_single_origin(
    spark, tmp_path
):
    def collect_counted_items(name, feed_job):
        job = samplers.FrequencyMethodComparison(
            spark, str(tmp_path / name), 700, Support(0.1, 0.09, 0.5)
        )
        feed_job(job)
        return collect_sorted_rows(job.state.read("counts"), "item")

    session = spark.newSession()
    input_dir = BatchInputDirectory(tmp_path / "inbox")
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    for values in (range(40), range(40, 900), range(900, 1000)):
        input_dir.deliver("".join(f"{value}\n" for value in values))
    origin_expr = f"CAST((0, 'feed', 0) AS {ORIGIN_SCHEMA}) AS origin"
    single_origin_df = spark.range(0, 1000, numPartitions=1).selectExpr(
        origin_expr, "string(id) AS line", "id AS item"
    )
    expected = [(value,) for value in range(700)]
    assert (
        collect_counted_items(
            "files",
            lambda job: job.run(read_item_stream(session, str(input_dir.folder))),
        )
        == expected
    )
    assert (
        collect_counted_items("one-origin", lambda job: job.apply(single_origin_df, 0))
        == expected
    )


def test_item_monitor_matches_standalone_jobs_on_raw_text_after_restart(
    spark, tmp_path, recording
):
    lines = [f"{line}\n" for line in recording["line"].to_pylist()]
    values = recording["item"].drop_null().to_pylist()
    input_dir = BatchInputDirectory(tmp_path / "inbox")
    n = len(values)
    support = Support(0.05, 0.04, 0.5)

    def create_monitor(folder):
        return monitor.ItemMonitor(
            spark,
            str(tmp_path / folder),
            n,
            support,
            sample_size=50,
            block_size=170,
            seed=3,
        )

    def read_stream():
        return read_item_stream(spark, str(input_dir.folder), files_per_batch=1)

    input_dir.deliver("".join(lines[:250]))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        inject_failure_after(create_monitor("together"), "step").run(read_stream())
    input_dir.deliver("".join(lines[250:]))
    monitor_results = create_monitor("together").run(read_stream())
    reference_monitor = create_monitor("numbered")
    reference_monitor.apply(create_elements_df(spark, values, first_seq=1), 0)
    for name, standalone_job in create_monitor("alone").views.items():
        assert (
            collect_sorted_rows(standalone_job.run(read_stream()))
            == collect_sorted_rows(monitor_results[name])
            == collect_sorted_rows(reference_monitor.result()[name])
            != []
        )
    assert collect_sorted_rows(monitor_results["elements"]) == list(
        enumerate(values, 1)
    )
    assert collect_sorted_rows(monitor_results["rejected"], "line") == [("None",)] * (
        SIZE - n
    )


def test_text_replay_preserves_order_regardless_of_file_mtime(spark, tmp_path):
    source = replay_item_text(
        spark.range(0, 900, numPartitions=4).selectExpr(
            "id AS seq", "string(id) AS line"
        )
    )
    for file_index, path in enumerate(
        sorted(Path(urlsplit(source.folder).path).glob("waiting/*/part-*"))
    ):
        os.utime(path, (1e9 - file_index, 1e9 - file_index))
    job = items.ItemIngest(spark, str(tmp_path))
    assert collect_sorted_rows(job.run(source)) == list(enumerate(range(900), 1)) and (
        file_index,
        job.state.batch_id,
    ) == (11, 2)


def test_input_is_parsed_once_and_exact_counts_are_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "COMPACT_AFTER", 2)
    job = samplers.FrequencyMethodComparison(
        spark, str(tmp_path), 1000, Support(0.1, 0.09, 0.5)
    )
    parsed_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            parsed_row_count.add(len(batch))
            yield batch

    input_df = spark.range(0, 50, numPartitions=1).mapInArrow(count_rows, "id bigint")
    for batch_id in range(4):
        job.apply(
            input_df.selectExpr(
                f"CAST((0, 'feed', 0) AS {ORIGIN_SCHEMA}) AS origin",
                "'' AS line",
                "id AS item",
            ),
            batch_id,
        )
    assert parsed_row_count.value == 200 and collect_sorted_rows(
        job.state.read("counts")
    ) == [(item, 4) for item in range(50)]
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2 * 50


def test_rejects_missing_columns_and_mismatched_checkpoint(spark, tmp_path):
    with pytest.raises(ValueError, match="seq or origin"):
        items.ItemIngest(spark, str(tmp_path / "unordered")).apply(
            create_elements_df(spark, [7]).drop("seq"), 0
        )
    with pytest.raises(ValueError, match=r"lack the columns \['freq'\]"):
        items.ItemCounts(spark, str(tmp_path / "uncounted")).apply(
            create_elements_df(spark, [7]), 0
        )

    input_dir = BatchInputDirectory(tmp_path / "inbox")
    folder = tmp_path / "job"
    input_dir.deliver("7\n")
    items.ItemIngest(spark, str(folder)).run(
        read_item_stream(spark, str(input_dir.folder))
    )
    shutil.copytree(
        folder, tmp_path / "tables-only", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(ValueError, match="not written under the checkpoint"):
        items.ItemIngest(spark, str(tmp_path / "tables-only")).run(
            read_item_stream(spark, str(input_dir.folder))
        )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("flagged_cells", "cells"),
        ("probes", "grid"),
        ("merge", "cells"),
        ("point_alerts", "points"),
    ],
)
def test_spatially_local_batch_scans_one_state_partition(
    spark, tmp_path, monkeypatch, name, table
):
    scattered_df = create_points_df(spark, [(1e5 * i + 3000, 3000) for i in range(40)])
    folder = str(tmp_path)
    job = {
        "flagged_cells": lambda: cells.GridOutlierCells(spark, folder, 5.0, 3, parts=6),
        "probes": lambda: cells.ProbeClasses(
            spark, folder, scattered_df, 5.0, 3, parts=6
        ),
        "merge": lambda: cells.CellTableMerge(
            spark, folder, scattered_df, 5.0, parts=6
        ),
        "point_alerts": lambda: points.OutlierAlerts(spark, folder, 5.0, 3, parts=6),
    }[name]()
    if not job.state.has_committed(state.INITIAL_LOAD):
        job.apply(job.prepare(scattered_df), 0)
    scan_calls, original_scan = [], job.state._scan
    monkeypatch.setattr(
        job.state,
        "_scan",
        lambda name, parts: scan_calls.append((name, len(parts)))
        or original_scan(name, parts),
    )
    change_exprs = [
        "id AS change_id",
        "localtimestamp() AS changed_at",
        "false AS is_deleted",
    ]
    job.apply(
        job.prepare(
            create_points_df(spark, [(3010, 3010)], first_id=100).selectExpr(
                "*", *change_exprs
            )
        ),
        1,
    )
    assert {
        num_partitions
        for table_name, num_partitions in scan_calls
        if table_name == table
    } == {1}
    assert (
        len(
            {
                partition_dir.name
                for partition_dir in tmp_path.glob(f"{table}/batch=*/part=*")
            }
        )
        == 6
    )


def test_small_batches_write_only_affected_partitions_and_match_full_rebuild(
    spark, tmp_path
):
    schema = "key bigint, value bigint"
    expected = dict.fromkeys(range(0, 4000, 50), -1)
    tables = {"values": state.Table(schema, keys=("key",), locality="key div 100")}
    job_state = state.JobState(spark, str(tmp_path), tables, {}, parts=4)
    for batch_id in range(state.COMPACT_AFTER + 3):
        rows = [(batch_id % 5, batch_id)] if batch_id else list(expected.items())
        with job_state.batch(batch_id):
            job_state.add("values", create_literal_df(spark, rows, schema))
        expected |= dict(rows)
    assert collect_sorted_rows(job_state.read("values")) == sorted(expected.items())
    assert sorted(
        partition_dir.parent.name for partition_dir in tmp_path.glob("values/*/part=*")
    ) == [f"batch={batch_id}" for batch_id in (0, 0, 0, 16, 17, 18)]
    matched_df = job_state.read(
        "values", matching=create_literal_df(spark, [(3,)], "key bigint")
    )
    assert collect_sorted_rows(matched_df) == [(3, 18)]
    assert re.search(
        r"PartitionFilters: \[[^]]*part#\d+ = ", get_executed_plan(matched_df)
    )


def test_heavy_hitters_summary_stays_bounded_and_detects_newly_frequent_item(
    spark, tmp_path
):
    job = samplers.HeavyHitters(spark, str(tmp_path), phi=0.2, epsilon=0.1)
    for batch_id, batch in enumerate(
        [range(100, 200), [*range(200, 295), *[7] * 5], [*range(300, 340), *[7] * 60]]
    ):
        job.apply(create_elements_df(spark, batch), batch_id)
        assert job.state.read("summary").count() <= 10
    [(item, estimate, n)] = collect_sorted_rows(
        samplers.HeavyHitters(spark, str(tmp_path), phi=0.2, epsilon=0.1).result()
    )
    assert (item, n) == (7, 300) and 65 - 30 <= estimate <= 65


def test_coreset_stays_bounded_as_point_spread_grows(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(10)
    job = points.StreamingCenters(spark, str(tmp_path), 2)
    batches = [
        1e8 + rng.uniform(-spread, spread, (4000, 2)) for spread in (1e-4, 1, 1.2, 1e4)
    ]
    for batch_id, coordinates in enumerate(batches):
        job.apply(
            create_points_df(spark, coordinates, first_id=4000 * batch_id), batch_id
        )
        seen_points = np.concatenate(batches[: batch_id + 1])
        assert job.state.read("coreset").count() <= 2 * 49
        radius = (
            pairwise_distances(seen_points, collect_sorted_rows(job.result(), "x", "y"))
            .min(axis=1)
            .max()
        )
        assert radius <= 3 * reference_farthest_first(seen_points, 2)[1][-1] / 2

    monkeypatch.setattr(points, "CORESETS_PER_TASK", 2)
    single_batch_job = points.StreamingCenters(spark, str(tmp_path / "at-once"), 2)
    single_batch_job.apply(create_points_df(spark, seen_points).repartition(9), 0)
    assert collect_sorted_rows(
        single_batch_job.state.read("coreset")
    ) == collect_sorted_rows(job.state.read("coreset"))


def test_windows_close_by_arrival_time_and_account_for_every_row(spark, tmp_path):
    job = windows.WindowFrequentItems(spark, str(tmp_path), WINDOWS, 0.5)
    batches = [
        [(1, 1, 2), (2, 500, 2), (3, 0.5, 2), (4, None, 2)],
        [(5, 2.9, 3.9)],
        [(6, 4, 4)],
        [(7, 2, 2.5)],
    ]
    for batch_id, batch in enumerate(batches):
        rows = [
            (
                seq,
                7,
                sent_hour and MIDNIGHT + sent_hour * HOUR,
                MIDNIGHT + received_hour * HOUR,
            )
            for seq, sent_hour, received_hour in batch
        ]
        job.apply(
            create_literal_df(
                spark, rows, f"{job.row_schema}, received_at timestamp_ntz"
            ),
            batch_id,
        )
        assert job.state.read("report").count() == (batch_id >= 2)
    assert collect_sorted_rows(job.state.read("late"), "seq", "reason") == [
        (3, "late"),
        (4, "no_time"),
        (7, "window_closed"),
    ]
    counts = {
        (start - MIDNIGHT) / HOUR: freq
        for start, freq in collect_sorted_rows(job.result(), "window_start", "freq")
    }
    assert counts == {-3: 2, 0: 4, 3: 1, 495: 1, 498: 1}


def test_order_dependent_jobs_reject_out_of_order_rows(spark, tmp_path):
    sticky_job = samplers.StickyTable(spark, str(tmp_path / "sticky"), 1.0)
    sticky_job.apply(create_elements_df(spark, [7, 7]), 0)
    with pytest.raises(OutOfOrderError):
        sticky_job.apply(create_elements_df(spark, [7]), 1)
    assert collect_sorted_rows(sticky_job.result()) == [(7, 0, 2)]
    alerts_job = points.OutlierAlerts(spark, str(tmp_path / "alerts"), 1.0, 1)
    alerts_job.apply(create_points_df(spark, [(0, 0)], first_id=5), 0)
    with pytest.raises(OutOfOrderError):
        alerts_job.apply(create_points_df(spark, [(0, 0)], first_id=4), 1)


def test_job_cannot_resume_with_different_settings(spark, tmp_path):
    samplers.Reservoir(spark, str(tmp_path), 5, seed=1).apply(
        create_elements_df(spark, [7]), 0
    )
    with pytest.raises(ValueError, match="was written with"):
        samplers.Reservoir(spark, str(tmp_path), 5, seed=2)


def test_upsert_compaction_removes_only_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "COMPACT_AFTER", 3)
    tables = {"values": state.Table("key bigint, value bigint", keys=("key",))}
    expected = {}
    for batch_ids in (range(1), range(1, 8)):
        job_state = state.JobState(spark, str(tmp_path), tables, {})
        for batch_id in batch_ids:
            changes = [
                (batch_id % 4, batch_id, False),
                ((batch_id + 2) % 4, None, True),
                (10 + batch_id, None, False),
            ]
            with job_state.batch(batch_id):
                job_state.add(
                    "values",
                    create_literal_df(
                        spark, changes, "key bigint, value bigint, is_removed boolean"
                    ),
                )
            expected |= {batch_id % 4: batch_id, 10 + batch_id: None}
            expected.pop((batch_id + 2) % 4, None)
            assert collect_sorted_rows(job_state.read("values")) == sorted(
                expected.items()
            )
    assert sorted(batch_dir.name for batch_dir in (tmp_path / "values").iterdir()) == [
        "batch=0",
        "batch=6",
        "batch=7",
    ]


@pytest.mark.parametrize(
    "source",
    [{}, {"host": "feed"}, {"port": 9}, {"path": ".", "host": "feed", "port": 9}],
)
def test_stream_requires_exactly_one_source(spark, source):
    with pytest.raises(ValueError, match="either a path"):
        read_item_stream(spark, **source)
