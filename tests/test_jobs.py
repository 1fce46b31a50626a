"""End-to-end tests for the jobs and CLI: outputs, overwrite behaviour and input validation."""

import json

import pytest
from pyspark.errors import PySparkException

from farfield import cli
from farfield.jobs.kcenter_outliers import cluster_and_count_outliers
from farfield.jobs.outlier_detection import detect_outliers
from farfield.jobs.point_files import export_without_outliers
from farfield.jobs.run_queues import run_outlier_requests
from farfield.operators import outliers as outlier_operators
from farfield.plans.staging import create_literal_df
from farfield.queries import catalog, files, frequent, outliers, streams
from farfield.queries.shared_sql import POINTS, VECTORS
from farfield.sources import text
from farfield.sources.sinks import write_result
from farfield.sources.tables import SCHEMAS
from tests.datasets import Dataset, write_awkward_tables
from tests.support import (
    create_points_df,
    collect_sorted_rows,
    shuffles,
    create_vectors_df,
    without_auto_broadcast,
)

GOOD_LINES = "0.25,0.25\n0.5,0.5\r\n 0.5 , .5\n1.5,0.5\n3.5,0.5\n-1.5,0.5\n10.5,10.5\n-8.5,-5e-1\n"
# Synthetic malformed lines.
BAD_LINES = "x,y\n\n1,2,3\nNaN,1"


@pytest.fixture
def path(tmp_path):
    input_dir = tmp_path / "input"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(GOOD_LINES)
    (input_dir / "bad.csv").write_text(BAD_LINES)
    return str(input_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_awkward_tables(tables_dir)
    return Dataset(tables_dir)


def test_outlier_job_quarantines_bad_lines_records_run_and_overwrites_output(
    spark, path, output
):
    first_result = collect_sorted_rows(
        detect_outliers(spark, path, output, 8**0.5, 3, 2, partitions=1)
    )
    assert (
        collect_sorted_rows(
            detect_outliers(spark, path, output, 8**0.5, 3, 2, partitions=20)
        )
        == first_result
    )
    assert first_result == [
        ("cell", 1, 1, None, None, -9, -1),
        ("cell", 2, 1, None, None, -2, 0),
        ("exact_outliers", 0, 3, None, None, None, None),
        ("outlier", 1, 1, -8.5, -0.5, None, None),
        ("outlier", 2, 1, 10.5, 10.5, None, None),
        ("points", 0, 8, None, None, None, None),
        ("rejected", 0, 4, None, None, None, None),
        ("sure_outliers", 0, 2, None, None, None, None),
        ("uncertain_points", 0, 2, None, None, None, None),
    ]
    assert collect_sorted_rows(text.read_rejected(spark, output)) == [
        ("bad.csv", "", "blank"),
        ("bad.csv", "1,2,3", "field_count"),
        ("bad.csv", "NaN,1", "out_of_range"),
        ("bad.csv", "x,y", "not_a_number"),
    ]
    [run] = spark.read.json(f"{output}/run").collect()
    assert (run.path, run.partitions) == (path, 20) and min(
        run.exact_seconds, run.grid_seconds
    ) > 0


def test_clustering_job_handles_empty_buckets(spark, path, output):
    cluster_and_count_outliers(spark, path, output, 3, 5, 2)
    report_df = cluster_and_count_outliers(spark, path, output, 3, 3, 100)
    assert collect_sorted_rows(spark.read.parquet(f"{output}/centers")) == [
        (1, 0.25, 0.25),
        (2, 10.5, 10.5),
        (3, -8.5, -0.5),
    ]
    assert set(collect_sorted_rows(report_df, "points", "radius", "sure_outliers")) == {
        (8, (3.25**2 + 0.25**2) ** 0.5, 2)
    }
    timing_columns = {
        f"{phase}_seconds" for phase in ("coreset", "centers", "radius", "grid")
    }
    assert timing_columns <= set(spark.read.json(f"{output}/run").columns)


@pytest.mark.parametrize("job", [detect_outliers, cluster_and_count_outliers])
def test_point_jobs_reject_invalid_input(spark, path, output, job):
    settings = (1.0, 1, 1, 1) if job is detect_outliers else (1, 1, 1)
    with pytest.raises(FileNotFoundError, match="does not exist"):
        job(spark, f"{path}/missing", output, *settings)
    with pytest.raises(ValueError, match="at least 1"):
        job(spark, path, output, *settings[:-1], 0)
    with pytest.raises(text.RejectedLineError, match="bad.csv"):
        job(spark, path, output, *settings, strict=True)


def test_ingest_accepts_or_rejects_each_line_exactly_once(spark, tables, output):
    files.point_file_ingest(spark, tables.folder, output)
    accepted = collect_sorted_rows(
        files.point_file_ingest(spark, tables.folder, output), "line_id"
    )
    rejected = collect_sorted_rows(
        spark.read.parquet(f"{output}/rejected"), "line_id", "line"
    )
    lines_by_id = dict(tables.rows("SELECT line_id, line FROM point_lines"))
    assert sorted(row[0] for row in accepted + rejected) == sorted(lines_by_id)
    assert all(lines_by_id[line_id] == line for line_id, line in rejected)


def test_strict_ingest_fails_on_malformed_line_and_writes_no_points(
    spark, tables, tmp_path
):
    with pytest.raises(text.RejectedLineError):
        files.point_file_ingest(spark, tables.folder, str(tmp_path), strict=True)
    assert not (tmp_path / "points").exists()


def test_vector_export_quarantines_invalid_vectors(spark, tables, output):
    files.vector_file_round_trip(spark, tables.folder, output)
    invalid_ids = tables.rows(
        f"SELECT vector_id FROM vector_points EXCEPT SELECT id FROM {VECTORS} ORDER BY 1"
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{output}/rejected"), "id")
        == invalid_ids
        != []
    )


def test_window_outliers_write_late_points_to_side_output(spark, tables, output):
    streams.stream_window_outliers(spark, tables.folder, output)
    late_ids = tables.rows(
        f"SELECT id FROM {POINTS} WHERE received_at > observed_at + INTERVAL 1 HOUR ORDER BY id"
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{output}/late")
            .filter("reason = 'late'")
            .select("id")
            .distinct()
        )
        == late_ids
        != []
    )


def test_request_with_large_limit_adds_no_join_pairs_to_other_requests(
    spark, output, monkeypatch
):
    joined_dfs = []
    tile_join = outlier_operators.tile_join
    monkeypatch.setattr(
        outlier_operators,
        "tile_join",
        lambda *args: joined_dfs.append(tile_join(*args)) or joined_dfs[-1],
    )
    points_df = spark.range(600).selectExpr(
        "id", "id % 2 AS set_id", "double(id) AS x", "0D AS y"
    )
    runs_df = create_literal_df(
        spark,
        [(1, 0, 1e6, 10, 5, 1), (2, 1, 2.0, 10**6, 10**9, 1)],
        SCHEMAS["outlier_runs"],
    )
    assert collect_sorted_rows(
        run_outlier_requests(runs_df, points_df, output), "run_id", "exact_outliers"
    ) == [(1, 0), (2, 300)]
    assert [pairs_df.count() for pairs_df in joined_dfs] == [0]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/outliers"), "rank", "id")[
        :3
    ] == [(1, 1), (2, 599), (3, 3)]


@pytest.mark.parametrize(
    ("name", "settings", "complaint"),
    [
        ("no_such_analysis", {}, "unknown analyses"),
        ("exact_outliers", {"distance": -1.0}, "distance must"),
        ("sticky_counts", {"phi": 0.001}, "epsilon must"),
        ("stream_sticky", {"n": 0}, "n must"),
        ("kcenter_centers", {"k": 0}, "k must"),
        ("exact_outliers", {"phi": 0.5}, "none of the analyses"),
    ],
)
def test_invalid_names_and_settings_are_rejected_before_writing_output(
    spark, tables, tmp_path, name, settings, complaint
):
    with pytest.raises(ValueError, match=complaint):
        catalog.run_analyses(
            spark, ["point_count", name], tables.folder, str(tmp_path), **settings
        )
    assert not list(tmp_path.iterdir())


def test_analyze_forwards_input_settings_and_output_arguments(spark, tables, tmp_path):
    source_args = [
        "nowhere",
        "--table",
        "plane_points",
        f"{tables.folder}/island_points.parquet",
    ]
    cli.main(
        [
            "analyze",
            "outlier_free_export",
            *source_args,
            "--max-neighbors",
            "0",
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/kept").count() == len(
        tables.rows(POINTS.replace("plane_", "island_"))
    )
    [run] = spark.read.json(f"{tmp_path}/outlier_free_export_run").collect()
    assert (run.distance, run.max_neighbors) == (5.005, 0) and (
        tmp_path / "outlier_free_export"
    ).is_dir()


def test_export_writes_every_point_once_with_all_its_columns(spark, tables, output):
    for _ in range(2):
        files.outlier_free_export(spark, tables.folder, output)
    columns = ["point_id", "set_id", "observed_at", "received_at"]
    stored = [
        collect_sorted_rows(spark.read.parquet(f"{output}/{name}"), *columns)
        for name in ("kept", "outlier", "unusable")
    ]
    assert sorted(sum(stored, [])) == sorted(
        tables.rows(f"SELECT DISTINCT {', '.join(columns)} FROM plane_points")
    )


def test_export_shuffles_full_rows_only_by_id_and_by_day(spark, tmp_path, output):
    note_expr = "array_join(transform(sequence(1, 100), part -> md5(concat(id, ':', part))), '') AS note"
    columns = [
        "id AS point_id",
        "double(id * id) AS x",
        "0D AS y",
        "timestamp_ntz'2024-01-01' AS received_at",
        note_expr,
    ]
    input_df = write_result(
        without_auto_broadcast(spark).range(500).selectExpr(*columns),
        str(tmp_path),
        "rows",
    )
    with shuffles(spark) as shuffle_metrics:
        summary_df = export_without_outliers(input_df, output, 900.0, 1)
    assert collect_sorted_rows(summary_df, "destination", "row_count") == [
        ("kept", 451),
        ("outlier", 49),
    ]
    assert shuffle_metrics.bytes < 2.5 * 500 * 3200


def test_run_queues_write_detail_rows_for_each_accepted_run(spark, tables, output):
    def count_rows_per_run(table_name):
        return dict(
            collect_sorted_rows(
                spark.read.parquet(f"{output}/{table_name}").groupBy("run_id").count()
            )
        )

    outlier_counts = dict(
        collect_sorted_rows(
            outliers.outlier_run_batch(spark, tables.folder, output),
            "run_id",
            "exact_outliers",
        )
    )
    assert count_rows_per_run("outliers") == {1: 5, 2: outlier_counts[2], 4: 3}
    assert count_rows_per_run("cells").items() > {1: 5, 4: 3, 6: 1}.items()
    item_counts = collect_sorted_rows(
        frequent.frequent_run_batch(spark, tables.folder, output),
        "run_id",
        "frequent_items",
    )
    assert count_rows_per_run("frequent_items") == {
        run_id: count for run_id, count in item_counts if count
    }


def test_vectors_of_any_dimension_round_trip_losslessly_through_text(spark, output):
    vectors_df = create_vectors_df(
        spark, [[0.1 + 0.2, -5e-324, 1e9], [1 / 3, 2e-308, -123456789.123456789]]
    )
    assert collect_sorted_rows(
        text.read_vectors(spark, text.write_vectors(vectors_df, output, "v"), 3)
    ) == collect_sorted_rows(vectors_df)
    assert collect_sorted_rows(
        text.read_points(spark, f"{output}/v", dims=4), "coords"
    )[0] == (
        [0.0, 0.1 + 0.2, -5e-324, 1e9],
    )


@pytest.mark.parametrize(
    "line", ["1", "1,2", "1,2,3,4", "1,2,", "1,NaN,2", "1,2,Infinity", "one,2,3", ""]
)
def test_read_vectors_fails_on_malformed_line_even_when_only_counting(
    spark, tmp_path, line
):
    (tmp_path / "vectors.txt").write_text(f"0,1,2\n{line}\n")
    with pytest.raises(PySparkException, match="vectors.txt"):
        text.read_vectors(spark, str(tmp_path), 2).count()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_write_result_overwrites_only_target_table(spark, tmp_path, file_format):
    (tmp_path / "notes.txt").write_text("keep me")
    write_result(
        create_points_df(spark, [(9, 9)] * 3), str(tmp_path), "points", file_format
    )
    stored_df = write_result(
        create_points_df(spark, [(0.1, -2)]), str(tmp_path), "points", file_format
    )
    assert collect_sorted_rows(stored_df) == [(0, 0.1, -2)]
    assert (tmp_path / "notes.txt").exists()


def test_command_line(spark, path, tables, tmp_path, capsys):
    def run_cli(*args):
        cli.main([*map(str, args), "--output", str(tmp_path / args[0])])
        return capsys.readouterr().out

    assert "sure_outliers" in run_cli("outliers", path, 2.5, 3, 2, 4)
    assert "radius" in run_cli(
        "kcenter", f"{path}/good.csv", 3, 2, 4, "--strict", "--seed", 1
    )
    assert "points" in run_cli(
        "analyze", "point_count", tables.folder, "--format", "csv"
    )
    assert f"The whole result is in {tmp_path / 'analyze'}" in run_cli(
        "analyze", "first_n_elements", tables.folder
    )
    (tmp_path / "items").mkdir()
    (tmp_path / "items" / "a.txt").write_text("7\n3\n7\n5\n7\n3\n9\n7\n3\n-1\n5\n5\n")
    assert "sticky" in run_cli(
        "frequent", 10, 0.3, 0.1, 0.1, "--path", tmp_path / "items"
    )
    [report_path] = (tmp_path / "frequent" / "report").glob("*.json")
    exact, reservoir, sticky = map(json.loads, report_path.read_text().splitlines())
    assert (
        exact["items"]
        == sticky["items"]
        == [{"item": 3, "mark": "+"}, {"item": 7, "mark": "+"}]
    )
    assert (exact["structure_size"], reservoir["structure_size"]) == (5, 4)
    assert (reservoir["elements_seen"], reservoir["phi"]) == (10, 0.3)
    run_cli(
        "monitor",
        10,
        0.3,
        0.1,
        0.1,
        "--path",
        tmp_path / "items",
        "--sample-size",
        2,
        "--block-size",
        5,
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/monitor/alerts"), "item", "alert_seq"
    ) == [(3, 9), (7, 5)]
    with pytest.raises(SystemExit):
        run_cli("frequent", 10, 0.3, 0.4, 0.1, "--path", tmp_path / "items")
