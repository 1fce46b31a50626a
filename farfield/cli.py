"""Command-line interface. See ``python -m farfield --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farfield.jobs.frequent_items import find_frequent_items
from farfield.jobs.item_monitor import monitor_items
from farfield.jobs.kcenter_outliers import cluster_and_count_outliers
from farfield.jobs.outlier_detection import detect_outliers
from farfield.parameters import DEFAULT_SEED
from farfield.queries.catalog import FILE_FORMATS, get_analyses, run_analyses
from farfield.queries.standard import BLOCK_SIZE, SAMPLE_SIZE
from farfield.session import build_session
from farfield.sources.streams import read_item_stream
from farfield.sources.tables import override_table_paths

MAX_DISPLAY_ROWS = 200
ANALYSIS_SETTINGS = {
    "--distance": (float, "D: how far neighbours may be"),
    "--max-neighbors": (int, "M: most neighbours of an outlier, itself included"),
    "--k": (int, "K: centers to pick, or rows to list"),
    "--buckets": (int, "L: groups to spread the points over"),
    "--budget": (int, "points that may stay uncovered"),
    "--n": (int, "elements to read or to expect"),
    "--phi": (float, "share from which an item is frequent"),
    "--epsilon": (float, "error that an estimate may make"),
    "--delta": (float, "chance that sticky sampling may fail"),
    "--sample-size": (int, "rows to sample"),
    "--block-size": (int, "elements per reported block"),
    "--seed": (int, "seed of all random draws"),
}


def _run_text_stream_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    path: str | None,
    host: str | None,
    port: int | None,
    files_per_batch: int | None,
    **settings,
) -> DataFrame:
    stream = read_item_stream(
        spark, path, files_per_batch=files_per_batch, host=host, port=port
    )
    if host is not None and settings["every"] is None:
        settings["every"] = "0 seconds"
    return job(stream, **settings)


def _run_analysis(
    spark: SparkSession, name: str, folder: str, table: list[list[str]], **settings
) -> DataFrame:
    return run_analyses(
        spark,
        [name],
        override_table_paths(folder, dict(table)) if table else folder,
        **settings,
    )[name]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farfield", description="Outliers, centers and frequent items on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[..., DataFrame], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(run=handler)
        return subparser

    outliers_parser = add_command(
        "outliers", detect_outliers, "exact and grid outliers of x,y text files"
    )
    outliers_parser.add_argument("path", help="file, folder or pattern")
    outliers_parser.add_argument(
        "distance", type=float, help="D: how far neighbours may be"
    )
    outliers_parser.add_argument(
        "max_neighbors",
        type=int,
        help="M: most neighbours of an outlier, itself included",
    )
    outliers_parser.add_argument(
        "listed", type=int, help="K: outliers and cells to list"
    )
    outliers_parser.add_argument(
        "partitions", type=int, help="L: partitions to spread the points over"
    )

    kcenter_parser = add_command(
        "kcenter",
        cluster_and_count_outliers,
        "k-center clustering, then grid outliers at its radius",
    )
    kcenter_parser.add_argument("path", help="file, folder or pattern")
    kcenter_parser.add_argument(
        "max_neighbors",
        type=int,
        help="M: most neighbours of an outlier, itself included",
    )
    kcenter_parser.add_argument("k", type=int, help="K: number of centers")
    kcenter_parser.add_argument(
        "buckets", type=int, help="L: number of groups that each contribute K picks"
    )
    kcenter_parser.add_argument(
        "--seed", type=int, help="start each traversal at a random point"
    )
    for point_parser in (outliers_parser, kcenter_parser):
        point_parser.add_argument(
            "--strict", action="store_true", help="fail on a line that is not a point"
        )

    frequent_parser = add_command(
        "frequent",
        partial(_run_text_stream_job, find_frequent_items),
        "frequent items among the first n integers",
    )
    monitor_parser = add_command(
        "monitor",
        partial(_run_text_stream_job, monitor_items),
        "table, samples, blocks and alerts of n integers",
    )
    monitor_parser.add_argument("--sample-size", type=int, default=SAMPLE_SIZE)
    monitor_parser.add_argument("--block-size", type=int, default=BLOCK_SIZE)
    for stream_parser in (frequent_parser, monitor_parser):
        stream_parser.add_argument("n", type=int, help="elements to read")
        stream_parser.add_argument(
            "phi", type=float, help="share from which an item is frequent"
        )
        stream_parser.add_argument(
            "epsilon", type=float, help="error that sticky sampling may make"
        )
        stream_parser.add_argument(
            "delta", type=float, help="chance that sticky sampling may fail"
        )
        stream_parser.add_argument("--path", help="folder of text files")
        stream_parser.add_argument("--files-per-batch", type=int)
        stream_parser.add_argument("--host", help="TCP server to read instead of files")
        stream_parser.add_argument("--port", type=int)
        stream_parser.add_argument(
            "--every",
            help="keep waiting for input at this interval, such as '10 seconds'",
        )
        stream_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)

    analyze_parser = add_command(
        "analyze", _run_analysis, "run a ready-made analysis on a folder of tables"
    )
    analyze_parser.add_argument(
        "name",
        choices=sorted(get_analyses()),
        metavar="name",
        help="one of: %(choices)s",
    )
    analyze_parser.add_argument("folder")
    analyze_parser.add_argument(
        "--format", dest="file_format", default="parquet", choices=FILE_FORMATS
    )
    analyze_parser.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help="read a table from elsewhere",
    )
    for flag, (arg_type, help_text) in ANALYSIS_SETTINGS.items():
        analyze_parser.add_argument(
            flag, type=arg_type, default=argparse.SUPPRESS, help=help_text
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    settings = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("farfield").setLevel(logging.INFO)
    try:
        result = settings.pop("run")(
            SparkSession.getActiveSession() or build_session(), **settings
        )
    except (ValueError, FileNotFoundError) as exc:
        parser.error(str(exc))
    result.orderBy(*result.columns[:2]).show(MAX_DISPLAY_ROWS, truncate=False)
    print(
        f"At most {MAX_DISPLAY_ROWS} rows are shown. The whole result is in {settings['output']}."
    )
