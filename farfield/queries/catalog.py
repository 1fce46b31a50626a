"""Run built-in analyses by name with caller-supplied input, settings and output directory."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from farfield.jobs.reporting import RunRecord
from farfield.parameters import (
    check_chance,
    check_count,
    check_distance,
    check_seed,
    check_share,
    check_tolerance,
)
from farfield.plans.staging import scratch_folder
from farfield.queries import clustering, files, frequent, grid, outliers, streams
from farfield.sources.sinks import write_result
from farfield.sources.tables import Folder, table_path, override_table_paths

FILE_FORMATS = ("parquet", "orc", "json", "csv")
MIN_SETTING_VALUES = {
    "max_neighbors": 0,
    "k": 1,
    "budget": 0,
    "buckets": 1,
    "n": 1,
    "sample_size": 1,
    "block_size": 1,
}
SETTING_VALIDATORS = {
    "distance": check_distance,
    "phi": partial(check_share, "phi"),
    "delta": partial(check_chance, "delta"),
    "seed": check_seed,
    **{
        name: partial(check_count, name, minimum=min_value)
        for name, min_value in MIN_SETTING_VALUES.items()
    },
}


def get_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in analyses, keyed by name."""
    return {
        name: function
        for module in (files, outliers, grid, clustering, frequent, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    } | {"configured_analysis_job": configured_analysis_job}


def run_analyses(
    spark: SparkSession,
    names: Sequence[str],
    folder: Folder,
    output: str,
    file_format: str = "parquet",
    **settings: Any,
) -> dict[str, DataFrame]:
    """Run each named analysis with the ``settings`` it accepts, and return the persisted results.

    Each writes its result to ``output/<name>``, its settings to ``output/<name>_run``, and side outputs,
    such as exports, models and rejected rows, alongside them. A rerun overwrites them all, so analyses whose
    side outputs share a name need separate directories. Unknown names, out-of-range values and settings
    that none of the analyses accepts are rejected before anything is written.
    """
    analyses = get_analyses()
    if unknown := set(names) - analyses.keys():
        raise ValueError(f"unknown analyses: {', '.join(sorted(unknown))}")
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, got {file_format!r}"
        )
    arguments_by_analysis = {
        name: _resolve_arguments(analyses[name], settings | {"output": output})
        for name in names
    }
    if unused := set(settings).difference(*arguments_by_analysis.values()):
        raise ValueError(
            f"settings that none of the analyses takes: {', '.join(sorted(unused))}"
        )

    results = {}
    for name, arguments in arguments_by_analysis.items():
        record = RunRecord(analysis=name, input=str(folder), **arguments)
        with record.phase("analysis"):
            results[name] = write_result(
                analyses[name](spark, folder, **arguments), output, name, file_format
            )
        record.save(spark, output, f"{name}_run")
    return results


def _resolve_arguments(
    analysis: Callable[..., DataFrame], settings: Mapping[str, Any]
) -> dict[str, Any]:
    """Return the validated keyword arguments for an analysis, with defaults for missing settings."""
    _, _, *optional_params = inspect.signature(analysis).parameters.values()
    arguments = {
        parameter.name: settings.get(parameter.name, parameter.default)
        for parameter in optional_params
    }
    for parameter in optional_params:
        if (
            parameter.name in SETTING_VALIDATORS
            and arguments[parameter.name] is not parameter.default
        ):
            SETTING_VALIDATORS[parameter.name](arguments[parameter.name])
    if "epsilon" in arguments:
        check_tolerance(arguments["phi"], arguments["epsilon"])
    return arguments


def configured_analysis_job(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    distance: float = 4.005,
    max_neighbors: int = 6,
    k: int = 12,
    phi: float = 0.0007,
) -> DataFrame:
    """Run four analyses on ``island_points`` and the item stream, and read the outputs as ``analysis, id, value``."""
    output = output or scratch_folder(spark, "analyses")
    input_tables = override_table_paths(
        folder, {"plane_points": table_path(folder, "island_points")}
    )
    columns = {
        "neighbor_counts": ("point_id", "neighbors"),
        "outlier_free_export": ("point_id", "NULL"),
        "farthest_first_centers": ("point_id", "rank"),
        "frequent_items": ("item", "freq"),
    }
    settings = {
        "distance": distance,
        "max_neighbors": max_neighbors,
        "k": k,
        "phi": phi,
    }
    results = run_analyses(spark, list(columns), input_tables, output, **settings)
    results["outlier_free_export"] = spark.read.schema("point_id bigint").parquet(
        f"{output}/kept"
    )
    result_dfs = (
        results[name].selectExpr(
            f"'{name}' AS analysis", f"{key} AS id", f"bigint({value}) AS value"
        )
        for name, (key, value) in columns.items()
    )
    return reduce(DataFrame.union, result_dfs)
