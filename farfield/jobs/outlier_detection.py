"""Exact and grid-based outlier detection for points in ``x,y`` text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.jobs.reporting import RunRecord
from farfield.operators import grid
from farfield.operators.outliers import exact_outliers
from farfield.parameters import check_count, check_distance
from farfield.plans.ordering import top_rows
from farfield.plans.staging import create_literal_df, materialize
from farfield.sources.sinks import write_result
from farfield.sources.text import read_points, read_rejected


def detect_outliers(
    spark: SparkSession,
    path: str,
    output: str,
    distance: float,
    max_neighbors: int,
    listed: int,
    partitions: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Detect outliers, overwrite ``report``, ``rejected`` and ``run`` in ``output``, and return the report.

    The report columns are ``section, rank, value, x, y, i, j``. The sections ``points``, ``rejected``,
    ``exact_outliers``, ``sure_outliers`` and ``uncertain_points`` contain one count each. ``outlier``
    ranks the ``listed`` outliers with the fewest neighbors, and ``cell`` ranks the ``listed`` cells with
    the fewest points. ``partitions`` does not affect the results.
    """
    check_distance(distance)
    check_count("max_neighbors", max_neighbors)
    check_count("listed", listed)
    if partitions is not None:
        check_count("partitions", partitions, 1)
    run_record = RunRecord(
        path=path,
        distance=distance,
        max_neighbors=max_neighbors,
        listed=listed,
        partitions=partitions,
        strict=strict,
    )

    with run_record.phase("read"):
        points = read_points(
            spark, path, partitions=partitions, strict=strict, output=output
        )
    with run_record.phase("exact"):
        outliers = materialize(
            exact_outliers(points, distance, max_neighbors).drop("id")
        )
    with run_record.phase("grid"):
        cells = materialize(grid.cell_counts(points, distance))
        totals = (
            grid.cell_neighborhoods(cells).agg(*grid.grid_totals(max_neighbors)).first()
        )

    counts = [
        ("points", 0, totals.points),
        ("rejected", 0, read_rejected(spark, output).count()),
        ("exact_outliers", 0, outliers.count()),
        ("sure_outliers", 0, totals.sure_outliers),
        ("uncertain_points", 0, totals.uncertain_points),
    ]
    report = create_literal_df(spark, counts, "section string, rank int, value bigint")
    ranked_sections = {
        "outlier": top_rows(
            outliers, ["neighbors", "x", "y"], listed
        ).withColumnRenamed("neighbors", "value"),
        "cell": grid.smallest_cells(cells, listed).withColumnRenamed("size", "value"),
    }
    for section, section_df in ranked_sections.items():
        report = report.unionByName(
            section_df.withColumn("section", F.lit(section)), allowMissingColumns=True
        )
    saved_report = write_result(report.hint("rebalance"), output, "report")
    run_record.save(spark, output)
    return saved_report
