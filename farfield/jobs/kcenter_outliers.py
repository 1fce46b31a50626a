"""Cluster the points in ``x,y`` text files, then count grid outliers at the clustering radius."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.jobs.reporting import RunRecord
from farfield.operators import kcenter
from farfield.operators.grid import approx_outlier_summary
from farfield.operators.traversal import farthest_first, farthest_first_per_partition
from farfield.parameters import check_count, check_seed
from farfield.plans.staging import materialize, materialize_and_count
from farfield.sources.sinks import write_result
from farfield.sources.text import read_points


def cluster_and_count_outliers(
    spark: SparkSession,
    path: str,
    output: str,
    max_neighbors: int,
    k: int,
    buckets: int | None = None,
    seed: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write ``centers``, ``report``, ``rejected`` and ``run`` to ``output``, overwriting previous results.

    Points are repartitioned into ``buckets`` partitions if given; otherwise the input splits are used. Large
    partitions are subdivided, so the first round is a single pass over bounded-size groups for any input size.

    Returns the report: ``rank, x, y`` of each center, with the number of ``points``, the ``radius``,
    and the ``sure_outliers`` and ``uncertain_points`` at that distance. A radius of 0 raises an error.
    """
    check_count("max_neighbors", max_neighbors)
    check_count("k", k, 1)
    if buckets is not None:
        check_count("buckets", buckets, 1)
    if seed is not None:
        check_seed(seed)
    run_record = RunRecord(
        path=path,
        max_neighbors=max_neighbors,
        k=k,
        buckets=buckets,
        seed=seed,
        strict=strict,
    )

    with run_record.phase("read"):
        points = read_points(
            spark, path, partitions=buckets, strict=strict, output=output
        )
    with run_record.phase("coreset"):
        coreset, coreset_size = materialize_and_count(
            farthest_first_per_partition(points, k, seed)
        )
    with run_record.phase("centers"):
        centers = materialize(
            farthest_first(coreset, k, seed, largest_group=coreset_size)
        )
    with run_record.phase("radius"):
        radius = kcenter.radius_as_distance(kcenter.covering_radius(points, centers))
    with run_record.phase("grid"):
        totals = approx_outlier_summary(points, radius, max_neighbors).first()

    report = write_result(
        centers.select("rank", "x", "y"), output, "centers"
    ).withColumns(
        {
            "points": F.lit(totals.points).cast("bigint"),
            "radius": F.lit(radius),
            "sure_outliers": F.lit(totals.sure_outliers).cast("bigint"),
            "uncertain_points": F.lit(totals.uncertain_points).cast("bigint"),
        }
    )
    saved_report = write_result(report, output, "report")
    run_record.save(spark, output)
    return saved_report
