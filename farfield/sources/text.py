"""Readers and writers for points and vectors in headerless CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.functions.geometry import is_valid_vector
from farfield.functions.parsing import OK, validate_line, evaluate_once, parse_numbers
from farfield.parameters import check_count
from farfield.plans.staging import materialize
from farfield.sources.files import require_path
from farfield.sources.sinks import write_result

TEXT_SCHEMA = "value string"


class RejectedLineError(ValueError):
    """Raised in strict mode when a line is not a valid point."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name, line`` rows, using LF as the only line separator."""
    require_path(spark, path)
    text_df = spark.read.schema(TEXT_SCHEMA).text(path, lineSep="\n")
    return text_df.select("_metadata.file_name", F.col("value").alias("line"))


def to_single_line(line: Column) -> Column:
    """Replace newlines with spaces and nulls with empty strings so each value is written as one line."""
    return F.replace(F.coalesce(line, F.lit("")), F.lit("\n"), F.lit(" ")).alias(
        "value"
    )


def write_lines(lines: DataFrame, folder: str, name: str) -> str:
    """Write the ``line`` column as text files and return the output directory."""
    write_result(lines.select(to_single_line(F.col("line"))), folder, name, "text")
    return f"{folder}/{name}"


def parse_point_lines(lines: DataFrame, dims: int = 2) -> DataFrame:
    """Parse each line into ``x, y`` (if ``dims`` is 2) or ``coords``, with its validation status in ``verdict``.

    The raw text is retained only for rejected lines.
    """
    line = F.col("line")
    parsed = lines.withColumn("coords", parse_numbers(line))
    validated = parsed.withColumn("verdict", validate_line(line, F.col("coords"), dims))
    if dims == 2:
        validated = validated.withColumns(
            {"x": F.get("coords", 0), "y": F.get("coords", 1)}
        ).drop("coords")
    return validated.withColumn("line", F.when(F.col("verdict") != OK, line))


def filter_valid_points(
    parsed: DataFrame, strict: bool, output: str | None
) -> DataFrame:
    """Return the valid rows from :func:`parse_point_lines`.

    If ``output`` is set, rejected lines are written to ``output/rejected``. In ``strict`` mode, any
    rejected line then raises :class:`RejectedLineError`.
    """
    rejected = parsed.filter(F.col("verdict") != OK).drop("coords", "x", "y")
    if output is not None:
        rejected = write_result(rejected, output, "rejected")
    if strict and (first_rejected := rejected.first()):
        raise RejectedLineError(
            f"{first_rejected.file_name}: {first_rejected.verdict}: {first_rejected.line!r}"
        )
    return parsed.filter(F.col("verdict") == OK).drop("verdict", "line")


def read_rejected(spark: SparkSession, output: str) -> DataFrame:
    """Read ``file_name, line, verdict`` for the lines quarantined in ``output/rejected``."""
    return spark.read.schema("file_name string, line string, verdict string").parquet(
        f"{output}/rejected"
    )


def read_points(
    spark: SparkSession,
    path: str,
    dims: int = 2,
    partitions: int | None = None,
    strict: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Read one point per line and assign each an ``id`` that is unique within this read.

    The files are parsed once. See :func:`filter_valid_points` for how invalid lines are handled.
    """
    check_count("dims", dims, 1)
    if partitions is not None:
        check_count("partitions", partitions, 1)
    parsed = parse_point_lines(read_lines(spark, path), dims).withColumn(
        "id", F.monotonically_increasing_id()
    )
    parsed = parsed.withColumn(
        "file_name", F.when(F.col("verdict") != OK, F.col("file_name"))
    )
    if partitions is not None:
        parsed = parsed.repartition(partitions, "id")
    return filter_valid_points(materialize(parsed), strict, output).drop("file_name")


def write_vectors(vectors: DataFrame, folder: str, name: str) -> str:
    """Write ``id,c1,c2,...`` lines with enough precision for a lossless round trip."""
    line = F.concat_ws(
        ",", F.col("id").cast("string"), F.col("coords").cast("array<string>")
    )
    return write_lines(vectors.select(line.alias("line")), folder, name)


def read_vectors(spark: SparkSession, path: str, dims: int) -> DataFrame:
    """Read files written by :func:`write_vectors`. Any action on the result fails on an invalid line."""
    check_count("dims", dims, 1)
    axes = [f"c{axis}" for axis in range(dims)]
    schema = ", ".join(
        ["id bigint", *(f"{axis} double" for axis in axes), "malformed string"]
    )
    fields = F.from_csv("line", schema, {"columnNameOfCorruptRecord": "malformed"})
    parsed = read_lines(spark, path).withColumn("fields", evaluate_once(fields))
    vectors = parsed.select("file_name", "line", "fields.*").withColumn(
        "coords", F.array(*axes)
    )
    is_valid = (
        F.col("malformed").isNull() & F.col("id").isNotNull() & is_valid_vector(dims)
    )
    error_expr = F.raise_error(
        F.concat(
            "file_name", F.lit(f": not an id and {dims} usable coordinates: "), "line"
        )
    )
    return vectors.filter(F.when(is_valid, True).otherwise(error_expr)).select(
        "id", "coords"
    )
