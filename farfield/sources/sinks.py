"""Writers for result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_result(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to the table ``name`` under ``folder`` and return a DataFrame that reads it back.

    A rerun overwrites that table without affecting anything else in the folder.
    """
    path = f"{folder}/{name}"
    writer = df.write.format(file_format).mode("overwrite").partitionBy(*partition_by)
    writer.options(header=True, partitionOverwriteMode="static").save(path)
    reader = (
        df.sparkSession.read.format(file_format)
        .schema(df.schema)
        .option("header", True)
    )
    return reader.load(path).select(*df.columns)


def overwrite_partitions(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full stored table."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
