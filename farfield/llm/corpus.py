"""Helpers for reading corpus tables and for selecting, deduplicating and filtering documents."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farfield.plans.staging import broadcast_if_nonempty
from farfield.sources.files import Storage

ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a single small Parquet file across all cores. Otherwise one task would process all its rows."""
    spark = docs.sparkSession
    files = docs.inputFiles()
    if (
        len(files) == 1
        and Storage(spark, path := unquote(files[0])).size(path) <= ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_digest(docs: DataFrame) -> Column:
    """Return a hash of all columns, regardless of their types."""
    non_text_columns = F.struct(
        *(quoted(name) for name in docs.columns if name != "text")
    )
    return F.xxhash64(F.to_json(non_text_columns), F.isnull("text"), "text")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts first
    is kept. The duplicate check runs eagerly, and only texts with duplicate ids are shuffled.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = broadcast_if_nonempty(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids is None:
        return docs
    rows = docs.select(
        "doc_id", F.struct("*").alias("row"), row_digest(docs).alias("digest")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", "digest")
    )
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .withColumn("place", row_number)
        .filter(F.col("place") == 1)
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``, preserving the columns and their order."""
    ids = broadcast_if_nonempty(excluded.select("doc_id"))
    return (
        docs
        if ids is None
        else docs.join(ids, "doc_id", "left_anti").select(*map(quoted, docs.columns))
    )


def holdout_fold(num_folds: int) -> Column:
    """Return a fold index in ``[0, num_folds)`` that depends only on ``doc_id``, for holdout splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
