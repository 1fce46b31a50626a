"""Streaming sources for live text and ordered replay of historical tables."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.functions.parsing import evaluate_once, parse_integer
from farfield.parameters import check_count
from farfield.plans.staging import scratch_folder
from farfield.sources.files import Storage, require_path
from farfield.sources.text import TEXT_SCHEMA, to_single_line

REPLAY_BATCHES = 3
ORIGIN_SCHEMA = "struct<age: bigint, file: string, start: bigint>"


def parse_items(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into an ``item`` column, which is null if the line is not a valid integer."""
    return lines.withColumn("item", evaluate_once(parse_integer(F.col("line"))))


def read_item_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    files_per_batch: int | None = None,
    host: str | None = None,
    port: int | None = None,
) -> DataFrame:
    """Stream ``origin, line, item`` from a directory of text files or a TCP socket.

    Raw text has no sequence number, so ``origin`` identifies each line's source and sorts in arrival
    order: by file modification time, then by file name within a batch. A socket source is not
    replayable, so it has no recovery guarantee on restart.
    """
    if (path is None) == (host is None) or (host is None) != (port is None):
        raise ValueError("give either a path, or a host and a port")
    if host is not None:
        check_count("port", port, 1)
        text_df = (
            spark.readStream.format("socket")
            .options(host=host, port=port, numPartitions=1)
            .load()
        )
        return _parse_items_with_origin(
            text_df, F.lit(0), F.lit(f"{host}:{port}"), F.lit(0)
        )
    require_path(spark, path)
    reader = spark.readStream.schema(TEXT_SCHEMA)
    if files_per_batch is not None:
        check_count("files_per_batch", files_per_batch, 1)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _parse_file_items(
        reader.text(path, lineSep="\n"),
        age=F.unix_micros("_metadata.file_modification_time"),
    )


def _parse_file_items(text_df: DataFrame, age: Column) -> DataFrame:
    return _parse_items_with_origin(
        text_df, age, F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    )


def _parse_items_with_origin(text_df: DataFrame, *origin: Column) -> DataFrame:
    return parse_items(
        text_df.select(
            F.struct(*origin).cast(ORIGIN_SCHEMA).alias("origin"),
            F.col("value").alias("line"),
        )
    )


@dataclass(frozen=True)
class Replay:
    """A file ``stream`` over an inbox directory, fed by consecutive table ranges staged in ``folder``.

    Each iteration moves one range into the inbox and yields the stream, which the caller must fully
    consume. Ordering is therefore independent of file modification times, which cannot be set on
    object stores.
    """

    stream: DataFrame
    folder: str

    def transform(self, func: Callable[..., DataFrame], *args: object) -> "Replay":
        return replace(self, stream=func(self.stream, *args))

    def __iter__(self) -> Iterator[DataFrame]:
        storage = Storage(self.stream.sparkSession, self.folder)
        pending_ranges = {
            int(path.rpartition("=")[2]): path
            for path in storage.glob(f"{self.folder}/waiting/range=*")
        }
        for range_id, path in sorted(pending_ranges.items()):
            storage.move(path, f"{self.folder}/inbox/{range_id}")
            yield self.stream


def get_source_session(source: DataFrame | Replay) -> SparkSession:
    return (source.stream if isinstance(source, Replay) else source).sparkSession


def replay(df: DataFrame, order_by: str, num_batches: int = REPLAY_BATCHES) -> Replay:
    """Stream each row of ``df`` once, in ascending ``order_by`` order, for backfills and reprocessing."""
    folder = _write_ranges(df, order_by, num_batches, "parquet")
    reader = df.sparkSession.readStream.schema(df.schema)
    return Replay(reader.parquet(f"{folder}/inbox", recursiveFileLookup=True), folder)


def replay_item_text(lines: DataFrame, num_batches: int = REPLAY_BATCHES) -> Replay:
    """Replay stored ``seq, line`` rows as the original raw text stream."""
    folder = _write_ranges(lines, "seq", num_batches, "text")
    reader = lines.sparkSession.readStream.schema(TEXT_SCHEMA)
    text_df = reader.text(f"{folder}/inbox", lineSep="\n", recursiveFileLookup=True)
    # Files in a range are written concurrently, so order them by part number. Sorting by path length
    # first keeps that order numeric.
    return Replay(
        _parse_file_items(text_df, age=F.octet_length("_metadata.file_path")), folder
    )


def _write_ranges(
    df: DataFrame, order_by: str, num_batches: int, file_format: str
) -> str:
    check_count("batches", num_batches, 1)
    spark = df.sparkSession
    folder = scratch_folder(spark, "replay")
    files_per_batch = max(2, df.rdd.getNumPartitions())
    # Use the input partition ID as a tiebreaker so that a skewed key is still spread across files.
    with_partition_id = df.withColumn("_part", F.spark_partition_id())
    partitioned_df = with_partition_id.repartitionByRange(
        num_batches * files_per_batch, order_by, "_part"
    ).drop("_part")
    ranges = partitioned_df.withColumn(
        "range", F.floor(F.spark_partition_id() / files_per_batch)
    )
    if file_format == "text":
        ranges = ranges.sortWithinPartitions("range", order_by).select(
            to_single_line(F.col("line")), "range"
        )
    ranges.write.format(file_format).partitionBy("range").save(f"{folder}/waiting")
    Storage(spark, folder).make_folder(f"{folder}/inbox")
    return folder
