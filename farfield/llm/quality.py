"""Train a byte-level quality classifier on labelled documents and use it to score full texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.functions.draws import uniform
from farfield.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    to_binary,
    ragged_indices,
)
from farfield.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts, train
from farfield.llm.corpus import select_id_and_text, text_or_empty
from farfield.llm.words import split_batches_by_text_size, text_slices
from farfield.parameters import DEFAULT_SEED, check_count
from farfield.plans.staging import create_literal_df, hint_join_strategy


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = 8_192,
    sample_chunks: int = 12,
    steps: int = 400,
    seed: int = DEFAULT_SEED,
) -> ByteNetwork:
    """Train the model on the documents labelled 0 or 1 in ``labels`` (``doc_id, quality``).

    The training set is a seeded sample of up to ``sample_texts`` labelled ids, with up to
    ``sample_chunks`` evenly spaced chunks per text. The defaults limit it to 25 MB.
    Null ids, other label values and ids with conflicting labels are ignored. For duplicate ids, the
    text that sorts first is used. If either class is missing, every text scores the smoothed positive rate.
    """
    for name, value in {
        "sample_texts": sample_texts,
        "sample_chunks": sample_chunks,
        "steps": steps,
    }.items():
        check_count(name, value, minimum=1)
    quality = F.col("quality").cast("double")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & quality.isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg(quality).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sampled_labels = consistent_labels.orderBy(
        uniform(seed, "quality", "doc_id"), "doc_id"
    ).limit(sample_texts)
    texts = select_id_and_text(docs).join(
        hint_join_strategy(sampled_labels, sample_texts), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def sample_chunks_evenly(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            chunks, offsets = chunk_texts(batch["text"])
            counts = np.diff(offsets)
            sample_counts = np.minimum(counts, sample_chunks)
            rows, positions = ragged_indices(sample_counts)
            selected_chunks = chunks[
                offsets[rows]
                + (2 * positions + 1) * counts[rows] // (2 * sample_counts[rows])
            ]
            packed = to_binary(
                selected_chunks.ravel(), lengths_to_offsets(sample_counts) * CHUNK_BYTES
            )
            yield batch.select(["doc_id", "label"]).append_column("chunks", packed)

    sample = (
        texts.mapInArrow(
            sample_chunks_evenly, "doc_id bigint, label double, chunks binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    data, offsets = from_binary(sample["chunks"])
    return train(
        data.reshape(-1, CHUNK_BYTES),
        offsets // CHUNK_BYTES,
        sample["label"].to_numpy(),
        steps,
        seed,
    )


def quality_score(model: ByteNetwork) -> Column:
    """Return the probability that the full ``text`` is high quality. Nulls score as empty; equal texts score equally."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.probabilities(texts[rows]) for rows in text_slices(texts)]
            )
        )

    # Mark the UDF as nondeterministic so Spark does not rerun inference for each reference to the score.
    return score.asNondeterministic()(text_or_empty())


def save_quality_model(spark: SparkSession, model: ByteNetwork, path: str) -> None:
    """Write the model as Parquet to a new ``path``, so later crawls can be scored with the same weights."""
    layers = [
        (name, array.dtype.str, array.shape, array.tobytes())
        for name, array in model._asdict().items()
    ]
    create_literal_df(
        spark, layers, "name string, dtype string, shape array<int>, weights binary"
    ).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> ByteNetwork:
    layers = spark.read.parquet(path).collect()
    return ByteNetwork(
        **{
            row.name: np.frombuffer(row.weights, row.dtype).reshape(row.shape)
            for row in layers
        }
    )
