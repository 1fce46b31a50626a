"""Approximate nearest neighbor search by cosine similarity, with exact scores.

Vectors are indexed once into shards, which are searched without being shuffled. Queries are broadcast
in blocks of bounded size, and each task maintains a running top-k per query across its shards.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.llm.arrays import slices_by_weight, ragged_indices
from farfield.llm.projected_tree import (
    TopNeighbors,
    Projection,
    Vectors,
    search,
    kd_tree_order,
)
from farfield.parameters import check_count
from farfield.plans.ordering import fetch_in_chunks, top_rows
from farfield.plans.staging import create_literal_df, materialize

SHARD_VALUES = 1 << 21
QUERY_BLOCK_VALUES = 1 << 22
# Each shard is one large row, so Parquet must check its buffer size after every row instead of every 100 rows.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index that stores one kd-tree per row.

    Vectors and queries have the columns ``vec_id, embedding``. Rows are dropped if the id is null or the
    embedding is null, empty, all zeros or has a null or non-finite component. Rows are deduplicated by
    id, keeping the valid embedding that sorts first. Shorter vectors are zero-padded.
    """

    shards: DataFrame
    projection: Projection

    @classmethod
    def build(
        cls, vectors: DataFrame, projection: Projection = Projection()
    ) -> "VectorIndex":
        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                max_dims = batch["embedding"].value_lengths().to_numpy().max(initial=0)
                for rows in slices_by_weight(
                    np.full(batch.num_rows, max_dims), SHARD_VALUES
                ):
                    shard = _to_vectors(batch[rows], projection)
                    tree = shard.take(kd_tree_order(shard.points))
                    yield pa.record_batch(
                        {
                            name: [values.tobytes()]
                            for name, values in tree._asdict().items()
                        }
                    )

        shards = _clean_embeddings(vectors).mapInArrow(
            build_shards, "ids binary, matrix binary, points binary"
        )
        return cls(materialize(shards), projection)

    def save(self, folder: str) -> None:
        """Write the index to a new ``folder`` so that other applications can load and search it."""
        self.shards.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            f"{folder}/shards"
        )
        settings = [astuple(self.projection)]
        schema = "dims int, confidence double, seed bigint"
        create_literal_df(self.shards.sparkSession, settings, schema).write.parquet(
            f"{folder}/projection"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        projection = Projection(
            **spark.read.parquet(f"{folder}/projection").first().asDict()
        )
        return cls(spark.read.parquet(f"{folder}/shards"), projection)

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` approximate nearest neighbors of each query.

        The query's own id is excluded. If fewer than ``k`` neighbors exist, all are returned. The score is
        the double-precision cosine similarity of the original vectors. Ties are broken by lowest id.
        """
        check_count("k", k, minimum=1)
        max_dims = queries.agg(F.max(F.size("embedding"))).first()[0] or 0
        block_size = QUERY_BLOCK_VALUES // (max_dims + self.projection.dims + 2 * k) + 1
        blocks = fetch_in_chunks(_clean_embeddings(queries), ["vec_id"], block_size)
        return reduce(
            DataFrame.union, (self._search_block(block, k) for block in blocks)
        )

    def _search_block(self, queries: pa.Table, k: int) -> DataFrame:
        queries_bc = self.shards.sparkSession.sparkContext.broadcast(
            _to_vectors(queries, self.projection)._asdict()
        )
        stretch = self.projection.stretch()

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_vecs = Vectors(**queries_bc.value)
            top_k = TopNeighbors(
                np.zeros((len(query_vecs.ids), k), np.int64),
                np.full((len(query_vecs.ids), k), -np.inf),
            )
            for batch in batches:
                for ids, *matrices in zip(*batch.columns, strict=True):
                    ids = np.frombuffer(ids.as_py(), np.int64)
                    tree = Vectors(
                        ids,
                        *(
                            np.frombuffer(packed.as_py()).reshape(len(ids), -1)
                            for packed in matrices
                        ),
                    )
                    search(tree, query_vecs, top_k, stretch)
            is_hit = np.isfinite(top_k.scores)
            query_ids = query_vecs.ids.repeat(is_hit.sum(axis=1))
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "vec_id": top_k.ids[is_hit],
                    "score": top_k.scores[is_hit],
                }
            )

        candidates = self.shards.mapInArrow(
            search_shards, "query_id bigint, vec_id bigint, score double"
        )
        ranked = top_rows(candidates, [F.desc("score"), "vec_id"], k, by=["query_id"])
        ranked = materialize(ranked.select("query_id", "rank", "vec_id", "score"))
        queries_bc.destroy()
        return ranked


def _clean_embeddings(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_vectors(rows: pa.RecordBatch | pa.Table, projection: Projection) -> Vectors:
    """Convert Arrow rows to ``Vectors``.

    Each vector is scaled by a power of two, which preserves cosine similarity and avoids overflow when squaring.
    """
    embeddings = pa.chunked_array(rows["embedding"]).combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=1)))
    matrix[ragged_indices(lengths)] = embeddings.flatten().to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return Vectors(rows["vec_id"].to_numpy(), matrix, projection.apply(matrix))
