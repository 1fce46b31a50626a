"""Corpus-wide lookups for operators that generate a key for every word or every few bytes.

Exploding texts into a row per key, aggregating and joining back would shuffle many times the corpus
size. Instead, documents are grouped into blocks of a few megabytes by a single shuffle that every pass
reuses. Each block sends one request per distinct key and receives an array of responses.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farfield.functions.arrays import pack
from farfield.functions.draws import salt_bucket
from farfield.llm.arrays import from_binary, is_run_start, stable_argsort
from farfield.llm.compression import compress, decompress
from farfield.llm.lookups import REQUEST_SCHEMA, Lookup, Network
from farfield.llm.words import ROW_BYTES
from farfield.plans.staging import materialize_step, shuffle_partitions

BLOCK_BYTES = 4 << 20
BLOCKS_PER_TASK = 4
LEFT_OUT, PACKED_ID = -1, np.dtype(">i8")


@dataclass(frozen=True)
class Blocks:
    """Documents hashed into ``count`` blocks. Assignment and order depend only on ids, so retries are deterministic."""

    rows: DataFrame
    count: int
    network: Network
    # Messages routed to the blocks, each tagged with its ``lookup`` index, and the dtypes of the responses.
    mail: tuple[DataFrame, ...] = ()
    replies: tuple[np.dtype, ...] = ()
    # Whether ``rows`` holds one materialized row per block instead of the block's documents.
    condensed: bool = False

    @classmethod
    def of(cls, docs: DataFrame, compressed: bool = False) -> "Blocks":
        """Group ``docs`` into blocks. Requires a unique ``doc_id`` and a non-null ``text``.

        Set ``compressed`` to compress shuffled texts and messages, which saves disk when there are many lookups.
        """
        total_bytes = (
            docs.agg(F.sum(F.octet_length("text").cast("bigint") + ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        cores = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), cores * BLOCKS_PER_TASK)
        num_tasks = max(
            cores,
            min(num_blocks // BLOCKS_PER_TASK, shuffle_partitions(docs.sparkSession)),
        )
        rows = docs.withColumn("block", salt_bucket(num_blocks, "doc_id"))
        rows = (
            rows.mapInArrow(_compress_rows, "block bigint, rows binary")
            if compressed
            else rows
        )
        return cls(rows, num_blocks, Network.between(num_blocks, num_tasks, compressed))

    def without(self, ids: DataFrame) -> "Blocks":
        """Exclude documents whose ``doc_id`` is in ``ids``. Avoids a join, which would shuffle all texts again."""
        packed_id = F.unhex(F.lpad(F.hex("doc_id"), 2 * PACKED_ID.itemsize, "0")).alias(
            "records"
        )
        exclusions = ids.select(
            salt_bucket(self.count, "doc_id").alias("sender"),
            F.expr("0L AS receiver"),
            packed_id,
        )
        return replace(self, mail=(*self.mail, self._addressed(exclusions, LEFT_OUT)))

    def condense(self, func: Callable[..., pa.Table], schema: str) -> "Blocks":
        """Reduce each block to one materialized row for later passes. ``func`` must output the ``block`` column."""
        rows = materialize_step(self.network.dealt(self.map(func, schema), "block"))
        return Blocks(rows, self.count, self.network, condensed=True)

    def look_up(
        self, lookup: Lookup, table: DataFrame | None = None, store: bool = False
    ) -> "Blocks":
        """Append one response array to each block, optionally looked up in a ``table`` with a ``key`` column.

        Each lookup's plan includes the plans of all earlier lookups, whose requests stay on disk. Set ``store`` to
        materialize the responses, which truncates the lineage and frees the requests. This shuffles the texts
        again unless the blocks are condensed.
        """
        network = self.network

        def build_requests(block: pa.Table, *responses: np.ndarray) -> pa.Table:
            return network.parcels(
                block["block"][0].as_py(), *lookup.ask(block, *responses)
            )

        messages = self._addressed(
            network.answered(self.map(build_requests, REQUEST_SCHEMA), lookup, table),
            len(self.replies),
        )
        messages = materialize_step(messages) if store else messages
        return replace(
            self, mail=(*self.mail, messages), replies=(*self.replies, lookup.reply)
        )

    def map(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Apply ``func(block, *responses)`` to each block, with its rows sorted by ``doc_id``."""
        network = self.network
        dtypes = self.replies
        condensed = self.condensed
        blocks = network.dealt(self.rows, "block").groupBy("block")

        def load_block(block: pa.Table, excluded_ids: ArrayLike = ()) -> pa.Table:
            if condensed:
                return block
            block = _decompress_rows(block) if network.compressed else block
            ids = block["doc_id"].to_numpy()
            order = np.argsort(ids)
            return block.take(order[~np.isin(ids[order], excluded_ids)])

        if not self.mail:
            return blocks.applyInArrow(lambda block: func(load_block(block)), schema)

        def apply_with_responses(block: pa.Table, messages: pa.Table) -> pa.Table:
            def filter_messages(lookup_index: int) -> pa.Table:
                return messages.filter(pc.equal(messages["lookup"], lookup_index))

            def decode_responses(lookup_index: int, dtype: np.dtype) -> np.ndarray:
                return network.replies_in(filter_messages(lookup_index), dtype)

            if not block.num_rows:
                return pa.table({})
            block = load_block(
                block, from_binary(filter_messages(LEFT_OUT)["records"], PACKED_ID)[0]
            )
            return (
                func(block, *starmap(decode_responses, enumerate(dtypes)))
                if block.num_rows
                else pa.table({})
            )

        return blocks.cogroup(
            reduce(DataFrame.union, self.mail).groupBy("sender")
        ).applyInArrow(apply_with_responses, schema)

    def _addressed(self, messages: DataFrame, lookup_index: int) -> DataFrame:
        return self.network.dealt(
            messages.withColumn("lookup", F.lit(lookup_index)), "sender"
        )


def _compress_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the documents in each batch into one row per block."""
    for batch in batches:
        order = stable_argsort(batch["block"].to_numpy())
        block_ids = batch["block"].to_numpy()[order]
        starts = np.flatnonzero(is_run_start(block_ids))
        payloads = [
            compress(pack(batch.take(order[start:stop])))
            for start, stop in pairwise([*starts, len(order)])
        ]
        yield pa.record_batch(
            {"block": block_ids[starts], "rows": pa.array(payloads, pa.binary())}
        )


def _decompress_rows(block: pa.Table) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(decompress(payload)).read_all()
        for payload in block["rows"].to_pylist()
    )
