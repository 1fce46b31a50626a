"""Route packed keys to their hash buckets and return the replies in request order.

Senders and buckets share one address space, and each row is a *message*: a batch of records between two
addresses. With few senders, each sends directly to every bucket. With more than ``FAN_OUT``, messages would
hold a single record each, and a hot key requested by every sender would overload its bucket. Messages are
then routed over multiple hops, as in a butterfly network: each hop sets one digit of the address and merges
duplicate keys. As a result, no group holds more than ``FAN_OUT`` messages.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from farfield.llm.arrays import (
    ArrowColumn,
    from_binary,
    is_run_start,
    stable_argsort,
    to_binary,
)
from farfield.llm.compression import compress_records, decompress_records

FAN_OUT = 1 << 15
REPLY_SCHEMA = "sender bigint, receiver bigint, records binary"
# ``routes`` holds a 32-bit routing key per record for the remaining hops, and is empty on the last hop.
REQUEST_SCHEMA = f"{REPLY_SCHEMA}, routes binary"


@dataclass(frozen=True)
class Lookup:
    """A corpus-wide lookup with fixed-width ``request`` and ``reply`` records.

    ``ask(block, *earlier_replies)`` returns sorted, uniformly distributed 64-bit keys and one request per key.
    The upper 32 bits of a key are used for routing, so a request only needs to store the lower 32.
    ``merge(upper_halves, requests)`` returns the merged requests and each input request's index into them.
    ``answer(requests)`` receives the merged requests of an entire bucket and returns one reply per request.
    """

    ask: Callable[..., tuple[np.ndarray, np.ndarray]]
    merge: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    answer: Callable[..., np.ndarray]
    request: np.dtype
    reply: np.dtype


@dataclass(frozen=True)
class Network:
    """A routing network of ``fan ** hops`` addresses over ``tasks`` shuffle partitions, with optional compression."""

    fan: int
    hops: int
    tasks: int
    compressed: bool = False

    @classmethod
    def between(
        cls, num_senders: int, num_partitions: int, compressed: bool = False
    ) -> "Network":
        hops = max(1, math.ceil(math.log(num_senders, FAN_OUT)))
        return cls(
            math.floor(num_senders ** (1 / hops)) + 1, hops, num_partitions, compressed
        )

    def pack(self, records: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return (
            compress_records(records, offsets)
            if self.compressed
            else to_binary(records, offsets)
        )

    def unpack(
        self, column: ArrowColumn, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            decompress_records(column, dtype)
            if self.compressed
            else from_binary(column, dtype)
        )

    def replies_in(self, messages: pa.Table, dtype: np.dtype) -> np.ndarray:
        """Unpack the replies to one sender in request order."""
        return self.unpack(messages.sort_by("receiver")["records"], dtype)[0]

    def dealt(self, df: DataFrame, address_col: str) -> DataFrame:
        """Repartition by an address column. Spark reuses the exchange wherever the plan needs it again."""
        return df.repartition(self.tasks, address_col)

    def parcels(
        self, sender: int, keys: np.ndarray, requests: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Build one message per receiver, routing on the upper 32 bits of ``keys``, which must be ascending."""
        scaled = (keys >> 32) * np.uint64(self.fan)
        digits = (scaled >> 32).view(np.int64)
        stride = self.fan**hop
        offsets = np.append(np.flatnonzero(is_run_start(digits)), len(keys))
        return pa.table(
            {
                "sender": np.full(len(offsets) - 1, sender),
                "receiver": sender
                + (digits[offsets[:-1]] - sender // stride % self.fan) * stride,
                "records": self.pack(requests, offsets),
                "routes": to_binary(
                    scaled.astype(np.uint32), offsets * (hop + 1 < self.hops)
                ),
            }
        )

    def answered(
        self,
        messages: DataFrame,
        lookup: Lookup,
        table: DataFrame | None = None,
        hop: int = 0,
    ) -> DataFrame:
        """Run the lookup and return the messages with each request replaced by its reply.

        If ``table`` is given, ``lookup.answer`` also receives the rows whose ``key`` maps to its bucket.
        """

        def handle_requests(received: pa.Table) -> pa.Table:
            merged = _MergedRequests(received, lookup, self)
            return merged.replies(
                lookup.answer(merged.requests).astype(lookup.reply, copy=False)
            )

        def handle_requests_with_table(
            received: pa.Table, bucket_rows: pa.Table
        ) -> pa.Table:
            if not received.num_rows:
                return pa.table({})
            merged = _MergedRequests(received, lookup, self)
            return merged.replies(
                lookup.answer(merged.requests, bucket_rows).astype(
                    lookup.reply, copy=False
                )
            )

        def forward_requests(received: pa.Table) -> pa.Table:
            merged = _MergedRequests(received, lookup, self)
            return self.parcels(
                received["receiver"][0].as_py(), merged.keys, merged.requests, hop + 1
            )

        def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
            return _MergedRequests(received, lookup, self).replies(
                self.replies_in(replies, lookup.reply)
            )

        by_receiver = self._grouped(messages, "receiver")
        if hop + 1 == self.hops and table is not None:
            buckets = self._grouped(
                table.withColumn("bucket", self._bucket(F.col("key"))), "bucket"
            )
            return by_receiver.cogroup(buckets).applyInArrow(
                handle_requests_with_table, REPLY_SCHEMA
            )
        if hop + 1 == self.hops:
            return by_receiver.applyInArrow(handle_requests, REPLY_SCHEMA)
        replies_df = self.answered(
            by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA),
            lookup,
            table,
            hop + 1,
        )
        return by_receiver.cogroup(self._grouped(replies_df, "sender")).applyInArrow(
            relay_replies, REPLY_SCHEMA
        )

    def _bucket(self, key: Column) -> Column:
        """Compute the address that ``parcels`` routes a key to on the last hop."""
        route = F.shiftrightunsigned(key, 32)
        address = F.lit(0)
        for hop in range(self.hops):
            scaled = route * self.fan
            route = scaled % (1 << 32)
            address = address + F.shiftright(scaled, 32) * self.fan**hop
        return address

    def _grouped(self, df: DataFrame, address_col: str) -> GroupedData:
        return self.dealt(df, address_col).groupBy(address_col)


class _MergedRequests:
    """One receiver's merged ``requests``, sorted by ``keys`` and independent of arrival order."""

    def __init__(self, received: pa.Table, lookup: Lookup, network: Network):
        received = received.sort_by("sender")
        self._network = network
        self._addresses = received.select(["sender", "receiver"])
        requests, self._bounds = network.unpack(received["records"], lookup.request)
        routes = (
            np.resize(
                from_binary(received["routes"], np.uint32)[0], len(requests)
            ).astype(np.uint64)
            << 32
        )
        merged, inverse = lookup.merge(routes, requests)
        keys = np.empty(len(merged), np.uint64)
        keys[inverse] = routes
        order = stable_argsort(keys)
        self.keys = keys[order]
        self.requests = merged[order]
        self._places = stable_argsort(order)[inverse]

    def replies(self, results: np.ndarray) -> pa.Table:
        return self._addresses.append_column(
            "records", self._network.pack(results[self._places], self._bounds)
        )
