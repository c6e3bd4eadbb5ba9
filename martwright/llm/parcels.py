"""Shuffle many small records as a few compressed binary messages.

One Spark row per n-gram would be ten times the size of its payload, and the per-row overhead would exceed the actual
processing time. Tasks therefore store records in columnar form and batch all records for a bucket into one *message*.

The numbers of senders and buckets both grow with the corpus, so at scale a sender would have just one record per
bucket. As in a tree aggregation, messages are then routed through *relays*, which merge messages from many senders for
a range of buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets, mix64

# Maximum number of messages per sender. At this fan-out, one relay stage supports 16 million buckets.
FAN_OUT = 4096
MESSAGES_SCHEMA = "bucket bigint, records binary, sender bigint"
# A request contains lookup keys for one of several tables; its response contains their values in the same order.
REQUESTS_SCHEMA = f"{MESSAGES_SCHEMA}, table bigint"

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class Route:
    """A routing tree with `buckets` destinations, `relays` intermediate stages and a fan-out of at most `width`."""

    buckets: int
    width: int
    relays: int

    @classmethod
    def to(cls, num_buckets: int, fan_out: int = FAN_OUT) -> Route:
        if fan_out < 2:
            raise ValueError("a route must fork into at least two")
        num_relays = next(
            depth for depth in count() if fan_out ** (depth + 1) >= num_buckets
        )
        return cls(
            num_buckets,
            min(math.ceil(num_buckets ** (1 / (num_relays + 1))), fan_out),
            num_relays,
        )

    def parcels(
        self, keys: Columns, values: Columns, sender: int, **metadata: int
    ) -> pa.RecordBatch:
        """Build one `MESSAGES_SCHEMA` row per non-empty branch, with `metadata` appended as constant columns.

        Each branch is identified by its first bucket.
        """
        order, branches = self._deal(keys)
        columns = [column[order] for column in (*keys, *values)]
        starts = np.flatnonzero(np.diff(branches, prepend=-1))
        payloads = [
            pack([column[start:end] for column in columns])
            for start, end in pairwise([*starts, len(order)])
        ]
        constants = {
            name: np.full(len(starts), value)
            for name, value in {"sender": sender, **metadata}.items()
        }
        return pa.record_batch(
            {
                "bucket": branches[starts],
                "records": pa.array(payloads, pa.binary()),
                **constants,
            }
        )

    def gather(self, messages: DataFrame, num_key_columns: int) -> GroupedData:
        """Group messages by destination bucket, summing values by key at each relay."""
        if not self.relays:
            return messages.drop("sender").groupBy("bucket")
        next_route = replace(self, relays=self.relays - 1)

        def merge_messages(key: tuple[pa.Scalar, ...], incoming: pa.Table) -> pa.Table:
            columns = unpack_messages(incoming["records"])
            return pa.table(
                next_route.parcels(
                    *sum_by_key(columns[:num_key_columns], columns[num_key_columns:]),
                    key[0].as_py(),
                )
            )

        return next_route.gather(
            self._addressed(messages, 1)
            .groupBy("stop")
            .applyInArrow(merge_messages, MESSAGES_SCHEMA),
            num_key_columns,
        )

    def replies(
        self,
        requests: DataFrame,
        tables: DataFrame,
        handler: Callable,
        num_replicas: int = 1,
    ) -> DataFrame:
        """Return a response per request by calling `handler` with each bucket's key, requests and row of `tables`.

        Relays deduplicate keys before forwarding them. Each bucket and relay has `num_replicas` replicas.
        """
        grouped_requests = self._addressed(requests, num_replicas).groupBy(
            "table", "stop"
        )
        if not self.relays:
            replica_ids = F.expr(
                f"explode(sequence(bucket * {num_replicas}, (bucket + 1) * {num_replicas} - 1))"
            )
            grouped_tables = tables.withColumn("stop", replica_ids).groupBy(
                "table", "stop"
            )
            return grouped_requests.cogroup(grouped_tables).applyInArrow(
                handler, REQUESTS_SCHEMA
            )
        next_route = replace(self, relays=self.relays - 1)

        def forward_requests(
            key: tuple[pa.Scalar, ...], incoming: pa.Table
        ) -> pa.Table:
            return pa.table(
                next_route.requests(
                    unpack_messages(incoming["records"]),
                    sender=key[1].as_py(),
                    table=key[0].as_py(),
                )
            )

        def relay_responses(incoming: pa.Table, responses: pa.Table) -> pa.Table:
            return build_responses(
                incoming, lambda keys: next_route.values(keys, responses)
            )

        responses_df = next_route.replies(
            grouped_requests.applyInArrow(forward_requests, REQUESTS_SCHEMA),
            tables,
            handler,
            num_replicas,
        )
        return grouped_requests.cogroup(
            responses_df.groupBy("table", "sender")
        ).applyInArrow(relay_responses, REQUESTS_SCHEMA)

    def requests(self, keys: Columns, sender: int, table: int) -> pa.RecordBatch:
        """Build request messages that look up the deduplicated keys in `table`."""
        return self.parcels(distinct_keys(keys)[0], [], sender, table=table)

    def values(self, keys: Columns, responses: pa.Table) -> list[np.ndarray]:
        """Return the values for `keys` in input order, given all responses to their `requests`."""
        unique_keys, inverse = distinct_keys(keys)
        send_order, _ = self._deal(unique_keys)
        response_idx = np.empty_like(send_order)
        response_idx[send_order] = np.arange(len(send_order))
        return [
            column[response_idx][inverse]
            for column in unpack_messages(responses.sort_by("bucket")["records"])
        ]

    @property
    def _span(self) -> int:
        """The number of buckets covered by one branch."""
        return self.width**self.relays

    def _addressed(self, messages: DataFrame, num_replicas: int) -> DataFrame:
        """Add the next-hop key `stop`, salted by sender.

        A branch has one relay for each bucket it covers, so relays and buckets receive similar amounts of data.
        """
        return messages.withColumn(
            "stop",
            F.expr(
                f"bucket * {num_replicas} + pmod(xxhash64(sender), {self._span * num_replicas})"
            ),
        )

    def _deal(self, keys: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Hash-partition records by key, returning the stable sort order by branch and the sorted branch ids."""
        hashes = np.zeros(len(keys[0]), np.uint64)
        for column in keys:
            hashes = mix64(hashes + 1 ^ column.view(np.uint64))
        branches = (hashes % self.buckets // self._span).astype(
            np.min_scalar_type(self.width)
        )
        order = np.argsort(branches, kind="stable")
        return order, branches[order].astype(np.int64) * self._span


def build_responses(
    requests: pa.Table, lookup_values: Callable[[Columns], Columns]
) -> pa.Table:
    """Build the responses for one `stop` group by replacing each request's keys with their values."""
    requests = requests.drop_columns("stop")
    if not len(requests):
        return requests
    request_keys = [unpack_messages([message]) for message in requests["records"]]
    values = lookup_values([np.concatenate(column) for column in zip(*request_keys)])
    offsets = lengths_to_offsets([len(keys[0]) for keys in request_keys])
    responses = [
        pack([column[row_slice] for column in values])
        for row_slice in map(slice, offsets, offsets[1:])
    ]
    return requests.set_column(1, "records", pa.array(responses))


def pack(columns: Columns) -> bytes:
    """Serialise equal-length columns of floats or non-negative integers using byte-stream splitting and Zstandard."""
    downcast = [
        c if c.dtype.kind == "f" else c.astype(np.min_scalar_type(c.max(initial=0)))
        for c in columns
    ]
    byte_planes = [
        np.ascontiguousarray(c).view(np.uint8).reshape(-1, c.itemsize).T.tobytes()
        for c in downcast
    ]
    return zstandard.compress(
        b"".join([*(c.dtype.char.encode() for c in downcast), b":", *byte_planes]), 1
    )


def unpack_messages(messages: Iterable[pa.BinaryScalar]) -> list[np.ndarray]:
    """Deserialise one or more messages and concatenate their columns in message order."""
    column_chunks = zip(*(_unpack_message(message.as_buffer()) for message in messages))
    return [
        np.concatenate(chunks, dtype=float if chunks[0].dtype.kind == "f" else np.int64)
        for chunks in column_chunks
    ]


def to_single_row_batch(**columns: bytes | np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a single-row batch with a binary column for each message and a list column for each array."""
    return pa.record_batch(
        {
            name: (
                pa.array([value])
                if isinstance(value, bytes)
                else pa.ListArray.from_arrays([0, len(value)], value)
            )
            for name, value in columns.items()
        }
    )


def distinct_keys(keys: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that map each record to its key."""
    unique_keys, inverse = np.unique(_encode_composite_keys(keys), return_inverse=True)
    source_idx = np.empty(len(unique_keys), np.int64)
    source_idx[inverse] = np.arange(len(inverse))
    return [column[source_idx] for column in keys], inverse


def sum_by_key(
    keys: Columns, values: Columns
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the sorted distinct keys and the per-key sums of each value column."""
    unique_keys, inverse = distinct_keys(keys)
    return unique_keys, [
        np.bincount(inverse, column).astype(column.dtype) for column in values
    ]


def find_keys(sorted_keys: Columns, lookup_keys: Columns) -> np.ndarray:
    """Return the index of each lookup key in the ascending `sorted_keys`, or -1 if it is missing."""
    encoded = _encode_composite_keys(
        [np.concatenate(pair) for pair in zip(sorted_keys, lookup_keys)]
    )
    sorted_codes, lookup_codes = np.split(encoded, [len(sorted_keys[0])])
    indices = np.searchsorted(sorted_codes, lookup_codes)
    return np.where(np.append(sorted_codes, -1)[indices] == lookup_codes, indices, -1)


def _encode_composite_keys(keys: Columns) -> np.ndarray:
    """Encode each composite key as a single integer, preserving sort order."""
    encoded = keys[0]
    for column in keys[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(encoded.max(initial=0)) + 1) * base >= 2**63:
            encoded, column = (
                np.unique(part, return_inverse=True)[1] for part in (encoded, column)
            )
            base = len(column)
        encoded = encoded * base + column
    return encoded


def _unpack_message(message: pa.Buffer) -> list[np.ndarray]:
    type_codes, _, data = zstandard.decompress(message).partition(b":")
    dtypes = [np.dtype(code) for code in type_codes.decode()]
    offsets = np.cumsum([dtype.itemsize for dtype in dtypes])
    byte_planes = np.split(
        np.frombuffer(data, np.uint8).reshape(offsets[-1], -1), offsets[:-1]
    )
    return [
        np.stack(list(planes), axis=1).view(dtype).ravel()
        for planes, dtype in zip(byte_planes, dtypes)
    ]
