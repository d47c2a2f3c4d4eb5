"""Aggregations and joins for workloads with one key per word of the corpus.

One Spark row per key would shuffle many times the size of the text. Instead, all keys that a block of documents sends
to a table partition are packed into one compressed row, called a message. Keys are deduplicated within each block and
hash-partitioned on the full key, so neither a hot key nor a hot key component can cause skew.

With very many blocks and partitions, messages would be nearly empty. They are then routed through relays, each of which
merges the messages from a group of senders for one hash range and repartitions them into narrower ranges.

Keys are non-negative integers and values are 64-bit integers or floats, both as arrays of shape (columns, entries).
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, monotonically_increasing_id

from portal_uptake.llm.arrays import hash_columns, mark_run_starts, stable_argsort
from portal_uptake.llm.documents import (
    Columns,
    make_batch_builder,
    rows_to_columns,
    map_batches,
)
from portal_uptake.session import materialize, rows_per_task, store

Block = Mapping[str, Any]
Entries = tuple[np.ndarray, np.ndarray]
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Packed entries use much less memory than rows, so a task can hold several times as many.
_ENTRIES_PER_ROW = 4
_HEADER_FORMAT = "<cqqB?"
# Schema for lookup requests and responses. ``block`` is the id of the requesting block.
_MESSAGE_SCHEMA = "table int, receiver long, block long, content binary"
_MESSAGE_COLUMNS = ("table", "receiver", "block", "content")


@dataclass(frozen=True)
class PackedTable:
    """A table in the shared folder with one row per partition: ``block`` (partition id), ``keys`` and ``values``."""

    parts: DataFrame
    partitions: int
    value_columns: int


def pack(array: np.ndarray) -> bytes:
    """Compress an array by byte plane, since the high bytes vary little. A sorted first column is delta-encoded."""
    bits = np.array(array, order="C").view("<u8")
    delta_encoded = bits.size > 0 and bool((bits[0, 1:] >= bits[0, :-1]).all())
    if delta_encoded:
        bits[0, 1:] = np.diff(bits[0])
    byte_width = (int(bits.max(initial=0)).bit_length() + 7) // 8
    planes = (
        bits.view(np.uint8)
        .reshape(*bits.shape, 8)[:, :, :byte_width]
        .transpose(0, 2, 1)
    )
    header = struct.pack(
        _HEADER_FORMAT,
        array.dtype.kind.encode(),
        *bits.shape,
        byte_width,
        delta_encoded,
    )
    return header + zstandard.compress(planes.copy().tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    dtype_kind, n_columns, n_entries, byte_width, delta_encoded = struct.unpack_from(
        _HEADER_FORMAT, packed
    )
    payload = zstandard.decompress(packed[struct.calcsize(_HEADER_FORMAT) :])
    planes = np.frombuffer(payload, np.uint8).reshape(n_columns, byte_width, n_entries)
    bits = np.zeros((n_columns, n_entries), "<u8")
    for byte_index in range(byte_width):
        bits.view(np.uint8)[:, byte_index::8] = planes[:, byte_index]
    if delta_encoded:
        bits[0] = np.cumsum(bits[0])
    return bits.view(f"<{dtype_kind.decode()}8")


def with_block_id(blocks: DataFrame) -> DataFrame:
    """Add a unique ``block`` id to each row. The ids are nondeterministic, so store the result before using it."""
    return blocks.withColumn("block", monotonically_increasing_id())


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def to_count_entries(keys: np.ndarray) -> Entries:
    """Pair each key with a count of 1, so that summing by key gives its frequency."""
    return keys, np.ones((1, keys.shape[1]), np.int64)


def add_up(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=1)


def combine_entries(entries: Entries, combine: Combine = add_up) -> Entries:
    """Aggregate and sort entries by key. ``combine`` receives the grouped values and each group's start offset."""
    keys, values = entries
    order, is_first = _sort_and_group_keys(keys)
    return keys.take(order[is_first], axis=1), combine(
        values.take(order, axis=1), np.flatnonzero(is_first)
    )


def pack_partition(entries: Entries) -> dict[str, list[bytes]]:
    return {"keys": [pack(entries[0])], "values": [pack(entries[1])]}


def entries_in(part: Block) -> Entries:
    return unpack(part["keys"]), unpack(part["values"])


def reduce_by_key(
    blocks: DataFrame,
    get_entries: Callable[[Block], Entries],
    expected_entries: int,
    value_columns: int = 1,
    combine: Combine = add_up,
    finish: Callable[[Entries, int, int], Entries] | None = None,
) -> PackedTable:
    """Aggregate values by key, first within each block and then across blocks.

    ``blocks`` must already be stored with block ids. ``finish`` optionally post-processes each reduced partition, given
    its entries, its id and the partition count. It must leave the keys sorted. ``value_columns`` is the number of
    values per key in the output.
    """
    n_partitions = (
        expected_entries // (_ENTRIES_PER_ROW * rows_per_task(blocks.sparkSession)) + 1
    )
    schema = "block long, keys binary, values binary"
    build_batch = make_batch_builder(schema)

    def shuffle(
        senders: DataFrame,
        read_entries: Callable[[Block], Entries],
        hop: _RelayHop,
        is_last: bool,
    ) -> DataFrame:
        def map_block(block: Block) -> Columns:
            keys, values = combine_entries(read_entries(block), combine)
            range_ids, order, starts = _route_keys(keys, hop.ranges)
            receivers = hop.receivers(block["block"], range_ids)
            return {
                "block": receivers,
                "keys": _pack_messages(keys, order, starts),
                "values": _pack_messages(values, order, starts),
            }

        def reduce_messages(messages: pa.Table) -> pa.Table:
            partition_id = messages["block"][0].as_py()
            entries = combine_entries(
                (
                    _unpack_messages(messages["keys"]),
                    _unpack_messages(messages["values"]),
                ),
                combine,
            )
            part = pack_partition(
                finish(entries, partition_id, n_partitions)
                if finish and is_last
                else entries
            )
            return pa.table(build_batch(part | {"block": [partition_id]}))

        map_output = map_batches(
            senders, lambda batches: map(map_block, iter_blocks(batches)), schema
        )
        return map_output.groupBy("block").applyInArrow(reduce_messages, schema)

    for relay_hop in _plan_relay_hops(blocks, n_partitions):
        blocks = shuffle(blocks, get_entries, relay_hop, is_last=False)
        get_entries = entries_in
    parts = shuffle(blocks, get_entries, _RelayHop(n_partitions, 1), is_last=True)
    return PackedTable(store(parts), n_partitions, value_columns)


def only_repeated(entries: Entries, *_: int) -> Entries:
    """Keep the keys whose count (the first value column) is above 1. For use as a ``finish`` callback."""
    keys, values = entries
    return keys[:, values[0] > 1], values[:, values[0] > 1]


def look_up(
    blocks: DataFrame,
    tables: Sequence[PackedTable],
    get_keys: Callable[[Block], Iterable[np.ndarray]],
    build_output: Callable[[Block, list[np.ndarray]], Columns],
    schema: str,
) -> DataFrame:
    """Left-join each block's keys to ``tables`` and return the result of ``build_output`` for each block.

    ``blocks`` must already be stored with block ids. ``get_keys`` returns one key array per table, duplicates allowed.
    ``build_output`` receives the block and the matching values in the same order, with zeros for missing keys.
    """
    hops = _plan_relay_hops(blocks, max(table.partitions for table in tables))
    return _look_up(blocks, tables, get_keys, build_output, schema, hops)


@dataclass(frozen=True)
class _RelayHop:
    """A shuffle stage with ``ranges`` hash ranges and ``groups`` sender groups, and one receiver per combination."""

    ranges: int
    groups: int

    def receivers(self, sender_id: int, range_ids: np.ndarray) -> np.ndarray:
        return (
            range_ids * self.groups
            + int(hash_columns([np.array([sender_id])], 1)[0]) % self.groups
        )


def _plan_relay_hops(blocks: DataFrame, n_partitions: int) -> list[_RelayHop]:
    """Plan the fewest relay hops that keep fan-in and fan-out within the number of entries per message."""
    max_fan_out = max(
        math.isqrt(_ENTRIES_PER_ROW * rows_per_task(blocks.sparkSession)), 2
    )
    n_senders = blocks.count()
    max_width = max(n_senders, n_partitions, 2)
    n_stages = math.ceil(math.log(max_width, max_fan_out))
    fan_out = math.ceil(max_width ** (1 / n_stages))
    return [
        _RelayHop(fan_out**stage, math.ceil(max(n_senders, 1) / fan_out**stage))
        for stage in range(1, n_stages)
    ]


def _look_up(
    blocks: DataFrame,
    tables: Sequence[PackedTable],
    get_keys: Callable[[Block], Iterable[np.ndarray]],
    build_output: Callable[[Block, list[np.ndarray]], Columns],
    schema: str,
    relay_hops: Sequence[_RelayHop],
) -> DataFrame:
    hops = [
        relay_hops[0] if relay_hops else _RelayHop(table.partitions, 1)
        for table in tables
    ]
    value_columns = [table.value_columns for table in tables]
    build_batch = make_batch_builder(schema)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            for table_id, (keys, hop) in enumerate(zip(get_keys(block), hops)):
                order, is_first = _sort_and_group_keys(keys)
                distinct_keys = keys.take(order[is_first], axis=1)
                range_ids, order, starts = _route_keys(distinct_keys, hop.ranges)
                yield {
                    "table": [table_id] * len(range_ids),
                    "receiver": hop.receivers(block["block"], range_ids),
                    "block": [block["block"]] * len(range_ids),
                    "content": _pack_messages(distinct_keys, order, starts),
                }

    def merge_responses(block_row: pa.Table, messages: pa.Table) -> pa.Table:
        (block,) = block_row.to_pylist()
        payloads = {
            (message["table"], message["receiver"]): message["content"]
            for message in messages.to_pylist()
        }
        lookups = []
        for table_id, (keys, hop) in enumerate(zip(get_keys(block), hops)):
            order, is_first = _sort_and_group_keys(keys)
            range_ids, sent_order, starts = _route_keys(
                keys.take(order[is_first], axis=1), hop.ranges
            )
            values = np.zeros((value_columns[table_id], len(sent_order)), np.int64)
            for receiver, indices in zip(
                hop.receivers(block["block"], range_ids),
                np.split(sent_order, starts[1:]),
            ):
                if (payload := payloads.get((table_id, receiver))) and (
                    response := unpack(payload)
                ).any():
                    # Zero has the same bits as an int or a float, so only a nonzero response determines the dtype.
                    values = values.view(response.dtype)
                    values[:, indices] = response
            lookups.append(values.take(_assign_group_ids(order, is_first), axis=1))
        return pa.table(build_batch(build_output(block, lookups)))

    requests = map_batches(blocks, build_requests, _MESSAGE_SCHEMA)
    responses = (
        _relay_requests(requests, tables, relay_hops[1:])
        if relay_hops
        else _answer_requests(requests, tables)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(merge_responses, schema)
    )


def _answer_requests(requests: DataFrame, tables: Sequence[PackedTable]) -> DataFrame:
    build_batch = make_batch_builder(_MESSAGE_SCHEMA)

    def probe_partition(messages: pa.Table, part: pa.Table) -> pa.Table:
        if not (len(messages) and len(part)):
            return pa.table(build_batch(dict.fromkeys(_MESSAGE_COLUMNS, [])))
        request_keys = [unpack(payload.as_py()) for payload in messages["content"]]
        values = _search_partition(
            np.hstack(request_keys),
            _unpack_messages(part["keys"]),
            _unpack_messages(part["values"]),
        )
        return pa.table(
            build_batch(
                messages.drop_columns("content").to_pydict()
                | {"content": _split_by_request(request_keys, values)}
            )
        )

    parts = (
        table.parts.withColumn("table", lit(table_id))
        for table_id, table in enumerate(tables)
    )
    by_partition = reduce(DataFrame.unionByName, parts).groupBy("table", "block")
    return (
        requests.groupBy("table", "receiver")
        .cogroup(by_partition)
        .applyInArrow(probe_partition, _MESSAGE_SCHEMA)
    )


def _relay_requests(
    requests: DataFrame, tables: Sequence[PackedTable], next_hops: Sequence[_RelayHop]
) -> DataFrame:
    """Treat each relay as a block: recursively look up the keys it received and return the values to the requesters."""
    table_ids = range(len(tables))

    def get_messages(relay: Block, table_id: int) -> list[Block]:
        return [message for message in relay["parcels"] if message["table"] == table_id]

    def get_keys(relay: Block) -> Iterator[np.ndarray]:
        for table_id in table_ids:
            request_keys = [
                unpack(message["content"]) for message in get_messages(relay, table_id)
            ]
            yield (
                np.hstack(request_keys) if request_keys else np.zeros((0, 0), np.int64)
            )

    def build_responses(relay: Block, lookups: list[np.ndarray]) -> Columns:
        rows = []
        for table_id, values in enumerate(lookups):
            messages = get_messages(relay, table_id)
            payloads = _split_by_request(
                [unpack(message["content"]) for message in messages], values
            )
            rows += [
                (table_id, relay["block"], message["block"], payload)
                for message, payload in zip(messages, payloads)
            ]
        return rows_to_columns(rows, *_MESSAGE_COLUMNS)

    relays = requests.groupBy("receiver").agg(
        collect_list(F.struct("table", "block", "content"))
    )
    return _look_up(
        materialize(relays.toDF("block", "parcels")),
        tables,
        get_keys,
        build_responses,
        _MESSAGE_SCHEMA,
        next_hops,
    )


def _split_by_request(
    request_keys: Sequence[np.ndarray], values: np.ndarray
) -> list[bytes]:
    ends = np.cumsum([keys.shape[1] for keys in request_keys], dtype=np.int64)
    return [pack(part) for part in np.split(values, ends, axis=1)[:-1]]


def _compact_key_columns(keys: np.ndarray) -> list[np.ndarray]:
    """Bit-pack the keys into as few columns as possible, preserving their sort order."""
    compacted = [np.zeros(keys.shape[1], np.int64)]
    free_bits = 63
    for column in keys:
        bit_width = int(column.max(initial=0)).bit_length()
        if bit_width <= free_bits:
            compacted[-1], free_bits = (
                compacted[-1] << bit_width | column,
                free_bits - bit_width,
            )
        else:
            compacted = [*compacted, column]
            free_bits = 63 - bit_width
    return compacted


def _sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and a mask marking each key's first occurrence in sorted order."""
    compacted = _compact_key_columns(keys)
    order = stable_argsort(compacted[-1])
    for column in compacted[-2::-1]:
        order = order[stable_argsort(column[order])]
    return order, mark_run_starts(*(column[order] for column in compacted))


def _assign_group_ids(order: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_first) - 1
    return group_ids


def _search_partition(
    request_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Binary-search a partition's sorted ``keys``. Keys that do not fit into one integer are compared by rank."""
    all_keys = np.hstack([keys, request_keys])
    compacted = _compact_key_columns(all_keys)
    stored, requested = np.split(
        (
            compacted[0]
            if len(compacted) == 1
            else _assign_group_ids(*_sort_and_group_keys(all_keys))
        ),
        [keys.shape[1]],
    )
    indices = np.searchsorted(stored, requested)
    indices[np.append(stored, -1)[indices] != requested] = len(stored)
    return np.pad(values, [(0, 0), (0, 1)]).take(indices, axis=1)


def _route_keys(
    keys: np.ndarray, n_ranges: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty hash ranges, the indices that sort the keys by range, and each range's start offset."""
    range_ids = (hash_columns(keys, keys.shape[1]) >> np.uint64(33)).view(
        np.int64
    ) * n_ranges >> 31
    order = stable_argsort(range_ids)
    starts = np.flatnonzero(mark_run_starts(range_ids[order]))
    return range_ids[order[starts]], order, starts


def _pack_messages(
    array: np.ndarray, order: np.ndarray, starts: np.ndarray
) -> list[bytes]:
    return [
        pack(part) for part in np.split(array.take(order, axis=1), starts, axis=1)[1:]
    ]


def _unpack_messages(messages: pa.ChunkedArray) -> np.ndarray:
    return np.hstack([unpack(message.as_py()) for message in messages])
