"""Sums and lookups by key, for entries too small and numerous to shuffle as individual rows.

An n-gram takes about four bytes, and a Spark row ten times that, so entries are shuffled in bulk:
each *block* of the corpus deduplicates its keys and sends one packed row to each *shard*. Even a
hot key reaches its shard at most once per block.

The numbers of blocks and shards both grow with the corpus, so one row per pair would scale
quadratically. With many shards, a block instead sends to a few *ranges* of consecutive shards.
Each range's intermediate reducers, or *relays*, merge their keys and forward them to narrower
ranges.

Keys are int64 matrices and values float64 matrices, with one column per entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from plotscout.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    mix64,
    run_offsets,
)
from plotscout.operators.frames import stack
from plotscout.settings import Setting

# Maximum rows emitted per block or relay, and the approximate number of entries per relay.
FAN_OUT = Setting("spark.plotscout.fanOut", 256)
RELAY_ENTRIES = Setting("spark.plotscout.relayEntries", 2 << 20)

ENTRIES_SCHEMA = "shard long, size long, keys array<binary>, values array<binary>"
_REQUESTS_SCHEMA = "shard long, size long, keys array<binary>, block long"
_LOOKUP_KEYS_SCHEMA = "block long, size long, keys array<binary>"
_RESPONSES_SCHEMA = "block long, shard long, values array<binary>"

Rows = pa.Table | pa.RecordBatch
Partitioner = Callable[[np.ndarray], np.ndarray]


class Hop(NamedTuple):
    """A shuffle stage to ranges of `width` shards, each load-balanced across `receivers`."""

    width: int
    receivers: int


class Route(NamedTuple):
    """A partitioner and the shuffle hops that lead to its shards. The last hop has a width of 1."""

    shard_of: Partitioner
    hops: tuple[Hop, ...]

    @classmethod
    def sized(
        cls,
        spark: SparkSession,
        partitioner: Partitioner,
        shards: int,
        num_entries: int,
    ) -> Route:
        """Builds the shortest route for the given shard and entry counts within `FAN_OUT`."""
        fan_out = max(FAN_OUT.get(spark), 2)
        entries_per_relay = RELAY_ENTRIES.get(spark)
        levels = next(n for n in count(1) if fan_out**n >= shards)
        branching_factor = next(n for n in count(1) if n**levels >= shards)
        widths = (branching_factor**level for level in reversed(range(levels)))
        return cls(
            partitioner,
            tuple(
                Hop(w, num_entries * w // (shards * entries_per_relay) + 1)
                for w in widths
            ),
        )

    @property
    def onward(self) -> Route | None:
        """The remaining route after the first hop, or None if that hop is the last."""
        return self._replace(hops=self.hops[1:]) if self.hops[1:] else None

    def deal(self, keys: np.ndarray, sender: pa.Scalar) -> tuple[np.ndarray, ...]:
        """Partitions keys for the first hop. Returns the sort order, group bounds and receivers."""
        width, num_receivers = self.hops[0]
        range_ids = self.shard_of(keys) // width
        order = np.argsort(
            range_ids.astype(np.min_scalar_type(range_ids.max())), kind="stable"
        )
        bounds = run_offsets(range_ids[order])
        salt = int(mix64(np.array([sender.as_py()]))[0]) % num_receivers
        return order, bounds, range_ids[order[bounds[:-1]]] * num_receivers + salt


class Lookup(NamedTuple):
    """An `ENTRIES_SCHEMA` table with `width` values per key, its `route` from keys to shards, and
    a function that extracts a block's lookup keys."""

    table: DataFrame
    width: int
    route: Route
    keys_of: Callable[[Rows], np.ndarray]


def _to_varints(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    widths = np.ones(len(numbers), np.uint8)
    for shift in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        widths += numbers >= 1 << shift
    offsets = sizes_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(numbers):
        data[positions] = numbers.astype(np.uint8) | 0x80
        continued = np.flatnonzero(numbers > 0x7F)
        numbers = numbers[continued] >> 7
        positions = positions[continued] + 1
    data[offsets[1:] - 1] &= 0x7F
    return to_binary_array(data, offsets[bounds])


def _from_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data = np.frombuffer(flatten_bytes(column)[0], np.uint8)
    positions = np.flatnonzero(data < 0x80)
    numbers = data[positions].astype(np.uint64)
    pending = np.arange(len(positions))
    while len(continued := np.flatnonzero(data[positions - 1] > 0x7F)):
        pending = pending[continued]
        positions = positions[continued] - 1
        numbers[pending] = numbers[pending] << 7 | data[positions] & 0x7F
    return numbers


def pack(matrix: np.ndarray, bounds: np.ndarray | None = None) -> pa.ListArray:
    """Serializes entries into one row per interval of `bounds`, or a single row by default.

    Numbers are encoded as varints. Floats are byte-swapped so that round values take fewer bytes.
    """
    bounds = np.array([0, matrix.shape[1]]) if bounds is None else bounds
    numbers = (matrix.byteswap() if matrix.dtype == np.float64 else matrix).view(
        np.uint64
    )
    fields = pa.concat_arrays([_to_varints(field, bounds) for field in numbers])
    row_major_order = np.arange(len(fields)).reshape(len(matrix), -1).T.ravel()
    return to_list_array(
        fields.take(row_major_order), np.arange(len(bounds)) * len(matrix)
    )


def unpack_keys(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserializes the integers in all rows of a packed column, which must not be empty."""
    fields = [
        _from_varints(pc.list_element(column, field)) for field in range(len(column[0]))
    ]
    return np.array(fields).view(np.int64)


def unpack_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_keys(column).view(np.float64).byteswap()


def _unpack_entries(rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    return unpack_keys(rows["keys"]), unpack_values(rows["values"])


def _sort_codes(keys: np.ndarray) -> np.ndarray:
    """Maps each key to an order-preserving integer. Composite key fields must be non-negative."""
    codes = keys[0]
    for field in keys[1:]:
        if (int(codes.max(initial=0)) + 1) * (int(field.max(initial=0)) + 1) >> 63:
            codes = np.unique_inverse(codes)[1]
            field = np.unique_inverse(field)[1]
        codes = codes * (field.max(initial=0) + 1) + field
    return codes


def _fast_argsort(codes: np.ndarray) -> np.ndarray:
    """Returns the indices that sort an integer array; several times faster than `argsort`.

    Each value's leading bits are packed above its index and sorted. If that truncates any bits, a
    merge sort finishes the nearly sorted result in roughly linear time.
    """
    packed = (codes - codes.min()).view(np.uint64)
    index_bits = len(codes).bit_length()
    truncated_bits = max(int(packed.max()).bit_length() + index_bits - 64, 0)
    packed >>= truncated_bits
    packed <<= index_bits
    packed |= np.arange(len(codes), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(codes[order], kind="stable")] if truncated_bits else order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns the distinct keys in ascending order and the inverse indices, like `np.unique`."""
    codes = _sort_codes(keys)
    inverse = np.empty(len(codes), np.int64)
    if not len(codes):
        return keys, inverse
    order = _fast_argsort(codes)
    codes = codes.take(order)
    is_first = np.r_[True, codes[1:] != codes[:-1]]
    inverse[order] = is_first.cumsum() - 1
    return keys.take(order.take(np.flatnonzero(is_first)), axis=1), inverse


def _sum_duplicate_keys(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, inverse = distinct(keys)
    return keys, np.array([np.bincount(inverse, field) for field in values])


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def sum_by_key(
    blocks: DataFrame,
    extract_entries: Callable[[Rows], tuple[np.ndarray, np.ndarray]],
    route: Route,
    lookups: Sequence[Lookup] = (),
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Sums values by key into an `ENTRIES_SCHEMA` table with one row per shard.

    `extract_entries` maps a block and its results from `lookups` to keys and values. `finalize`
    maps the sums to the output values. Blocks are identified by the `block` column.
    """

    def combine_and_partition(
        current_route: Route, sender: pa.Scalar, *entries: np.ndarray
    ) -> pa.Table:
        keys, values = _sum_duplicate_keys(*entries)
        order, bounds, shards = current_route.deal(keys, sender)
        keys, values = (
            pack(matrix.take(order, axis=1), bounds) for matrix in (keys, values)
        )
        return pa.table(
            {"shard": shards, "size": np.diff(bounds), "keys": keys, "values": values}
        )

    def process_block(block: Rows, *lookup_results: np.ndarray) -> pa.Table:
        return combine_and_partition(
            route, block["block"][0], *extract_entries(block, *lookup_results)
        )

    def apply_relays(
        partial_sums: DataFrame, remaining_route: Route | None
    ) -> DataFrame:
        def relay(rows: pa.Table) -> pa.Table:
            return combine_and_partition(
                remaining_route, rows["shard"][0], *_unpack_entries(rows)
            )

        if remaining_route is None:
            return partial_sums
        return apply_relays(
            partial_sums.groupBy("shard").applyInArrow(relay, ENTRIES_SCHEMA),
            remaining_route.onward,
        )

    def reduce_shard(rows: pa.Table) -> pa.Table:
        keys, sums = _sum_duplicate_keys(*_unpack_entries(rows))
        header = {"shard": rows["shard"][:1], "size": [keys.shape[1]]}
        return pa.table(header | {"keys": pack(keys), "values": pack(finalize(sums))})

    route = route._replace(hops=(*route.hops[:-1], Hop(1, 1)))
    partial_sums = apply_relays(
        map_blocks(blocks, process_block, ENTRIES_SCHEMA, lookups), route.onward
    )
    return partial_sums.groupBy("shard").applyInArrow(reduce_shard, ENTRIES_SCHEMA)


def map_blocks(
    blocks: DataFrame,
    function: Callable[..., pa.Table],
    schema: str,
    lookups: Sequence[Lookup] = (),
) -> DataFrame:
    """Calls `function` with each row of `blocks` and that row's result from each lookup.

    Values default to 0 for keys missing from a lookup table. With lookups, the `block` column must
    be a unique key, and `blocks` must be deterministic because it is read more than once.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            yield from function(block).to_batches()

    if not lookups:
        return blocks.mapInArrow(map_batches, schema)
    lookup_specs = [(lookup.route, lookup.keys_of) for lookup in lookups]

    def apply_with_lookups(block: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_results = []
        for lookup_id, (route, extract_keys) in enumerate(lookup_specs):
            keys, inverse = distinct(extract_keys(block))
            request_positions = np.empty(keys.shape[1], np.int64)
            request_positions[route.deal(keys, block["block"][0])[0]] = np.arange(
                len(request_positions)
            )
            lookup_responses = responses.filter(
                pc.equal(responses["lookup"], lookup_id)
            ).sort_by("shard")
            lookup_results.append(
                unpack_values(lookup_responses["values"]).take(
                    request_positions[inverse], axis=1
                )
            )
        return function(block, *lookup_results)

    responses = stack(
        _lookup_values(blocks, *lookup).withColumn("lookup", lit(lookup_id))
        for lookup_id, lookup in enumerate(lookups)
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(apply_with_lookups, schema)


def _lookup_values(
    blocks: DataFrame,
    table: DataFrame,
    width: int,
    route: Route,
    extract_keys: Callable[[Rows], np.ndarray],
) -> DataFrame:
    """Looks up each block's distinct keys. Returns only values, in request order per receiver."""

    def build_requests(block: Rows) -> pa.Table:
        keys, _ = distinct(extract_keys(block))
        order, bounds, shards = route.deal(keys, block["block"][0])
        keys = pack(keys.take(order, axis=1), bounds)
        block_ids = pa.repeat(block["block"][0], len(shards))
        return pa.table(
            {"shard": shards, "size": np.diff(bounds), "keys": keys, "block": block_ids}
        )

    def build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
        bounds = sizes_to_offsets(requests["size"].to_numpy())
        values = np.zeros((width, bounds[-1]))
        if len(requests) and len(shard):
            all_keys = np.hstack(
                [unpack_keys(shard["keys"]), unpack_keys(requests["keys"])]
            )
            shard_codes, request_codes = np.split(
                _sort_codes(all_keys), [shard["size"][0].as_py()]
            )
            order = _fast_argsort(request_codes)
            positions = np.empty_like(request_codes)
            positions[order] = np.searchsorted(shard_codes[:-1], request_codes[order])
            values = unpack_values(shard["values"]).take(positions, axis=1) * (
                shard_codes[positions] == request_codes
            )
        return requests.select(["block", "shard"]).append_column(
            "values", pack(values, bounds)
        )

    requests = map_blocks(blocks, build_requests, _REQUESTS_SCHEMA)
    receiver_entries = _build_receiver_entries(requests, table, width, route)
    return (
        requests.groupBy("shard")
        .cogroup(receiver_entries.groupBy("shard"))
        .applyInArrow(build_responses, _RESPONSES_SCHEMA)
    )


def _build_receiver_entries(
    requests: DataFrame, table: DataFrame, width: int, route: Route
) -> DataFrame:
    """Returns an `ENTRIES_SCHEMA` row per receiver: a shard replica or a relay's lookup results."""

    def merge_requests(rows: pa.Table) -> pa.Table:
        keys, _ = distinct(unpack_keys(rows["keys"]))
        return pa.table(
            {"block": rows["shard"][:1], "size": [keys.shape[1]], "keys": pack(keys)}
        )

    def to_shard_row(relay: pa.Table, values: np.ndarray) -> pa.Table:
        return relay.rename_columns({"block": "shard"}).append_column(
            "values", pack(values)
        )

    if route.onward is None:
        num_replicas = route.hops[0].receivers
        first_replica = col("shard") * num_replicas
        return table.withColumn(
            "shard", explode(sequence(first_replica, first_replica + num_replicas - 1))
        )
    relays = requests.groupBy("shard").applyInArrow(merge_requests, _LOOKUP_KEYS_SCHEMA)
    next_lookup = Lookup(
        table, width, route.onward, lambda relay: unpack_keys(relay["keys"])
    )
    return map_blocks(relays, to_shard_row, ENTRIES_SCHEMA, [next_lookup])
