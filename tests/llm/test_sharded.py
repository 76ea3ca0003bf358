"""Tests for sharded aggregations and lookups with single-hop and multi-hop routing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plotscout.llm import sharded
from plotscout.llm.sharded import (
    Lookup,
    Route,
    map_blocks,
    sum_by_key,
    unpack_keys,
    unpack_values,
)

BLOCKS, SHARDS, ENTRIES = 24, 27, 24 * 400


@pytest.mark.parametrize("fan_out, hops", [(27, 1), (3, 3)])
def test_sums_and_lookups_match_reference_for_each_route(spark, fan_out, hops):
    def generate_keys(block_id, upper_bound):
        """Generate 400 keys, half of which are the same hot key in every block."""
        return np.random.default_rng(block_id).integers(upper_bound, size=(2, 400)) * (
            np.arange(400) % 2
        )

    def emit_key_counts(block):
        return generate_keys(block["block"][0].as_py(), 30), np.ones((1, 400))

    def build_lookup_result(block, values):
        return pa.table({"block": block["block"], "found": values.tolist()})

    session = spark.newSession()
    session.conf.set(sharded.FAN_OUT.name, fan_out)
    session.conf.set(sharded.RELAY_ENTRIES.name, 300)
    route = Route.sized(
        session, lambda keys: (7 * keys[0] + keys[1]) % 27, SHARDS, ENTRIES
    )
    assert len(route.hops) == hops and all(hop.receivers > 1 for hop in route.hops)

    blocks_df = session.range(0, BLOCKS, 1, 2).toDF("block")
    sums = sum_by_key(blocks_df, emit_key_counts, route).toArrow()
    expected = Counter(
        key for block_id in range(BLOCKS) for key in zip(*generate_keys(block_id, 30))
    )
    assert sorted(sums["shard"].to_pylist()) == list(range(SHARDS))
    assert (
        dict(zip(zip(*unpack_keys(sums["keys"])), *unpack_values(sums["values"])))
        == expected
    )

    sums_df = session.createDataFrame(sums)
    lookup = Lookup(
        sums_df, 1, route, lambda block: generate_keys(block["block"][0].as_py(), 40)
    )
    actual = dict(
        map_blocks(
            blocks_df, build_lookup_result, "block long, found array<double>", [lookup]
        ).collect()
    )
    assert actual == {
        n: [expected[key] for key in zip(*generate_keys(n, 40))] for n in range(BLOCKS)
    }


@pytest.mark.parametrize("shards", [1, 256, 257, 11_500, 20_000_000])
@pytest.mark.parametrize("entries_per_shard", [1 << 20, 1 << 30])
def test_fan_out_and_receiver_load_are_bounded_at_scale(
    spark, shards, entries_per_shard
):
    route = Route.sized(spark, lambda keys: keys[0], shards, shards * entries_per_shard)
    keys = np.random.default_rng(0).integers(shards, size=(1, 200_000))
    while route:
        width, receivers = route.hops[0]
        assert entries_per_shard * width / receivers <= sharded.RELAY_ENTRIES.default
        order, bounds, destinations = route.deal(keys, pa.scalar(5))
        assert len(destinations) <= sharded.FAN_OUT.default
        keys, route = keys[:, order[: bounds[1]]], route.onward
    assert len(np.unique(keys)) == 1


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)))
def test_distinct_preserves_keys_differing_only_in_low_bits(numbers):
    keys, inverse_indices = sharded.distinct(np.array([numbers], np.int64))
    assert (
        keys[0].tolist() == sorted(set(numbers))
        and keys[0, inverse_indices].tolist() == numbers
    )
