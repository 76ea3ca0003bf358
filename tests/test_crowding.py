"""Test that skewed-cell joins and pyramid sums match brute force with far fewer comparisons."""

import numpy as np
import pytest

from plotscout.operators import grid
from plotscout.operators.pyramid import Pyramid, sum_with_pyramid
from plotscout.operators.spatial import TOUCHES, in_buffer, spatial_join, within
from plotscout.settings import (
    BROADCAST_BYTES,
    CELL_ROWS,
    HOT_KEY_PAIRS,
    PYRAMID_ROW_BYTES,
)
from tests import tables
from tests.checks import assert_same_rows, get_physical_plan
from tests.test_spatial_join import make_layer, generate_mixed_size_shapes


def make_session(spark, settings):
    session = spark.newSession()
    for setting, value in settings.items():
        session.conf.set(setting.name, str(value))
    return session


def generate_skewed_boxes(seed, count=1000):
    """Generate scattered, tightly clustered, thin and overlapping boxes within one grid cell."""
    rng = np.random.default_rng(seed)
    scattered = rng.uniform(1, 30, (count, 2))
    clustered = rng.uniform(20, 20.4, (count, 2))
    strips = np.column_stack([np.full(count, 31), rng.uniform(1, 60, count)])
    overlapping = rng.uniform(5, 6, (30, 2))
    sizes = [(0.3, 0.3), (0.004, 0.004), (12, 0.02), (2, 2)]
    return np.vstack(
        [
            np.hstack([c, c + s])
            for c, s in zip((scattered, clustered, strips, overlapping), sizes)
        ]
    )


@pytest.mark.parametrize(
    "budget", [BROADCAST_BYTES.default, 0], ids=["broadcast", "shuffled"]
)
def test_skewed_cell_comparisons_scale_with_match_count(spark, monkeypatch, budget):
    def divided_spy(*args):
        splits.append(original_divided(*args))
        return splits[-1]

    splits, original_divided = [], grid.divided
    monkeypatch.setattr(grid, "divided", divided_spy)
    session = make_session(
        spark, {CELL_ROWS: 16, HOT_KEY_PAIRS: 100_000, BROADCAST_BYTES: budget}
    )
    a, b = (
        np.vstack(
            [generate_skewed_boxes(seed), [[900, 900, 909, 909], [-500, 0, 3, 4]]]
        )
        for seed in (1, 2)
    )
    left, right = (
        make_layer(session, [tables.box(*box) for box in side])[0] for side in (a, b)
    )
    intersects = ((a[:, None, :2] <= b[:, 2:]) & (b[:, :2] <= a[:, None, 2:])).all(
        axis=2
    )
    matches = spatial_join(left, right).select("gid", "other_gid").collect()
    assert sorted(map(list, matches)) == np.argwhere(intersects).tolist()

    home_counts, cover_counts = (
        dict(side.groupBy("cell").count().collect()) for side in splits[0]
    )
    comparisons = sum(
        count * cover_counts.get(cell, 0) for cell, count in home_counts.items()
    )
    assert comparisons < 8 * len(matches) < len(a) * len(b) / 100


def test_pyramid_sums_match_brute_force(either_spark):
    session = either_spark.newSession()
    session.conf.set(BROADCAST_BYTES.name, BROADCAST_BYTES.get(either_spark))
    session.conf.set(PYRAMID_ROW_BYTES.name, 3000)
    shapes = generate_mixed_size_shapes(2, 500)
    populations = [None if n % 5 == 0 else n for n in range(len(shapes))]
    parcels, parcel_rows = make_layer(
        session, [*generate_mixed_size_shapes(1, 40), tables.box(-9e6, 0, -9e6 + 9, 9)]
    )
    areas, area_rows = make_layer(
        session, shapes, people=populations, one=[1] * len(shapes)
    )

    def sum_population(rows):
        return sum(row.people or 0 for row in rows) or None

    aggregations = {"touched": ("one", TOUCHES), "reached": ("people", in_buffer(1200))}
    expected = [
        (
            parcel.gid,
            len(area_rows.within(parcel.shape)) or None,
            sum_population(area_rows.in_buffer_of(parcel.shape, 1200)),
        )
        for parcel in parcel_rows
    ]
    assert_same_rows(sum_with_pyramid(parcels, areas, aggregations).collect(), expected)


def test_pyramid_uses_single_join_and_pairs_only_boundary_rows(spark):
    offsets = range(-2400, 2400, 30)
    shapes = [tables.box(x, y, x + 20, y + 20) for x in offsets for y in offsets]
    blocks, _ = make_layer(spark, shapes, one=[1] * len(shapes))
    parcel, _ = make_layer(spark, [tables.box(0, 0, 10, 10)])
    near_count, far_count = (
        Pyramid.of(blocks, ["one"], radius).rim_pairs(parcel, [within(radius)]).count()
        for radius in (500, 2000)
    )
    totals_df = sum_with_pyramid(parcel, blocks, {"n": ("one", within(2000))})
    axis_distances = np.maximum(
        np.maximum(np.array(offsets) - 10, -20 - np.array(offsets)), 0
    )
    match_count = (np.hypot(axis_distances, axis_distances[:, None]) <= 2000).sum()
    assert get_physical_plan(totals_df).count("], [other_cell#") == 1
    assert (
        totals_df.collect() == [(0, match_count)]
        and far_count < 5 * near_count
        and far_count < match_count / 7
    )
