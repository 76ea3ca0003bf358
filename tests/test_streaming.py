"""Tests for streaming jobs, both in a single run and incrementally with a mid-batch restart."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plotscout.settings import SHAPEFILE_RANGE_BYTES
from plotscout.sources.deliveries import QUARANTINE_TABLE
from plotscout.sources.namespace import Namespace
from plotscout.streaming.deliveries import (
    FEATURES_TABLE,
    apply_deliveries,
    stream_layer_deliveries,
)
from plotscout.streaming.parcels import stream_parcel_scoring
from plotscout.streaming.services import (
    stream_opening_alerts,
    stream_service_activity,
    stream_service_registry,
)
from tests import tables
from tests.checks import assert_same_rows, collect_rows
from tests.plain_model import Features, ReferenceSelection, group_by, get_centre
from tests.shapefile_writer import make_delivery


def registry(world):
    services = world.updated("services", world.changes("service_changes"))
    return [
        (s.gid, s.town_id, s.brand, *get_centre(s), vars(s).get("change_id"))
        for s in services
    ]


def alerts(world):
    sites, rows = Features(world.run.sites), []
    for change in Features(
        c for c in world.changes("service_changes") if c.op == "open"
    ):
        counts = len(world.run.open_zones.in_buffer_of(change.shape, 500)), len(
            sites.within(change.shape, 200)
        )
        if any(counts):
            rows.append((change.change_id, change.gid, change.changed_at, *counts))
    return rows


def activity(world):
    def get_week_and_town(change):
        return (
            change.changed_at.date() - timedelta(change.changed_at.weekday()),
            change.town_id,
        )

    return [
        (
            *key,
            *(
                sum(change.op == op for change in changes)
                for op in ("open", "update", "close")
            ),
            sum(
                change.received_at - change.changed_at > timedelta(hours=24)
                for change in changes
            ),
        )
        for key, changes in group_by(
            world.changes("service_changes"), get_week_and_town
        ).items()
    ]


def parcel_scores(world):
    latest_changes = {change.gid: change for change in world.changes("parcel_changes")}
    upserts = [change for change in latest_changes.values() if change.op == "upsert"]
    sites = {
        s.gid: (True, s.k, s.score)
        for s in ReferenceSelection(**world.layers() | {"parcels": upserts}).sites
    }
    return [
        (c.gid, c.change_id, *sites.get(c.gid, (False, None, None))) for c in upserts
    ]


STREAMS = [
    (stream_service_registry, "service_changes", registry),
    (stream_opening_alerts, "service_changes", alerts),
    (stream_service_activity, "service_changes", activity),
    (stream_parcel_scoring, "parcel_changes", parcel_scores),
]


def run_with_restart(
    spark,
    job,
    feed,
    rows,
    base_dir: Path,
    monkeypatch,
    preserved_glob: str | None = None,
):
    """Process the rows in two runs, failing the second after its first write and restarting it.

    Files the first run wrote to directories matching `preserved_glob` must not be rewritten.
    """
    source = str(base_dir)
    output = str(base_dir / "out")
    original_replace = Namespace.replace

    def replace_then_fail(store, *args, **kwargs):
        stored = original_replace(store, *args, **kwargs)
        if store.path == output:
            raise InterruptedError
        return stored

    (base_dir / feed).mkdir()
    pq.write_table(rows[len(rows) // 2 :], base_dir / feed / "1.parquet")
    job(spark, source, output)
    preserved_files = list(Path(output).rglob(f"{preserved_glob}/*.parquet"))
    pq.write_table(rows[: len(rows) // 2], base_dir / feed / "2.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Namespace, "replace", replace_then_fail)
        job(spark, source, output)
    result = collect_rows(job(spark, source, output))
    assert bool(preserved_files) == bool(preserved_glob) and all(
        file.exists() for file in preserved_files
    )
    return result


@pytest.mark.parametrize(
    "expected",
    [
        pytest.param(expected_fn, marks=pytest.mark.job(run=job))
        for job, _, expected_fn in STREAMS
    ],
)
def test_single_run_matches_reference(result, world, expected):
    assert_same_rows(result, expected(world))


@pytest.mark.parametrize(("job", "feed", "expected"), STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, world, tmp_path, monkeypatch, job, feed, expected
):
    for layer in world.layers():
        (tmp_path / f"{layer}.parquet").symlink_to(world.folder / f"{layer}.parquet")
    rows = pq.read_table(world.folder / f"{feed}.parquet")
    preserved_glob = "batch_id=0" if job is stream_opening_alerts else None
    result = run_with_restart(
        spark, job, feed, rows, tmp_path, monkeypatch, preserved_glob
    )
    assert_same_rows(result, expected(world))


def test_only_newer_valid_delivery_replaces_layer(spark, tmp_path, monkeypatch):
    def make_zone_delivery(path, count, town_id, day):
        return make_delivery(path, "zones", [{"ZONA": path}] * count, town_id, day)

    first_batch = [
        make_zone_delivery("newest", 3, 1, 5),
        make_zone_delivery("outdated", 4, 2, 0),
        make_zone_delivery("emptied", 2, 3, 0),
        make_zone_delivery("tie a", 1, 4, 0),
    ]
    first_batch += [make_zone_delivery("broken", 1, 5, 0) | {"dbf": None}]
    second_batch = [
        make_zone_delivery("late", 9, 1, 4),
        make_zone_delivery("update", 2, 2, 1),
        make_zone_delivery("empty", 0, 3, 1),
        make_zone_delivery("tie b", 2, 4, 0),
    ]
    second_batch += [make_zone_delivery("newer but broken", 1, 1, 9) | {"shx": b""}]
    tables.write_table(
        tmp_path / "all.parquet", "shapefiles", second_batch + first_batch
    )
    rows = pq.read_table(tmp_path / "all.parquet")

    result = run_with_restart(
        spark,
        stream_layer_deliveries,
        "shapefiles",
        rows,
        tmp_path,
        monkeypatch,
        "town_id=1/*",
    )
    expected = [
        (1, 3, 1, "newest", 3),
        (2, 2, 0, "update", 2),
        (3, 2, 0, "empty", 0),
        (4, 2, 0, "tie b", 2),
    ]
    actual = [
        (r.town_id, r.n_deliveries, r.n_rejected, r.path, r.n_features) for r in result
    ]
    assert_same_rows(actual, [*expected, (5, 1, 1, None, None)])
    store = Namespace(spark, tmp_path / "out")
    assert {row.zona for row in store.read(FEATURES_TABLE).collect()} == {
        "newest",
        "update",
        "tie b",
    }
    assert store.read(QUARANTINE_TABLE).count() == 2


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (stream_service_activity, "service_changes"),
        (stream_opening_alerts, "service_changes"),
        (stream_layer_deliveries, "shapefiles"),
    ],
)
def test_stream_without_input_returns_empty_table(spark, tmp_path, job, feed):
    for layer, rows in tables.make_sample_town().items():
        tables.write_table(tmp_path / f"{layer}.parquet", layer, rows)
    (tmp_path / feed).mkdir()
    assert job(spark, str(tmp_path)).collect() == []


def test_small_new_layers_skip_staging_and_batch_replay_is_idempotent(spark, tmp_path):
    class SpyNamespace(Namespace):
        def overwrite(self, name, *args, **kwargs):
            if name == FEATURES_TABLE:
                staged_towns.append({town for town, _ in kwargs["only"]})
            super().overwrite(name, *args, **kwargs)

    session = spark.newSession()
    zone_counts = {1: 2, None: 1, 3: 60}
    session.conf.set(SHAPEFILE_RANGE_BYTES.name, 2000)
    zone = {"ZONA": "Z", "UPERM": "Educación", "geometry": tables.box(0, 0, 1, 1)}
    deliveries = [
        make_delivery(f"town {town}", "zones", [zone] * n, town)
        for town, n in zone_counts.items()
    ]
    tables.write_table(tmp_path / "batch.parquet", "shapefiles", deliveries)
    store = SpyNamespace(session, tmp_path / "out")
    staged_towns = []
    snapshots = []
    for _ in range(2):
        apply_deliveries(store, session.read.parquet(str(tmp_path / "batch.parquet")))
        snapshots.append(collect_rows(store.read(FEATURES_TABLE)))
    assert staged_towns == [{3}, set(zone_counts)] and len(snapshots[0]) == sum(
        zone_counts.values()
    )
    assert_same_rows(*snapshots)
