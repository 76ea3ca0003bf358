"""Tests for the batch jobs that process change feeds."""

from datetime import date

import pytest

from plotscout.operators.selection import RESULT_TABLE
from plotscout.operators.merging import KeyedTable
from plotscout.plans import updates
from plotscout.sources.namespace import Namespace
from tests import tables
from tests.checks import assert_same_rows, collect_rows
from tests.plain_model import (
    Features,
    ReferenceSelection,
    group_by_town,
    group_by,
    people,
    get_centre,
)


def merged_parcels(world):
    roll_by_gid = {parcel.gid: parcel.roll for parcel in world.table("parcels")}
    return [
        (
            p.gid,
            p.town_id,
            roll_by_gid.get(p.gid),
            p.land_use,
            p.appraisal,
            *get_centre(p),
            vars(p).get("change_id"),
        )
        for p in world.updated("parcels", world.changes("parcel_changes"))
    ]


@pytest.mark.job(run=updates.parcels_merge)
def test_parcels_merge(result, world):
    assert_same_rows(result, merged_parcels(world))


@pytest.mark.job(run=updates.service_history)
def test_service_history(result, world):
    expected = []
    for gid, records in group_by(
        [*world.table("services"), *world.changes("service_changes")], lambda r: r.gid
    ).items():
        timestamps = [vars(record).get("changed_at") for record in records] + [None]
        versions = [
            v
            for v in zip(records, timestamps, timestamps[1:])
            if vars(v[0]).get("op") != "close"
        ]
        for version, (record, valid_from, valid_to) in enumerate(versions, 1):
            expected.append(
                (gid, version, valid_from, valid_to, record.brand, *get_centre(record))
            )
    assert_same_rows(result, expected)


@pytest.mark.job(run=updates.site_scores_refresh)
def test_incremental_refresh_matches_full_recompute(result, world):
    updated_layers = {
        f"{name}s": world.updated(f"{name}s", world.changes(f"{name}_changes"))
        for name in ("parcel", "service")
    }
    old_scores, new_scores = (
        {s.gid: s.score for s in run.sites}
        for run in (world.run, ReferenceSelection(**world.layers() | updated_layers))
    )

    def classify_change(gid):
        if gid in old_scores and gid in new_scores:
            return (
                "changed" if abs(old_scores[gid] - new_scores[gid]) > 0.001 else "same"
            )
        return "removed" if gid in old_scores else "added"

    assert_same_rows(
        result,
        [
            (gid, classify_change(gid), old_scores.get(gid), new_scores.get(gid))
            for gid in old_scores | new_scores
        ],
    )


@pytest.mark.job(run=updates.coverage_by_month)
def test_coverage_by_month(result, world):
    def get_month_index(change):
        return change.changed_at.year * 12 + change.changed_at.month - 1

    changes = world.changes("service_changes")
    expected = []
    for month_index in range(
        get_month_index(changes[0]), get_month_index(changes[-1]) + 1
    ):
        services = Features(
            world.updated(
                "services", (c for c in changes if get_month_index(c) <= month_index)
            )
        )
        for town, blocks in group_by_town(world.layer("blocks")).items():
            covered_pop = people(
                block for block in blocks if services.within(block.shape, 500)
            )
            expected.append(
                (
                    date(month_index // 12, month_index % 12 + 1, 1),
                    town,
                    people(blocks),
                    covered_pop,
                )
            )
    assert_same_rows(result, expected)


def test_coverage_over_many_years(spark, tmp_path):
    changes = [
        {
            "gid": 1,
            "op": op,
            "changed_at": tables.NEW_YEAR.replace(year),
            "geometry": tables.point(0, 510),
        }
        for op, year in (("open", 2020), ("close", 2026), ("open", 2027))
    ]
    source = tables.write_tables(
        tmp_path,
        blocks=[{"gid": 0, "total_pers": 7, "geometry": tables.box(0, 0, 10, 10)}],
        service_changes=tables.add_row_numbers(changes, "change_id"),
    )
    rows = updates.coverage_by_month(spark, source).orderBy("month_start").collect()
    assert [row.covered_pop for row in rows] == [7] * 72 + [0] * 12 + [7]


def test_interrupted_merge_completes_on_retry(
    spark, source, world, tmp_path, monkeypatch
):
    original_patch = KeyedTable.patch

    def fail_before_ledger_write(self, *args):
        if (self.store.path, self.name) == (str(tmp_path), "parcels_applied"):
            raise InterruptedError
        original_patch(self, *args)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(KeyedTable, "patch", fail_before_ledger_write)
        updates.parcels_merge(spark, source, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            collect_rows(updates.parcels_merge(spark, source, str(tmp_path))),
            merged_parcels(world),
        )

    invalid_change_ids = {c.change_id for c in world.table("parcel_changes")} - {
        c.change_id for c in world.changes("parcel_changes")
    }
    quarantined_rows = (
        Namespace(spark, tmp_path).read("parcel_changes_quarantine").collect()
    )
    assert sorted(row.change_id for row in quarantined_rows) == sorted(
        invalid_change_ids
    )


def test_refresh_updates_stored_result_and_is_idempotent(spark, tmp_path):
    def make_change_feed(*changes):
        rows = [
            dict(zip(("gid", "op", "geometry"), c), changed_at=tables.NEW_YEAR)
            for c in changes
        ]
        return tables.add_row_numbers(rows, "change_id")

    source = tables.write_tables(
        tmp_path / "in",
        **tables.make_sample_town(),
        parcel_changes=make_change_feed(
            (1, "delete", None), (10, "upsert", tables.box(9900, 0, 9960, 50))
        ),
        service_changes=make_change_feed((1, "close", None)),
    )
    store = Namespace(spark, tmp_path / "out")
    expected = [*[(2, 2020, 2232)] * 4, (5, 9150, 2024), (7, -201, 0), (10, 9960, 2000)]
    for _ in range(2):
        updates.site_scores_refresh(spark, source, store.path)
        stored_df = store.read(RESULT_TABLE).selectExpr(
            "gid", "geometry.coords[0][0][1].x", "puntuacion_final"
        )
        assert_same_rows(stored_df.collect(), expected)
