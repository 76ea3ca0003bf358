"""Tests for the optimizations that speed up loading many small shapefiles."""

from pathlib import Path

import pyarrow as pa
import pytest

from plotscout import runtime
from plotscout.plans import ingest
from plotscout.sources import shapefiles
from plotscout.sources.deliveries import load_layers
from plotscout.sources.layers import read_table
from plotscout.sources.namespace import Namespace
from tests import tables
from tests.checks import assert_same_rows
from tests.shapefile_writer import make_delivery
from tests.tables import box, point, rectangle
from tests.test_ingest import make_town_deliveries, write_files


def list_files(folder):
    return sorted(path for path in Path(folder).rglob("*") if path.is_file())


def make_small_set_ranges(folder):
    """Write 40 shapefile sets and yield one record range for each.

    The sets vary in geometry, fields, encoding and deleted records.
    """
    multipolygon_with_hole = tables.geometry(
        [[rectangle(0, 0, 9, 9), rectangle(1, 1, 2, 2)], [rectangle(20, 0, 21, 1)]]
    )
    for n in range(40):
        lot = {"AVALUO": n, "DESTINO": "Área", "geometry": box(n, 0, n + 1, 2)}
        layer, records, first = [
            (
                "parcels",
                [
                    lot | {"deleted": True},
                    {"geometry": multipolygon_with_hole},
                    {},
                    lot,
                ],
                0,
            ),
            ("services", [{"NOMBRE": "Ñandú", "geometry": point(n, 2)}], 0),
            ("zones", [], 0),
            ("parcels", [lot] * 3, 1),
            ("parcels", [lot | {"deleted": True}], 0),
        ][n % 5]
        (set_dir := folder / str(n)).mkdir()
        shp = write_files(
            set_dir, make_delivery("", layer, records, cpg="UTF-8" if n % 2 else None)
        )
        bounds = {"first": first, "stop": max(len(records), 1), "first_gid": first}
        yield {"path": str(n), "location": shp.removesuffix(".shp"), **bounds}


@pytest.mark.parametrize("rings", [False, True])
def test_batching_small_files_preserves_per_file_records(tmp_path, monkeypatch, rings):
    def decode(*groups):
        batches = list(
            shapefiles._decode(map(pa.RecordBatch.from_pylist, groups), ["path"], rings)
        )
        return len(batches), [
            record for batch in batches for record in batch.to_pylist()
        ]

    ranges = list(make_small_set_ranges(tmp_path))
    _, unbatched_records = decode(*([record_range] for record_range in ranges))
    assert len(unbatched_records) == 48
    assert decode(ranges) == (1, unbatched_records)

    monkeypatch.setattr(shapefiles, "_BATCH_BYTES", 2000)
    n_batches, records = decode(ranges)
    assert 1 < n_batches < len(ranges)
    assert records == unbatched_records


def test_tasks_delete_staged_files_before_temp_dir_cleanup(
    spark, tmp_path, monkeypatch
):
    latest_listings = {}
    hadoop_path = runtime.hadoop_path

    def path_spy(session, path):
        if Path(path).name.startswith("temporary-"):
            folder = Path(path.removeprefix("file:"))
            latest_listings[folder] = list_files(folder)
        return hadoop_path(session, path)

    session = spark.newSession()
    monkeypatch.setattr(
        runtime,
        "hadoop_path",
        lambda s, path: (path_spy if s is session else hadoop_path)(s, path),
    )
    source = tables.write_tables(tmp_path / "in", shapefiles=make_town_deliveries(1))
    deliveries_df = read_table(session, source, "shapefiles")
    assert (
        load_layers(deliveries_df, Namespace(session, tmp_path / "out"))[0].count()
        == 11
    )
    [(folder, remaining_files)] = latest_listings.items()
    assert remaining_files == []
    assert not folder.exists()


def test_scoring_temporarily_disables_constraint_propagation_and_keeps_input_files(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.constraintPropagation.enabled"
    session = spark.newSession()
    session.conf.set(conf_key, "true")
    observed_values = []
    store_result = ingest.store_result

    def store_result_spy(*args):
        observed_values.append(session.conf.get(conf_key))
        return store_result(*args)

    monkeypatch.setattr(ingest, "store_result", store_result_spy)
    source = tables.write_tables(tmp_path / "in", shapefiles=make_town_deliveries(1))
    staged_df = shapefiles.stage_shapefile_sets(
        read_table(session, source, "shapefiles"), str(tmp_path / "own")
    )
    input_files = list_files(tmp_path / "own")
    namespaces = (Namespace(session, tmp_path / name) for name in ("layers", "out"))
    result = ingest.select_sites_from_deliveries(staged_df, *namespaces)
    assert_same_rows(
        result.select("gid", "puntuacion_final").collect(), tables.SAMPLE_TOWN_SCORES
    )
    assert (observed_values, session.conf.get(conf_key)) == (["false"], "true")
    assert input_files and list_files(tmp_path / "own") == input_files
