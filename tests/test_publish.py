"""Tests for publishing tables to downstream tools."""

import shutil

import pytest

from plotscout.plans import publish
from plotscout.plans.publish import LAYER_NAMES, RESULT_NAME, spatial_tables_publish
from plotscout.sources import projected
from tests import tables
from tests.checks import assert_same_rows, inject_task_failure
from tests.plain_geometry import Shape
from tests.tables import rectangle


def described(shape, is_point=False):
    if not shape:
        return [None] * 5
    wkb_size = (
        9 + 9 * len(shape.polygons) + 4 * len(shape.rings) + 16 * len(shape.points)
    )
    return 21 if is_point else wkb_size, *shape.box


@pytest.mark.job(run=spatial_tables_publish)
def test_every_row_is_published(result, world):
    expected = [
        (
            LAYER_NAMES[layer],
            row.gid,
            1,
            *described(row.shape, layer == "services"),
            None,
        )
        for layer, rows in world.layers().items()
        for row in rows
    ]
    expected += [
        (RESULT_NAME, s.gid, s.k, *described(s.shape), s.score) for s in world.run.sites
    ]
    assert_same_rows(result, expected)


@pytest.fixture(scope="module")
def published(spark, town, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("published")
    spatial_tables_publish(spark, town, str(output_dir))
    return output_dir


def test_parquet_readers_see_only_latest_table_versions(spark, published, tmp_path):
    polygons = [
        [rectangle(0, 0, 9, 9), rectangle(1, 1, 2, 2)],
        [rectangle(20, 0, 21, 1)],
    ]
    parcels = [{"gid": 4, "roll": "1-1", "geometry": tables.geometry(polygons)}]
    output = shutil.copytree(published, tmp_path / "out")
    spatial_tables_publish(
        spark, tables.write_tables(tmp_path / "in", parcels=parcels), str(output)
    )

    parcels_df = spark.read.parquet(f"{tmp_path}/out/datos/table-name=predios")
    (row,) = parcels_df.collect()
    parsed = getattr(spark._jvm, "org.locationtech.jts.io.WKBReader")().read(
        row.geometry
    )
    assert (row.roll, Shape.from_wkt(parsed.toText()).polygons) == ("1-1", polygons)
    assert parcels_df.schema["geometry"].metadata["crs"] == "EPSG:3857"
    assert spark.read.parquet(
        f"{tmp_path}/out/resultados/table-name=resultado_predios"
    ).isEmpty()
    assert row.SHAPE == "SHAPE" and row.XMIN == "XMIN"


@pytest.mark.parametrize(
    "step", ["projecting", "scoring", "writing layers", "writing the result"]
)
def test_task_failure_leaves_no_partial_tables_and_keeps_previous_result(
    spark, published, tmp_path, monkeypatch, step
):
    def with_injected_failure(func, should_fail):
        """Wrap `func` to inject task failures into DataFrame arguments from this session only."""

        def wrapper(*args):
            session_mask = [
                getattr(arg, "sparkSession", None) is session for arg in args
            ]
            fail_mask = [
                in_session and should_fail(*args) for in_session in session_mask
            ]
            return func(
                *(
                    inject_task_failure(arg) if fail else arg
                    for arg, fail in zip(args, fail_mask)
                )
            )

        return wrapper

    session = spark.newSession()
    output = shutil.copytree(published, tmp_path / "out")
    module, func_name, should_fail = {
        "projecting": (projected, "project", lambda *_: True),
        "scoring": (publish, "materialize", lambda *_: True),
        "writing layers": (publish, "_store", lambda _, name, df: name != RESULT_NAME),
        "writing the result": (
            publish,
            "_store",
            lambda _, name, df: name == RESULT_NAME,
        ),
    }[step]
    monkeypatch.setattr(
        module,
        func_name,
        with_injected_failure(getattr(module, func_name), should_fail),
    )
    layers = {name: rows[:-1] for name, rows in tables.make_sample_town().items()}
    with pytest.raises(Exception, match="made to fail"):
        spatial_tables_publish(
            session, tables.write_tables(tmp_path / "in", **layers), str(output)
        )

    table_paths = (
        name.replace(".", "/table-name=")
        for name in (*LAYER_NAMES.values(), RESULT_NAME)
    )
    counts = [
        spark.read.parquet(f"{output}/{table_path}").count()
        for table_path in table_paths
    ]
    assert counts == (
        [10, 7, 9, 1, 8] if step == "writing the result" else [11, 8, 10, 2, 8]
    )
