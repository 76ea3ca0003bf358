"""Tests for the `shapefile` data source."""

from datetime import date

import pytest

from plotscout.sources.shapefiles import read_shapefile
from tests.checks import assert_same_rows, collect_rows
from tests.shapefile_writer import make_delivery
from tests.tables import box, point
from tests.test_ingest import write_files

LOTS = [
    {
        "AVALUO": n,
        "EXENTO": "TF?"[n % 3],
        "deleted": n % 7 == 0,
        "geometry": box(n, 0, n + 1, 2),
    }
    for n in range(40)
]


def load(spark, *paths, schema=None, **options):
    return spark.read.load(list(map(str, paths)), "shapefile", schema, **options)


def test_rows_and_gids_are_the_same_for_any_range_size(spark, tmp_path):
    path = write_files(
        tmp_path,
        make_delivery("", "parcels", [*LOTS, {"DESTINO": " Área "}], srid=32719),
    )
    expected = collect_rows(read_shapefile(spark, path).orderBy("gid"))
    assert [(r.gid, r.AVALUO) for r in expected[:-1]] == [
        *enumerate(n for n in range(40) if n % 7)
    ]
    for range_bytes, num_partitions in ((1, 41), (1000, 7), (1 << 30, 1)):
        df = load(spark, path, rangeBytes=range_bytes)
        assert df.rdd.getNumPartitions() == num_partitions
        assert collect_rows(df.drop("path")) == expected


def test_recursive_load_merges_shapefile_schemas(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    conflicting_fields = [("AVALUO", "N", 9, 2), ("GID", "C", 3, 0), ("prj", "C", 3, 0)]
    record = {"AVALUO": "2.50", "GID": "own", "prj": "own"}
    write_files(tmp_path, make_delivery("", "parcels", LOTS[1:2]))
    write_files(
        tmp_path / "a",
        make_delivery("", "parcels", [record], fields=conflicting_fields)
        | {"prj": '"Local"'},
    )
    service = {"APERTURA": "20240229", "geometry": point(1, 2)}
    write_files(
        tmp_path / "a" / "b", make_delivery("", "services", [service], srid=None)
    )
    write_files(tmp_path / "a" / "b", make_delivery("", "blocks", []))

    df = load(spark, tmp_path)
    assert df.rdd.getNumPartitions() == 1 and dict(df.dtypes)["TOTAL_PERS"] == "bigint"
    selected_df = df.select(
        "gid", "AVALUO", "EXENTO", "APERTURA", "GID_", "prj", "geometry.srid"
    )
    expected = [
        (0, 1.0, False, None, None, None, 3857),
        (0, 2.5, None, None, "own", "own", 0),
        (0, None, None, date(2024, 2, 29), None, None, 3857),
    ]
    assert_same_rows(selected_df.collect(), expected)
    explicit_schema_df = load(
        spark, tmp_path / "a", schema="AVALUO int, n_shells int, prj string, NONE date"
    )
    assert_same_rows(
        explicit_schema_df.collect(),
        [(3, None, '"Local"', None), (None, 0, None, None)],
    )


def test_empty_path_list_returns_no_rows(spark):
    assert spark.read.format("shapefile").load(paths="[]").collect() == []


def test_corrupt_shapefile_error_includes_file_name(spark, tmp_path):
    delivery = make_delivery("", "parcels", LOTS)
    # Synthetic corruption: write a non-numeric value to the last record's numeric field.
    path = write_files(
        tmp_path, delivery | {"dbf": delivery["dbf"].replace(b" 39", b" xx")}
    )
    assert load(spark, path, schema="gid long").count() == 34
    with pytest.raises(
        Exception, match="Cannot read .*parcels año 1: field AVALUO holds 'xx'"
    ):
        load(spark, path).collect()
