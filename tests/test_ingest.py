"""Tests for shapefile reading, validation and loading, and the end-to-end pipeline."""

import random
import struct
from datetime import date
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plotscout.cli import main
from plotscout.operators.selection import RESULT_TABLE
from plotscout.plans import ingest
from plotscout.plans.differences import delivery_diff
from plotscout.plans.scores import site_scores_per_town
from plotscout.sources.catalog import SQL_NAMES
from plotscout.sources.deliveries import QUARANTINE_TABLE
from plotscout.sources.layers import LAYERS, read_table
from plotscout.sources.namespace import Namespace
from plotscout.sources.shapefile_format import DECODING_ERRORS, Shapefile
from plotscout.sources.shapefiles import stage_shapefile_sets, read_shapefile
from tests import tables
from tests.checks import assert_same_rows, collect_rows
from tests.plain_geometry import Shape, from_plane
from tests.plain_model import ReferenceSelection, group_by_town
from tests.shapefile_writer import (
    FIELDS,
    encode_dbf_file,
    make_delivery,
    encode_polygon_record,
)
from tests.tables import box, point, rectangle

ZONE = {"ZONA": "Z1", "UPERM": "Educación", "geometry": box(0, 0, 1, 1)}


def make_corrupt_deliveries():
    """Build deliberately invalid synthetic deliveries, each named after its expected status."""
    valid = make_delivery("", "zones", [ZONE, ZONE | {"deleted": True}, ZONE])
    shp = valid["shp"]
    shx = valid["shx"]
    dbf = valid["dbf"]
    overrides_by_status = {
        "unknown_layer": [{"layer": "Zones", "shp": None}],
        "missing_file": [{"shp": None}, {"shx": None, "dbf": b""}, {"dbf": None}],
        "corrupt": [
            {"shp": shp[:-8], "prj": "junk"},
            {"shp": b"junk" * 40},
            {"shx": b""},
            {"dbf": dbf[:-20]},
            {"dbf": dbf[:10]},
            {"dbf": dbf.replace("ó".encode(), b"\xff\xff")},
            {"shp": shp[:108] + b"\x63" + shp[109:]},
            {"shp": shp[:144] + b"\xff\xff\xff\x7f" + shp[148:]},
            {"shx": shx[:100] + b"\x7f" + shx[101:]},
        ],
        "count_mismatch": [
            {"dbf": encode_dbf_file([ZONE] * n, FIELDS["zones"]), "prj": ""}
            for n in (2, 30)
        ],
        "unknown_crs": [
            {"prj": 'LOCAL_CS["Town_Grid"]'},
            {"prj": '"WGS_1984_UTM_Zone_61S"'},
        ],
        "wrong_type": [{"layer": "services"}],
        "missing_field": [
            {"dbf": dbf.replace(b"UPERM", b"uperm")},
            {"layer": "blocks"},
        ],
    }
    return [
        valid
        | override
        | {
            "path": f"{status}/{index}",
            "delivered_at": tables.NEW_YEAR.replace(2030),
        }
        for status, overrides in overrides_by_status.items()
        for index, override in enumerate(overrides)
    ]


def make_town_deliveries(town_id, srid=3857, cpg="UTF-8"):
    def reproject_row(layer, row):
        shape = Shape.read(row["geometry"], layer == "services")
        return row | {
            "geometry": tables.geometry(shape.polygons, srid, row["geometry"]["kind"])
        }

    return [
        make_delivery(
            f"{town_id}/{layer}",
            layer,
            [reproject_row(layer, r) for r in rows],
            town_id,
            5,
            srid,
            cpg,
        )
        for layer, rows in tables.make_sample_town().items()
    ]


def write_files(directory, delivery):
    for extension in ("shp", "shx", "dbf", "prj", "cpg"):
        if (data := delivery[extension]) is not None:
            path = directory / f"{delivery['layer']} año 1.{extension}"
            path.write_bytes(data.encode() if isinstance(data, str) else data)
    return str(directory / f"{delivery['layer']} año 1.shp")


def test_validation_reports_first_error_and_flags_current_delivery(
    either_spark, tmp_path
):
    valid = [
        make_delivery("z", "zones", [ZONE], day=1, srid=None),
        make_delivery(
            "a/z", "zones", [ZONE, ZONE | {"deleted": True}], day=2, srid=32719
        ),
        make_delivery("a/ñ", "zones", [], day=2, srid=32605),
        make_delivery("b", "zones", [ZONE] * 9, town_id=2, srid=4326),
    ]
    source = tables.write_tables(
        tmp_path / "in", shapefiles=valid + make_corrupt_deliveries()
    )
    namespace = Namespace(either_spark, tmp_path / "out")
    result_df = ingest.delivery_validation(either_spark, source, namespace.path).drop(
        "town_id", "layer"
    )
    expected = [("z", "ok", 3857, 1, False), ("a/z", "ok", 32719, 1, False)]
    expected += [("a/ñ", "ok", 32605, 0, True), ("b", "ok", 4326, 9, True)]
    expected_invalid = [
        (row["path"], row["path"].split("/")[0], None, None, False)
        for row in make_corrupt_deliveries()
    ]
    assert_same_rows(result_df.collect(), expected + expected_invalid)

    details = dict(namespace.read(QUARANTINE_TABLE).select("path", "detail").collect())
    assert len(details) == len(expected_invalid)
    assert (details["missing_file/1"], details["missing_field/0"]) == ("shx", "UPERM")


def test_scan_parses_types_and_assigns_gids_regardless_of_file_splits(
    either_spark, tmp_path
):
    parcels = [
        {"AVALUO": n, "deleted": n % 7 == 0, "geometry": box(n, 0, n + 1, 2)}
        for n in range(60)
    ]
    multipolygon = [
        [rectangle(0, 0, 9, 9), rectangle(1, 1, 2, 2)],
        [rectangle(20, 0, 21, 1)],
    ]
    edge_cases = [
        {
            "DESTINO": "  Área  Verde ",
            "EXENTO": "T",
            "geometry": tables.geometry(multipolygon),
        },
        {"AVALUO": -5, "EXENTO": "?"},
    ]
    shop = {"NOMBRE": "Ñandú", "APERTURA": "20240229", "geometry": point(-71.5, -33)}
    deliveries = [
        make_delivery("large", "parcels", parcels),
        make_delivery(
            "../versión 2",
            "parcels",
            edge_cases,
            cpg=None,
            fields=FIELDS["parcels"][::-1],
        ),
        make_delivery("/shops", "services", [shop], srid=4326),
        *make_corrupt_deliveries(),
    ]
    source = tables.write_tables(tmp_path, shapefiles=deliveries)
    active_records = list(enumerate(n for n in range(60) if n % 7))
    expected = [
        *(
            ("large", gid, "Polygon", 1, 0, n, 0, n + 1, 2, None, n, None, None, None)
            for gid, n in active_records
        ),
        (
            "../versión 2",
            0,
            "MultiPolygon",
            2,
            1,
            0,
            0,
            21,
            9,
            "Área  Verde",
            None,
            True,
            None,
            None,
        ),
        ("../versión 2", 1, *[None] * 8, -5, None, None, None),
        (
            "/shops",
            0,
            "Point",
            0,
            0,
            -71.5,
            -33,
            -71.5,
            -33,
            None,
            None,
            None,
            "Ñandú",
            date(2024, 2, 29),
        ),
    ]
    assert_same_rows(ingest.shapefile_scan(either_spark, source).collect(), expected)
    numbered_df = ingest.assign_gid(either_spark, source).where("path = 'large'")
    assert_same_rows(
        numbered_df.collect(), [("large", gid, n, 0) for gid, n in active_records]
    )


def test_fuzzed_input_raises_only_decoding_errors():
    rng = random.Random(3)
    records = [
        {
            "DESTINO": "año",
            "AVALUO": 7,
            "EXENTO": "T",
            "geometry": tables.geometry(tables.generate_polygons(rng, 0, 0, 9)),
        }
        for _ in range(8)
    ]
    delivery = make_delivery("", "parcels", records)
    outcomes = set()
    for _ in range(3000):
        files = [bytearray(delivery[name]) for name in ("shp", "shx", "dbf")]
        for file in rng.choices(files, k=2):
            file[rng.randrange(len(file))] = rng.choice([0, 1, 5, 127, 255])
        try:
            shapefile = Shapefile(
                *(pa.BufferReader(bytes(file)) for file in files), "UTF-8"
            )
            shapefile.attributes(0, 8)
            shapefile.rings(0, 8)
        except DECODING_ERRORS:
            outcomes.add("rejected")
        else:
            shapefile.shapes(0, 8)["coords"].validate(full=True)
            outcomes.add("read")
    assert outcomes == {"rejected", "read"}


def test_reads_shapefile_with_uppercase_extensions_and_registered_crs(spark, tmp_path):
    delivery = make_delivery(
        "", "services", [{"NOMBRE": "Ñandú", "geometry": point(1, 2)}], cpg=None
    )
    delivery |= {"prj": b'PROJCS["Town_Grid"]', "cpg": b"88591"}
    for extension in ("SHP", "SHX", "DBF", "Prj", "cpG"):
        (tmp_path / f"shops.{extension}").write_bytes(delivery[extension.lower()])
    registry_df = spark.sql("SELECT 990001L AS srid, 'Town_Grid' AS name")
    shop = read_shapefile(
        spark, str(tmp_path / "shops.SHP"), registry=registry_df
    ).first()
    assert (shop.geometry.srid, shop.NOMBRE) == (990001, "Ñandú")


def test_folder_import_loads_nested_shapefiles_and_quarantines_invalid_sets(
    spark, tmp_path
):
    def make_file_rows(stem, records, encoding="UTF-8", **overrides):
        delivery = make_delivery("", "services", records, cpg=encoding) | overrides
        contents = (
            (name, delivery[name.lower()])
            for name in ("shp", "SHX", "Dbf", "prj", "CPG")
        )
        return [
            {"path": f"{stem}.{name}", "content": c}
            for name, c in contents
            if c is not None
        ]

    shop = {"NOMBRE": " Café €", "APERTURA": "20240229", "geometry": point(1, 2)}
    file_rows = [
        *make_file_rows(
            "año 1/v2.1/_shops",
            [shop, {"deleted": True}, {}],
            "cp1252",
            cpg="ANSI 1252\n",
        ),
        *make_file_rows("top", [shop], cpg="65001", prj='PROJCS["Town_Grid"]'),
        *make_file_rows("a/empty", []),
        *make_file_rows("a/missing_file", [shop], shx=None, cpg="System"),
        *make_file_rows("a/unknown_encoding", [shop], cpg="System", shp=b""),
        *make_file_rows("a/corrupt", [shop], shp=b""),
        {"path": "top.shp.xml", "content": b"<stray/>"},
    ]
    registry = [{"srid": 990001, "name": "Town_Grid"}]
    source = tables.write_tables(
        tmp_path / "in", survey_files=file_rows, coordinate_systems=registry
    )
    error_statuses = ("missing_file", "unknown_encoding", "corrupt")
    expected = [
        ("año 1/v2.1/_shops", 0, "ok", 3857, 2, 1, ["NOMBRE=Café €"]),
        ("año 1/v2.1/_shops", 1, "ok", 3857, 2, 0, []),
        ("top", 0, "ok", 990001, 2, 1, ["NOMBRE=Café €"]),
        ("a/empty", None, "ok", 3857, 2, None, None),
        *((f"a/{status}", None, status, *[None] * 4) for status in error_statuses),
    ]
    namespace = Namespace(spark, tmp_path / "out")
    for _ in range(2):
        result_df = ingest.shapefile_folder_import(spark, source, namespace.path)
        assert_same_rows(result_df.collect(), expected)
    types_df = namespace.read("imported_records").selectExpr(
        "schema_of_variant(attributes.APERTURA)"
    )
    assert_same_rows(types_df.collect(), [("DATE",), ("DATE",), (None,)])
    assert namespace.read("import_quarantine").count() == len(error_statuses)


def test_layer_load_supports_thousands_of_fields(spark, tmp_path):
    deliveries = []
    for town_id in range(3):
        fields = [(f"F{town_id}_{n}", "C", 1, 0) for n in range(667)]
        record = {name: "x" for name, *_ in fields}
        deliveries.append(
            make_delivery(
                f"town {town_id}", "parcels", [record], town_id, fields=fields
            )
        )
    source = tables.write_tables(tmp_path / "in", shapefiles=deliveries)
    assert ingest.layer_load(spark, source, str(tmp_path / "out")).count() == 3
    saved_table = pq.read_table(Namespace(spark, tmp_path / "out").location("parcels"))
    assert sum(column.null_count == 2 for column in saved_table.columns) == 2001


def test_towns_with_identical_files_get_identical_rankings(spark, tmp_path):
    deliveries = [
        *make_town_deliveries(1),
        *make_town_deliveries(2),
        *make_town_deliveries(3)[1:],
    ]
    source = tables.write_tables(tmp_path / "in", shapefiles=deliveries)
    ranked = [
        (2, 2040, 2000, 25),
        (5, 2024, 9125, 25),
        (10, 2000, 9925, 25),
        (1, 1260, 1225, 25),
    ]
    expected = [
        (town_id, gid, rank, score, *[None] * 4, *from_plane(x, y, 4326))
        for town_id in (1, 2)
        for rank, (gid, score, x, y) in enumerate([*ranked, (7, 0, -450.5, -25)], 1)
    ]
    assert_same_rows(
        ingest.site_ranking_from_files(spark, source).collect(), expected, 1e-9
    )


def test_ranking_preserves_fields_with_reserved_or_special_names(spark, tmp_path):
    names = ("SHAPE", "XMIN", "FAULT", "R_IN", "PERMITTED", "TABLE", "A.B")
    extra_fields = [(name, "C", 9, 0) for name in names]
    values = dict(zip(names, names))
    deliveries = [
        make_delivery(
            layer,
            layer,
            [row | values for row in rows],
            fields=FIELDS[layer] + extra_fields,
        )
        for layer, rows in tables.make_sample_town().items()
    ]
    source = tables.write_tables(tmp_path / "in", shapefiles=deliveries)
    assert (
        ingest.site_ranking_from_files(spark, source, str(tmp_path / "out")).count()
        == 5
    )
    for row in Namespace(spark, tmp_path / "out").read("site_ranking").collect():
        assert values.items() < row.asDict().items()


def test_deliveries_are_compared_by_content(either_spark, tmp_path):
    def make_parcel(x, value=1, **fields):
        return {"AVALUO": value, "geometry": box(x, 0, x + 5, 5), **fields}

    evolved_fields = [
        ("AVALUO", "N", 15, 2),
        ("DESTINO", "C", 30, 0),
        ("EXTRA", "C", 3, 0),
    ]
    first = [
        make_parcel(0, DESTINO="año"),
        *[make_parcel(10)] * 3,
        make_parcel(20),
        make_parcel(30),
        {"AVALUO": 1},
    ]
    second = [
        {},
        make_parcel(40),
        make_parcel(20, 2),
        make_parcel(10, "1.00"),
        make_parcel(10, EXTRA="new"),
        make_parcel(0, DESTINO="año"),
    ]
    deleted = make_parcel(30, deleted=True)
    deliveries = [
        make_delivery("first", "parcels", first),
        make_delivery("faulty", "parcels", first, day=1) | {"shx": None},
        make_delivery(
            "second",
            "parcels",
            [*second, deleted],
            day=2,
            cpg=None,
            fields=evolved_fields,
        ),
        make_delivery(
            "third", "parcels", second, day=2, srid=32719, fields=evolved_fields
        ),
        make_delivery("other town", "parcels", first, town_id=2),
    ]
    source = tables.write_tables(tmp_path / "in", shapefiles=deliveries)
    namespace = Namespace(either_spark, tmp_path / "out")
    result_df = delivery_diff(either_spark, source, namespace.path).drop(
        "town_id", "layer"
    )
    expected = [("second", "first", 2, 3, 1, 2), ("third", "second", 1, 0, 5, 5)]
    assert_same_rows(result_df.collect(), expected)
    assert (
        namespace.read("delivery_changes").where("path = 'second'").count()
        == 2 * 3 + 1 + 2
    )


def test_staged_files_stay_within_staging_directory(spark, tmp_path):
    paths = ["../../up", "/root", "a/b", "a_b", "x" * 400]
    source = tables.write_tables(
        tmp_path / "in", shapefiles=[make_delivery(p, "zones", [ZONE]) for p in paths]
    )
    stage_shapefile_sets(
        read_table(spark, source, "shapefiles"), str(tmp_path / "deep" / "files")
    )
    assert [file.parents[1].name for file in tmp_path.rglob("*.shp")] == [
        "files"
    ] * len(paths)


def test_holes_are_assigned_to_enclosing_shell(spark, tmp_path):
    outer_shell, outer_hole, inner_shell, inner_hole, disjoint_shell = (
        rectangle(-n, -n, n, n) for n in (9, 7, 5, 3, 1)
    )
    disjoint_shell = [(x + 50, y) for x, y in disjoint_shell]
    record = {
        "geometry": encode_polygon_record(
            [
                inner_hole,
                outer_shell[::-1],
                disjoint_shell[::-1],
                inner_shell[::-1],
                outer_hole,
            ]
        )
    }
    path = write_files(
        tmp_path, make_delivery("", "zones", [record]) | {"prj": '"Local"'}
    )
    (row,) = collect_rows(read_shapefile(spark, path, default_srid=3857))
    assert Shape.read(row.geometry).polygons == [
        [outer_shell[::-1], outer_hole],
        [disjoint_shell[::-1]],
        [inner_shell[::-1], inner_hole],
    ]
    with pytest.raises(ValueError, match="unknown_crs"):
        read_shapefile(spark, path)


def test_layer_load_overwrites_typed_tables_on_rerun(spark, tmp_path):
    decimal_schema = [("TOTAL_PERS", "N", 12, 3), ("gid", "C", 4, 0)]
    deliveries = [
        make_delivery("old", "zones", [ZONE] * 5),
        make_delivery(
            "new",
            "zones",
            [ZONE | {"deleted": True}, ZONE, {}],
            day=1,
            srid=None,
            cpg=None,
        ),
        make_delivery("b1", "blocks", [{"TOTAL_PERS": 7}], srid=4326),
        make_delivery(
            "b2",
            "blocks",
            [{"TOTAL_PERS": "2.500", "gid": "x"}],
            town_id=2,
            fields=decimal_schema,
        ),
    ]
    source = tables.write_tables(
        tmp_path / "in", shapefiles=deliveries + make_corrupt_deliveries()
    )
    namespace = Namespace(spark, tmp_path / "layers")
    expected = [
        (1, "zones", 0, 3857, 5, "Z1", "Educación", None),
        (1, "zones", 1, 3857, 0, None, None, None),
        (1, "blocks", 0, 4326, 0, None, None, 7),
        (2, "blocks", 0, 3857, 0, None, None, 3),
    ]
    for _ in range(2):
        assert_same_rows(
            ingest.layer_load(spark, source, namespace.path, "loaded").collect(),
            expected,
        )
    assert [spark.table(f"loaded.{name}").count() for name in SQL_NAMES.values()] == [
        0,
        2,
        2,
        0,
    ]
    assert namespace.read("blocks").dtypes[1:4] == [
        ("gid", "bigint"),
        ("TOTAL_PERS", "double"),
        ("gid_", "string"),
    ]


def test_pipeline_scores_each_complete_town_independently(spark, tmp_path):
    deliveries = [
        *make_town_deliveries(1),
        *make_town_deliveries(2, srid=None, cpg=None)[:3],
        *make_town_deliveries(3, srid=4326, cpg="ISO-8859-1"),
        make_delivery("3/no services left", "services", [], town_id=3, day=9),
        *make_corrupt_deliveries(),
    ]
    source = tables.write_tables(tmp_path / "in", shapefiles=deliveries)
    result_df = ingest.site_selection_from_files(
        spark, source, str(tmp_path / "out"), str(tmp_path / "layers")
    )
    scores_without_services = [
        (0, 2060),
        (1, 2780),
        *[(2, 3440)] * 4,
        (5, 2024),
        (6, 0),
        (7, 0),
        (10, 2000),
    ]
    expected = [(1, *row) for row in tables.SAMPLE_TOWN_SCORES] + [
        (3, *row) for row in scores_without_services
    ]
    assert_same_rows(
        result_df.select("town_id", "gid", "puntuacion_final").collect(), expected
    )
    assert Namespace(spark, tmp_path / "layers").read("parcels").count() == 33


def test_cli_runs_single_town_and_failed_rerun_preserves_output(spark, tmp_path):
    args = [
        "from-files",
        "--layers",
        str(tmp_path / "layers"),
        "--output",
        str(tmp_path / "out"),
    ]
    for delivery in make_town_deliveries(1):
        args += [f"--{delivery['layer']}", write_files(tmp_path, delivery)]
    main(args, spark)
    with pytest.raises(ValueError, match="people"):
        main([*args, "--population-column", "people"], spark)
    saved_df = Namespace(spark, tmp_path / "out").read(RESULT_TABLE)
    assert sorted(saved_df.drop("geometry").collect()) == tables.SAMPLE_TOWN_SCORES

    main(
        ["best-sites", str(tmp_path / "layers"), "--save", str(tmp_path / "best")],
        spark,
    )
    assert pq.read_table(tmp_path / "best")["gid"].to_pylist() == [2, 5, 10, 1, 7]


def test_sample_deliveries_load_all_records_and_match_reference_scores(
    spark, data_dir, tmp_path
):
    def count_active_records(dbf):
        count, header_size, record_size = struct.unpack_from("<4xIHH", dbf)
        return dbf[header_size : header_size + count * record_size : record_size].count(
            b" "
        )

    source = str(data_dir / "sf0.01")
    current_df = (
        ingest.delivery_validation(spark, source).where("is_current").select("path")
    )
    deliveries = (
        read_table(spark, source, "shapefiles").join(current_df, "path").collect()
    )
    expected_counts = [
        (row.town_id, row.layer, count_active_records(row.dbf)) for row in deliveries
    ]
    counts_df = (
        ingest.layer_load(spark, source, str(tmp_path))
        .groupBy("town_id", "layer")
        .count()
    )
    assert_same_rows(counts_df.collect(), [row for row in expected_counts if row[2]])

    layers = [
        group_by_town(
            SimpleNamespace(
                **{name.lower(): value for name, value in row.items()},
                shape=Shape.read(row["geometry"], layer == "services"),
            )
            for row in pq.read_table(
                Namespace(spark, tmp_path).location(layer)
            ).to_pylist()
        )
        for layer in LAYERS
    ]
    selections = [
        ReferenceSelection(*(rows[town_id] for rows in layers)) for town_id in layers[0]
    ]
    expected = [
        (s.gid, s.town_id, s.k, s.dist, s.pop, s.score)
        for selection in selections
        for s in selection.sites
    ]
    assert_same_rows(site_scores_per_town(spark, str(tmp_path)).collect(), expected)


def test_validation_and_decoding_reject_same_inputs():
    def try_read(read_fn, files):
        try:
            return read_fn(Shapefile(*map(pa.BufferReader, files), "UTF-8"))
        except DECODING_ERRORS:
            return "corrupt"

    def decode(shapefile):
        shapefile.shapes(0, 3)
        return len(shapefile.attributes(0, 3)[0])

    valid = make_delivery("", "zones", [ZONE, ZONE | {"deleted": True}, ZONE])
    rng = random.Random(3)
    outcomes = set()
    for _ in range(2000):
        # Simulate corruption by overwriting one random byte in one file.
        files = [bytearray(valid[name]) for name in ("shp", "shx", "dbf")]
        corrupt_file = rng.choice(files)
        corrupt_file[rng.randrange(len(corrupt_file))] = rng.randrange(256)
        check_result = try_read(lambda shapefile: shapefile.check(0, 3), files)
        assert check_result == try_read(decode, files)
        outcomes.add(check_result)
    assert {2, "corrupt"} <= outcomes
