"""Tests for parsing CRS definitions from .prj files. Names and datums are synthetic unless cited."""

import math

import pyarrow as pa
import pytest

from plotscout.functions.prj import parse_crs_definitions
from plotscout.functions.reprojection import with_projected_coords
from plotscout.operators.frames import attach
from plotscout.plans import ingest
from plotscout.plans.normalize import reproject_any_crs
from plotscout.sources.namespace import Namespace
from plotscout.sources.shapefiles import read_shapefile
from tests import tables
from tests.checks import assert_same_rows, get_physical_plan
from tests.plain_geometry import from_plane, to_plane
from tests.shapefile_writer import make_delivery
from tests.test_ingest import write_files

DEGREE = 'UNIT["Degree",0.0174532925199433]'
GRS_1980 = "6378137.0,298.257222101"


def geographic(ellipsoid=GRS_1980, name="GCS_Any", meridian=0.0, unit=DEGREE):
    datum = f'DATUM["D_Any",SPHEROID["Any [1]",{ellipsoid}]]'
    return f'GEOGCS["{name}",{datum},PRIMEM["Any",{meridian}],{unit}]'


def make_projected_wkt(
    projection, base_crs=geographic(), unit=1.0, name="Any", **parameters
):
    parameters_wkt = "".join(
        f'PARAMETER["{key}",{value}],' for key, value in parameters.items()
    )
    return f'PROJCS["{name}",{base_crs},PROJECTION["{projection}"],{parameters_wkt}UNIT["Any",{unit}]]'


UTM_19S = {
    "False_Easting": 5e5,
    "False_Northing": 1e7,
    "Central_Meridian": -69,
    "Scale_Factor": 0.9996,
}
SIRGAS_WKT = make_projected_wkt(
    "Transverse_Mercator", name="SIRGAS_2000_UTM_Zone_19S", **UTM_19S
)
COAST_LON_LAT = (-71.52, -32.93)
COAST_UTM = from_plane(*to_plane(*COAST_LON_LAT, 4326), 32719)
# Each entry is (.prj WKT, point in that CRS, expected lon/lat). The projected cases are the worked
# examples from EPSG Guidance Note 7-2; Albers is from Snyder's "Map Projections: A Working Manual".
EXAMPLES = [
    (SIRGAS_WKT, COAST_UTM, COAST_LON_LAT),
    (
        make_projected_wkt(
            "TRANSVERSE_MERCATOR",
            name="WGS_1984_UTM_Zone_5N",
            **dict(reversed(UTM_19S.items())),
        )
        .replace(",", " ,\n ")
        .replace("False", "false"),
        COAST_UTM,
        COAST_LON_LAT,
    ),
    (
        make_projected_wkt(
            "Lambert_Conformal_Conic",
            geographic("6378206.4,294.9786982"),
            unit=1200 / 3937,
            Standard_Parallel_2=30 + 17 / 60,
            Standard_Parallel_1=28 + 23 / 60,
            Latitude_Of_Origin=27 + 50 / 60,
            Central_Meridian=-99,
            False_Easting=2e6,
        ),
        (2963503.91, 254759.80),
        (-96, 28.5),
    ),
    (
        make_projected_wkt(
            "Lambert_Conformal_Conic",
            geographic("6378206.4,294.9786982"),
            Latitude_Of_Origin=18,
            Central_Meridian=-77,
            False_Easting=250_000,
            False_Northing=150_000,
        ),
        (255966.58, 142493.51),
        (-(76 + 56 / 60 + 37.26 / 3600), 17 + 55 / 60 + 55.8 / 3600),
    ),
    (
        make_projected_wkt(
            "Mercator",
            geographic("6378245,298.3"),
            Standard_Parallel_1=42,
            Central_Meridian=51,
        ),
        (165704.29, 5171848.07),
        (53, 53),
    ),
    (
        make_projected_wkt(
            "Albers",
            geographic("6378206.4,294.9786982"),
            Latitude_Of_Center=23,
            Longitude_Of_Center=-96,
            Standard_Parallel_1=29.5,
            Standard_Parallel_2=45.5,
        ),
        (1885472.7, 1535925.0),
        (-75, 35),
    ),
    ("\N{BYTE ORDER MARK}" + geographic("6371000,0"), (12, -84), (12, -84)),
    (
        geographic(meridian=2.5, unit=f'UNIT["Grad",{math.pi / 200}]'),
        (10, 50),
        (11.5, 45),
    ),
    (
        make_projected_wkt("Mercator_Auxiliary_Sphere"),
        to_plane(*COAST_LON_LAT, 4326),
        COAST_LON_LAT,
    ),
    (None, to_plane(*COAST_LON_LAT, 4326), COAST_LON_LAT),
]
UNKNOWN = [
    "",
    'LOCAL_CS["Town_Grid",UNIT["Meter",1.0]]',
    'PROJCS["WGS_1984_UTM_Zone_19S"]',
    make_projected_wkt("Cassini"),
    make_projected_wkt("Transverse_Mercator", False_Easting="junk"),
    make_projected_wkt("Transverse_Mercator", Scale_Factor=0),
    make_projected_wkt("Transverse_Mercator", geographic("0,1")),
    make_projected_wkt("Albers", Standard_Parallel_1=30, Standard_Parallel_2=-30),
    SIRGAS_WKT[:60],
]


def test_parses_crs_from_wkt_alone(spark):
    wkts = [wkt for wkt, *_ in EXAMPLES] + UNKNOWN
    points = [tables.point(*xy) for _, xy, _ in EXAMPLES] + [None] * len(UNKNOWN)
    columns = {
        "n": range(len(wkts)),
        "prj": wkts,
        "geometry": pa.array(points, tables.GEOMETRY),
    }
    df = spark.createDataFrame(pa.table(columns))
    projected_df = with_projected_coords(
        attach(df, parse_crs_definitions(df), ["prj"]), "system"
    )
    actual = [(row.n, *row.geometry.coords[0][0][0]) for row in projected_df.collect()]
    expected = [
        (n, *to_plane(*lon_lat, 4326)) for n, (*_, lon_lat) in enumerate(EXAMPLES)
    ]
    assert_same_rows(
        actual, expected, tolerance=0.07
    )  # Snyder's values are rounded to 0.1 m
    assert "Python" not in get_physical_plan(projected_df)


def test_read_shapefile_reprojects_unregistered_crs_to_web_mercator(spark, tmp_path):
    service = {"NOMBRE": "Ñandú", "geometry": tables.point(*COAST_UTM)}
    path = write_files(
        tmp_path, make_delivery("", "services", [service, {}]) | {"prj": SIRGAS_WKT}
    )
    row, empty_row = read_shapefile(spark, path).orderBy("gid").collect()
    assert (row.NOMBRE, row.geometry.srid, empty_row.geometry.coords) == (
        "Ñandú",
        3857,
        None,
    )
    assert row.geometry.coords[0][0][0] == pytest.approx(
        to_plane(*COAST_LON_LAT, 4326), abs=1e-3
    )


def test_folder_reprojection_keeps_attributes_and_quarantines_invalid_shapefiles(
    spark, tmp_path
):
    def make_file_rows(stem, prj, **overrides):
        fields = [(name, "C", 5, 0) for name in ("SHAPE", "XMIN", "FAULT", "GID")]
        record = {name: name for name, *_ in fields} | {"geometry": tables.point(10, 0)}
        delivery = make_delivery(
            "", "services", [record, {"deleted": True}, {}], fields=fields
        )
        delivery |= {"prj": prj} | overrides
        extensions = (
            ext for ext in ("shp", "shx", "dbf", "prj") if delivery[ext] is not None
        )
        return [
            {"path": f"{stem}.{ext}", "content": delivery[ext]} for ext in extensions
        ]

    file_rows = [
        *make_file_rows("a/plane", None),
        *make_file_rows("a/modern", geographic("6378388,297")),
        *make_file_rows("old", geographic(name="GCS_Old")),
        *make_file_rows("unknown_crs", UNKNOWN[2]),
        *make_file_rows("corrupt", UNKNOWN[1], shp=b""),
    ]
    datum_shift = dict.fromkeys(["dx", "dy", "dz", "rx", "ry", "ppm"], 0) | {
        "rz": 3.6,
        "name": "GCS_Old",
    }
    source = tables.write_tables(
        tmp_path / "in", survey_files=file_rows, coordinate_systems=[datum_shift]
    )
    expected_coords = {
        ("a/plane", "Mercator_Auxiliary_Sphere"): (10, 0),
        ("a/modern", "geographic"): to_plane(10, 0, 4326),
        ("old", "geographic"): to_plane(10.001, 0, 4326),
    }
    expected = [
        (stem, 0, projection, 1, *xy, *xy)
        for (stem, projection), xy in expected_coords.items()
    ]
    expected += [
        (stem, 1, projection, 0, *[None] * 4) for stem, projection in expected_coords
    ]
    store = Namespace(spark, tmp_path / "out")
    for _ in range(2):
        result = ingest.shapefile_prj_reproject(spark, source, store.path)
        assert_same_rows(result.collect(), expected)
    attributes_df = (
        store.read("projected_records")
        .where("gid = 0")
        .selectExpr("explode(attributes)")
    )
    assert attributes_df.where("key = string(value)").count() == 3 * 4
    quarantined = store.read("projection_quarantine").select("stem", "status").collect()
    assert_same_rows(
        quarantined, [(status, status) for status in ("unknown_crs", "corrupt")]
    )


def test_prj_reprojection_matches_registered_crs_on_sample_files(
    spark, data_dir, tmp_path
):
    samples = Namespace(spark, data_dir / "sf0.01")
    store = Namespace(spark, tmp_path / "imported")
    ingest.shapefile_folder_import(spark, samples.path, store.path)
    records_df = store.read("imported_records").selectExpr(
        "xxhash64(stem, gid) AS gid",
        "if(geometry.kind = 'Point', 'services', '') AS layer",
        "geometry",
    )
    registry_store = Namespace(spark, tables.write_tables(tmp_path / "by name"))
    registry_store.replace("survey_features", records_df)
    registry_store.replace("coordinate_systems", samples.read("coordinate_systems"))
    columns = ["n_vertices", "xmin", "ymin", "xmax", "ymax"]
    registered_df = (
        reproject_any_crs(spark, registry_store.path)
        .where("status = 'ok'")
        .select("gid", *columns)
    )
    prj_df = ingest.shapefile_prj_reproject(spark, samples.path)
    prj_df = prj_df.selectExpr("xxhash64(stem, gid) AS gid", *columns)
    expected = registered_df.collect()
    assert len(expected) > 500
    assert_same_rows(
        prj_df.join(registered_df, "gid", "left_semi").collect(), expected, 1e-4
    )
