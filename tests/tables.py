"""Builders for small test input tables. All names, text and coordinates are synthetic."""

from __future__ import annotations

import cmath
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plotscout.functions.crs import Crs
from tests.plain_geometry import from_plane

VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])
GEOMETRY = pa.struct(
    [
        ("kind", pa.string()),
        ("srid", pa.int32()),
        ("coords", pa.list_(pa.list_(pa.list_(VERTEX)))),
    ]
)
LONG = pa.int64()
TEXT = pa.string()
REAL = pa.float64()
TIME = pa.timestamp("us", "UTC")
_FEATURE_FIELDS = {"gid": LONG, "town_id": LONG, "geometry": GEOMETRY}
_CHANGE_FIELDS = {
    "change_id": LONG,
    "op": TEXT,
    "changed_at": TIME,
    "received_at": TIME,
    **_FEATURE_FIELDS,
}
PROFILE_SETTINGS = (
    "zone_radius",
    "parcel_radius",
    "distance_cap",
    "catchment_radius",
    "distance_weight",
    "population_weight",
)
SCHEMAS = {
    "parcels": {
        **_FEATURE_FIELDS,
        "roll": TEXT,
        "address": TEXT,
        "land_use": TEXT,
        "appraisal": LONG,
    },
    "zones": {
        **_FEATURE_FIELDS,
        "zona": TEXT,
        "uperm": TEXT,
        "allows_shops": pa.int32(),
    },
    "blocks": {**_FEATURE_FIELDS, "block_code": TEXT, "total_pers": LONG},
    "services": {
        **_FEATURE_FIELDS,
        "shop_name": TEXT,
        "brand": TEXT,
        "monthly_sales": REAL,
    },
    "other_services": {**_FEATURE_FIELDS, "service_type": TEXT},
    "siting_profiles": {"profile_id": LONG, "service_type": TEXT, "keyword": TEXT}
    | dict.fromkeys(PROFILE_SETTINGS, REAL),
    "parcel_changes": {**_CHANGE_FIELDS, "land_use": TEXT, "appraisal": LONG},
    "service_changes": {**_CHANGE_FIELDS, "brand": TEXT},
    "shapefiles": {"path": TEXT, "town_id": LONG, "layer": TEXT, "delivered_at": TIME}
    | dict.fromkeys(("shp", "shx", "dbf"), pa.binary())
    | dict.fromkeys(("prj", "cpg"), TEXT),
    "survey_files": {"path": TEXT, "content": pa.binary()},
    "coordinate_systems": dict.fromkeys(Crs._fields, REAL)
    | {"srid": LONG, "name": TEXT, "method": TEXT},
}
NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
# Every layer gets extra columns whose names collide with the jobs' internal columns.
LAYER_TABLES = ("parcels", "zones", "blocks", "services", "other_services")
CONFLICTING_COLUMNS = (
    "SHAPE",
    "XMIN",
    "FAULT",
    "R_IN",
    "Kind",
    "X",
    "PERMITTED",
    "OPEN",
    "COPIES",
    "AREA",
)
CONFLICTING_COLUMNS += (
    "SCORE",
    "DIST",
    "K",
    "CELL",
    "CURVE",
    "LAYER",
    "TABLE",
    "ATTRIBUTES",
    "CHANGED",
)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
    for column in CONFLICTING_COLUMNS if name in LAYER_TABLES else ():
        table = table.append_column(column, pa.repeat(column, len(rows)))
    pq.write_table(table, path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet. Tables that are not passed in are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def geometry(polygons: list, srid: int | None = 3857, kind: str | None = None) -> dict:
    """Build a geometry struct in `srid` from Web Mercator polygons > rings > (x, y)."""
    coords = [
        [[dict(zip("xy", from_plane(*v, srid))) for v in r] for r in p]
        for p in polygons
    ]
    kind = kind or ("Polygon" if len(polygons) == 1 else "MultiPolygon")
    return {"kind": kind, "srid": srid, "coords": coords}


def rectangle(x0: float, y0: float, x1: float, y1: float) -> list:
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def box(x0: float, y0: float, x1: float, y1: float, srid: int | None = 3857) -> dict:
    return geometry([[rectangle(x0, y0, x1, y1)]], srid)


def point(x: float, y: float, srid: int | None = 3857) -> dict:
    return geometry([[[(x, y)]]], srid, "Point")


def add_row_numbers(rows: list[dict], id_column: str = "gid") -> list[dict]:
    return [{id_column: row_number, **row} for row_number, row in enumerate(rows)]


def generate_ring(
    rng: random.Random,
    x: float,
    y: float,
    radius: float,
    num_vertices: int,
    jitter: float = 0.4,
) -> list:
    """Generate an irregular closed ring around a point, with a random winding order."""
    angle_step = rng.choice((1, -1)) * 2 * math.pi / num_vertices
    offsets = (
        cmath.rect(
            radius * rng.uniform(1 - jitter, 1), angle_step * (n + rng.uniform(0, 0.3))
        )
        for n in range(num_vertices)
    )
    ring = [(round(x + z.real, 2), round(y + z.imag, 2)) for z in offsets]
    return ring + ring[:1]


def generate_polygons(rng: random.Random, x: float, y: float, radius: float) -> list:
    """Generate polygons around a point, sometimes with a hole, second part or duplicate vertex."""
    shell = generate_ring(rng, x, y, radius, rng.randint(5, 11))
    return rng.choices(
        [
            [[shell]],
            [[shell, generate_ring(rng, x, y, radius * 0.3, 4)]],
            [[shell], [generate_ring(rng, x + radius * 1.6, y, radius * 0.5, 3)]],
            [[shell[:2] + shell[1:]]],
        ],
        weights=(7, 1, 1, 1),
    )[0]


def make_sample_town() -> dict[str, list[dict]]:
    """Build a town of rectangles in which each parcel exercises one selection rule."""
    zones = [
        ("ZC1", "Vivienda, Comercio", (100, 0, 900, 400)),
        ("ZC1", "Vivienda", (1000, 0, 2000, 400)),
        ("ZC2", "COMERCIO menor", (2000, 0, 3000, 400)),
        ("ZR", "Equipamiento comercial", (1000, 1000, 2000, 1400)),
        (None, "comercio", (2000, 1000, 3000, 1400)),
        ("ZC3", "Se prohíbe comercio", (9000, 0, 10000, 400)),
        ("ZC4", "comercio", (-1000, 0, -600, 400)),
        ("ZV", None, (4000, 0, 5000, 400)),
    ]
    blocks = [
        (100, (1000, 0, 1500, 400)),
        (200, (1500, 0, 2000, 400)),
        (300, (2000, 0, 2500, 400)),
        (40, (9000, 0, 9200, 400)),
        (None, (-1000, -100, -100, 400)),
        (1000, (1200, 540, 1300, 900)),
        (None, (700, 0, 900, 400)),
        (70, (1000, 1000, 3000, 1400)),
        (80, (4000, 0, 5000, 400)),
        (0, (9800, 0, 10000, 400)),
    ]
    parcels = [
        (800, 100, 850, 150),  # far from the service, but its entire zone is excluded
        (
            1200,
            0,
            1250,
            50,
        ),  # catchment barely overlaps the 1000-person block, counted in full
        (1980, 0, 2020, 50),  # intersects two zones and two blocks
        (1200, 1100, 1250, 1150),  # "comercial" does not match the keyword
        (2500, 1100, 2550, 1150),  # a null zone code is never permitted
        (9100, 0, 9150, 50),  # beyond the distance cap
        (-700, 0, -200, 50),  # exactly 200 units from a service
        (-700, -50, -201, 0),  # shares only an edge with its zone; null population
        (2900, 300, 2950, 350),  # intersects no block
        (4100, 0, 4150, 50),  # its zone's permitted-use text is null
        (9900, 0, 9950, 50),  # a population of 0 keeps the distance term
    ]
    return {
        "parcels": add_row_numbers([{"geometry": box(*bounds)} for bounds in parcels]),
        "zones": add_row_numbers(
            [{"zona": z, "uperm": u, "geometry": box(*b)} for z, u, b in zones]
        ),
        "blocks": add_row_numbers(
            [{"total_pers": n, "geometry": box(*b)} for n, b in blocks]
        ),
        "services": add_row_numbers(
            [{"geometry": point(0, 0)}, {"geometry": point(2000, -1500)}]
        ),
    }


SAMPLE_TOWN_SCORES = [
    (1, 1260.0),
    *[(2, 2040.0)] * 4,
    (5, 2024.0),
    (7, 0.0),
    (10, 2000.0),
]


def make_faulty_geometries(x: float, y: float) -> list[dict | None]:
    """Build invalid or suspicious geometries that cover every validation error."""
    valid = box(x, y, x + 40, y + 30)
    ring = valid["coords"][0][0]
    invalid_rings = [
        ring[:-1],
        ring[:2],
        ring[:2] + ring[:1],
        [],
        None,
        ring[:2] + [None] + ring[2:],
    ]
    invalid_rings += [
        ring[:2] + [{"x": value, "y": y}] + ring[2:]
        for value in (None, math.nan, math.inf)
    ]
    return [
        None,
        *(valid | {"coords": coords} for coords in (None, [], [None], [[]])),
        *(valid | {"kind": kind} for kind in (None, "LineString", "Point")),
        *(valid | {"srid": srid} for srid in (990001, 32600, 4326, 32719)),
        *(valid | {"coords": [[invalid_ring]]} for invalid_ring in invalid_rings),
        box(-71.5, -33.0, -71.4, -32.9, None),
        point(x, y) | {"srid": 0},
    ]


# Town ID, centre, half-width and SRID. The first two are adjacent; the third spans the origin.
TOWNS = [
    (1, (-7_961_000.0, -3_886_000.0), 1100, 32719),
    (2, (-7_959_000.0, -3_885_600.0), 900, 4326),
    (3, (100.0, -50.0), 900, None),
    (4, (-8_200_000.0, 5_100_000.0), 600, 32618),
]
_PERMITTED_USES = [
    "Vivienda, Comercio",
    "MICROCOMERCIO; salud",
    "comercio hasta 50% del lote",
    "Educación",
]
_PERMITTED_USES += [
    "educación, equipamiento comercial",
    "Se prohíbe comercio",
    "50 m2",
    "",
    None,
]
_BRANDS = ["Alfa", "ALFA ", "alfa", "Ñandú", " ñandú", "Beta", "", None]


def _generate_features(
    rng: random.Random, count: int, radius: float | None, towns: list = TOWNS
) -> list[dict]:
    rows = []
    for town_id, (x, y), half_width, srid in rng.choices(towns, k=count):
        x = round(x + rng.uniform(-half_width, half_width), 2)
        y = round(y + rng.uniform(-half_width, half_width), 2)
        srid = rng.choice([srid, srid, 3857])
        shape = (
            geometry(generate_polygons(rng, x, y, radius), srid)
            if radius
            else point(x, y, srid)
        )
        rows.append(
            {"town_id": rng.choices([town_id, None], (12, 1))[0], "geometry": shape}
        )
    return rows


def _generate_change_feed(
    rng: random.Random, features: list[dict], gids: range, ops: list, make_attrs
) -> list[dict]:
    rows = []
    for row in features:
        changed_at = NEW_YEAR + timedelta(hours=rng.randrange(0, 120 * 24, 8))
        rows.append(
            {
                **row,
                **make_attrs(),
                "gid": rng.choices([rng.choice(gids), gids[1], None], (14, 5, 1))[0],
                "op": rng.choices([rng.choice(ops), "void", None], (18, 1, 1))[0],
                "changed_at": rng.choices([changed_at, NEW_YEAR, None], (16, 3, 1))[0],
                "received_at": changed_at
                + timedelta(hours=rng.choice([0, 24, 25, 900])),
            }
        )
    rows = add_row_numbers(rows, "change_id")
    return rng.sample(rows + rows[::6], len(rows + rows[::6]))


def generate_edge_case_dataset(seed: int = 7) -> dict[str, list[dict]]:
    """Generate four towns with irregular shapes, mixed coordinate systems and edge-case rows."""
    rng = random.Random(seed)
    x, y = TOWNS[0][1]

    def build_layer(rows: list[dict], extra_geometries: list, make_attrs) -> list[dict]:
        rows = rows + [{"town_id": 1, "geometry": shape} for shape in extra_geometries]
        rows += rows[:3] + rows[:1] * 4
        rng.shuffle(rows)
        return add_row_numbers([{**row, **make_attrs()} for row in rows])

    def make_land_attrs() -> dict:
        land_use = rng.choice(["habitacional", "HABITACIONAL ", "bodega", None])
        return {"land_use": land_use, "appraisal": rng.choice([0, 5_000_000, None])}

    def make_brand_attrs() -> dict:
        return {"brand": rng.choice(_BRANDS)}

    def make_parcel_attrs() -> dict:
        return {
            **make_land_attrs(),
            "roll": rng.choice(["1-1", "2-7", None]),
            "address": "Calle Falsa 1",
        }

    def make_zone_attrs() -> dict:
        code = rng.choice([*(f"Z{n}" for n in range(16)), "z1", "Z1 ", "", None])
        return {
            "zona": code,
            "uperm": rng.choice(_PERMITTED_USES),
            "allows_shops": rng.choice([0, 1, 7, None]),
        }

    def make_block_attrs() -> dict:
        return {
            "total_pers": rng.choices(
                [rng.randint(1, 300), 0, -5, None], (16, 1, 1, 2)
            )[0]
        }

    def make_service_attrs() -> dict:
        return {
            **make_brand_attrs(),
            "monthly_sales": rng.choices(
                [rng.uniform(1e3, 9e3), math.nan, None], (8, 1, 1)
            )[0],
        }

    invalid = make_faulty_geometries(x, y)
    bow_tie = geometry(
        [
            [
                [
                    (x + 2000, y),
                    (x + 2060, y + 40),
                    (x + 2060, y),
                    (x + 2000, y + 40),
                    (x + 2000, y),
                ]
            ]
        ]
    )
    annulus = geometry(
        [
            [
                generate_ring(rng, x, y, 2600, 150, 0.05),
                generate_ring(rng, x, y, 1800, 90, 0.05),
            ]
        ]
    )
    strips = [
        box(x - 1200, y + 150 * n, x + 1500, y + 150 * n + 8) for n in range(-3, 3)
    ]
    sliver = geometry([[[(0, 700), (-3e5, 9e5), (-3e5, 9e5 + 50), (0, 700)]]])
    adjacent_parcels = [box(30_000 + 20 * n, 0, 30_020 + 20 * n, 30) for n in range(40)]
    remote_block = box(29_900, -100, 31_000, 100)
    oversized_zone = box(20_000, -200_000, 400_000, 200_000)
    clustered_points = [
        point(x - 700 + 61 * n, y - 600 + 37 * (n % 3))
        for n in (0, 1, 2, 3, 4, 5, 8, 12)
    ]
    clustered_points += [point(-800, 800)] * 5 + [point(-600, 800), point(-399, 800)]

    tables = {
        "parcels": build_layer(
            _generate_features(rng, 330, 35),
            [*invalid, bow_tie, *strips, sliver, *adjacent_parcels],
            make_parcel_attrs,
        ),
        "zones": build_layer(
            _generate_features(rng, 60, 330), [*invalid, bow_tie], make_zone_attrs
        ),
        "blocks": build_layer(
            _generate_features(rng, 190, 190), [*invalid, bow_tie], make_block_attrs
        ),
        "services": build_layer(
            _generate_features(rng, 5, None, TOWNS[:3]),
            [*invalid[:2], *invalid[5:8], invalid[-1], *clustered_points],
            make_service_attrs,
        ),
        "other_services": build_layer(
            _generate_features(rng, 12, None),
            invalid[:1],
            lambda: {"service_type": rng.choice(["a", "b", "B", None])},
        ),
    }
    tables["zones"] += [
        {
            "gid": 1000 + n,
            "town_id": 1,
            "zona": "ZR",
            "uperm": "comercio",
            "geometry": shape,
        }
        for n, shape in enumerate([annulus, oversized_zone])
    ]
    tables["blocks"].append(
        {"gid": -1, "town_id": 5, "total_pers": None, "geometry": remote_block}
    )
    profiles = [
        ("a", "comercio", (300, 100, 2000, 300, 0.3, 0.7)),
        ("b", "EDUCACIÓN", (150, 350, 250, 600, 0.6, 0.4)),
        ("c", "50%", (500, 200, 5000, 500, 0.4, 0.6)),
        ("a", "nowhere", (500, 200, 5000, 250, 0.1, 0.9)),
    ]
    tables["siting_profiles"] = add_row_numbers(
        [
            {
                "service_type": service_type,
                "keyword": keyword,
                **dict(zip(PROFILE_SETTINGS, settings)),
            }
            for service_type, keyword, settings in profiles
        ],
        "profile_id",
    )
    invalid_rows = [{"town_id": None, "geometry": shape} for shape in invalid[:3]]
    tables["parcel_changes"] = _generate_change_feed(
        rng,
        _generate_features(rng, 90, 35) + invalid_rows,
        range(0, 460, 4),
        ["upsert"] * 3 + ["delete"],
        make_land_attrs,
    )
    tables["service_changes"] = _generate_change_feed(
        rng,
        _generate_features(rng, 50, None) + invalid_rows,
        range(0, 44, 3),
        ["open", "open", "update", "close"],
        make_brand_attrs,
    )
    return tables
