"""Helpers that encode shapefile sets as test input."""

from __future__ import annotations

import struct
from datetime import timedelta

from tests.plain_geometry import ring_area
from tests.tables import NEW_YEAR

CRS_NAMES = {
    3857: "WGS_1984_Web_Mercator_Auxiliary_Sphere",
    4326: "GCS_WGS_1984",
    32719: "WGS_1984_UTM_Zone_19S",
    32605: "WGS_1984_UTM_Zone_5N",
}
# Name, type, width and decimals of each layer's dBASE fields.
FIELDS = {
    "parcels": [("DESTINO", "C", 20, 0), ("AVALUO", "N", 12, 0), ("EXENTO", "L", 1, 0)],
    "zones": [("UPERM", "C", 60, 0), ("ZONA", "C", 8, 0)],
    "blocks": [("TOTAL_PERS", "N", 9, 0)],
    "services": [("NOMBRE", "C", 30, 0), ("APERTURA", "D", 8, 0)],
}


def encode_polygon_record(rings: list) -> bytes:
    ring_offsets = [sum(map(len, rings[:n])) for n in range(len(rings))]
    values = [value for ring in rings for vertex in ring for value in vertex]
    struct_format = f"<i32x2i{len(rings)}i{len(values)}d"
    return struct.pack(
        struct_format, 5, len(rings), len(values) // 2, *ring_offsets, *values
    )


def _encode_shape_record(shape: dict | bytes | None) -> bytes:
    if not isinstance(shape, dict):
        return shape or struct.pack("<i", 0)
    polygons = [
        [[(v["x"], v["y"]) for v in ring] for ring in polygon]
        for polygon in shape["coords"]
    ]
    if shape["kind"] == "Point":
        return struct.pack("<i2d", 1, *polygons[0][0][0])
    return encode_polygon_record(
        [
            ring[::-1] if (ring_area(ring) > 0) == (ring_index == 0) else ring
            for polygon in polygons
            for ring_index, ring in enumerate(polygon)
        ]
    )


def _encode_main_file(body: bytes, shape_type: int) -> bytes:
    header = struct.pack(">i20xi", 9994, 50 + len(body) // 2) + struct.pack(
        "<2i64x", 1000, shape_type
    )
    return header + body


def encode_dbf_file(
    records: list[dict], fields: list[tuple], encoding: str = "UTF-8"
) -> bytes:
    record_length = 1 + sum(field[2] for field in fields)
    data = struct.pack(
        "<B3xIHH20x", 3, len(records), 33 + 32 * len(fields), record_length
    )
    for name, field_type, size, decimals in fields:
        data += struct.pack(
            "<11sc4xBB14x", name.encode(), field_type.encode(), size, decimals
        )
    data += b"\r"
    for record in records:
        data += b"*" if record.get("deleted") else b" "
        for name, field_type, size, _ in fields:
            value = record.get(name, record.get(name.lower()))
            encoded = b"" if value is None else str(value).encode(encoding)
            data += encoded.rjust(size) if field_type == "N" else encoded.ljust(size)
    return data + b"\x1a"


def make_delivery(
    path: str,
    layer: str,
    records: list[dict],
    town_id: int = 1,
    day: int = 0,
    srid: int | None = 3857,
    cpg: str | None = "UTF-8",
    fields: list[tuple] | None = None,
) -> dict:
    """Build a `shapefiles` table row from records containing field values and a `geometry`."""
    shp_body = shx_body = b""
    for record_number, record in enumerate(records, 1):
        content = _encode_shape_record(record.get("geometry"))
        shx_body += struct.pack(">2i", 50 + len(shp_body) // 2, len(content) // 2)
        shp_body += struct.pack(">2i", record_number, len(content) // 2) + content
    shape_type = 1 if layer == "services" else 5
    return {
        "path": path,
        "town_id": town_id,
        "layer": layer,
        "delivered_at": NEW_YEAR + timedelta(days=day),
        "shp": _encode_main_file(shp_body, shape_type),
        "shx": _encode_main_file(shx_body, shape_type),
        "dbf": encode_dbf_file(records, fields or FIELDS[layer], cpg or "ISO-8859-1"),
        "prj": srid and f'PROJCS["{CRS_NAMES[srid]}",GEOGCS["GCS_WGS_1984"]]',
        "cpg": cpg,
    }
