"""Brute-force reference geometry for verifying results. Shares no code with the library."""

from __future__ import annotations

import cmath
import math
import re
from functools import cache, cached_property

import numpy as np

R = 6378137.0
FLATTENING = 1 / 298.257223563


def utm_forward(longitude: float, latitude: float, srid: int) -> tuple[float, float]:
    """Project radians to UTM with Krüger's forward series (the library uses the inverse)."""
    n = FLATTENING / (2 - FLATTENING)
    e = math.sqrt(FLATTENING * (2 - FLATTENING))
    alphas = (
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180 - 127 * n**5 / 288,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440 + 281 * n**5 / 630,
        61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880,
        49561 * n**4 / 161280 - 179 * n**5 / 168,
        34729 * n**5 / 80640,
    )
    offset = longitude - math.radians(srid % 100 * 6 - 183)
    t = math.sinh(
        math.atanh(math.sin(latitude)) - e * math.atanh(e * math.sin(latitude))
    )
    z = complex(
        math.atan2(t, math.cos(offset)), math.atanh(math.sin(offset) / math.hypot(1, t))
    )
    z += sum(alpha * cmath.sin(2 * j * z) for j, alpha in enumerate(alphas, 1))
    z *= 0.9996 * R / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    return 500000 + z.imag, z.real + (1e7 if srid > 32700 else 0)


@cache
def to_plane(x: float, y: float, srid: int | None) -> tuple[float, float]:
    if srid in (None, 3857):
        return x, y
    if srid == 4326:
        longitude = math.radians(x)
        latitude = math.radians(y)
    else:
        longitude = math.radians(srid % 100 * 6 - 183)
        latitude = (y - (1e7 if srid > 32700 else 0)) / R
        for _ in range(80):
            easting, northing = utm_forward(longitude, latitude, srid)
            if math.hypot(x - easting, y - northing) < 5e-9:
                break
            longitude += (x - easting) / R / math.cos(latitude)
            latitude += (y - northing) / R
    return R * longitude, R * math.log(math.tan(math.pi / 4 + latitude / 2))


def from_plane(x: float, y: float, srid: int | None) -> tuple[float, float]:
    if srid in (None, 3857):
        return x, y
    longitude = x / R
    latitude = 2 * math.atan(math.exp(y / R)) - math.pi / 2
    if srid == 4326:
        return math.degrees(longitude), math.degrees(latitude)
    return utm_forward(longitude, latitude, srid)


def vertices(geometry: dict) -> list[tuple[float, float]]:
    return [
        (v["x"], v["y"])
        for polygon in geometry["coords"]
        for ring in polygon
        for v in ring
    ]


def fault(geometry: dict | None, expect_point: bool) -> str | None:
    if not geometry or not geometry["coords"]:
        return "missing"
    if geometry["kind"] not in (
        ["Point"] if expect_point else ["Polygon", "MultiPolygon"]
    ):
        return "wrong_kind"
    srid = 3857 if geometry["srid"] is None else geometry["srid"]
    if srid not in (3857, 4326, *range(32601, 32661), *range(32701, 32761)):
        return "unknown_srid"
    rings = [ring for polygon in geometry["coords"] for ring in polygon or [None]]
    values = [
        value
        for ring in rings
        for v in ring or [None]
        for value in (v or {0: None}).values()
    ]
    if any(value is None or not math.isfinite(value) for value in values):
        return "malformed"
    if (
        len(values) > 2
        if expect_point
        else any(len(ring) < 4 or ring[0] != ring[-1] for ring in rings)
    ):
        return "malformed"
    origin = (0, 0) if srid < 32000 else (500000, 1e7 if srid > 32700 else 0)
    limits = {4326: (180, 85), 3857: (20037509, 20037509)}.get(srid, (500000, 9400000))
    return (
        "out_of_range"
        if (np.abs(np.subtract(vertices(geometry), origin)) > limits).any()
        else None
    )


class Shape:
    """A planar geometry nested as polygons > rings > (x, y). A point is a single-vertex ring."""

    def __init__(self, polygons: list) -> None:
        self.polygons = polygons
        self.rings = [ring for polygon in polygons for ring in polygon]
        self.points = np.array(
            [vertex for ring in self.rings for vertex in ring], float
        )
        self.box = (
            *self.points.min(axis=0).tolist(),
            *self.points.max(axis=0).tolist(),
        )
        self.centre = ((self.box[0] + self.box[2]) / 2, (self.box[1] + self.box[3]) / 2)

    @classmethod
    def point(cls, x: float, y: float) -> Shape:
        return cls([[[(x, y)]]])

    @classmethod
    def read(cls, geometry: dict | None, expect_point: bool = False) -> Shape | None:
        if fault(geometry, expect_point):
            return None
        srid = geometry["srid"]
        coords = geometry["coords"]
        return cls(
            [[[to_plane(v["x"], v["y"], srid) for v in r] for r in p] for p in coords]
        )

    @classmethod
    def from_wkt(cls, text: str) -> Shape:
        def parse_ring(ring_text: str) -> list:
            return [tuple(map(float, pair.split())) for pair in ring_text.split(",")]

        polygons = re.split(r"\)\)\s*,\s*\(\(", text[text.index("(") :].strip("()"))
        return cls(
            [
                [parse_ring(part) for part in re.split(r"\)\s*,\s*\(", p)]
                for p in polygons
            ]
        )

    @property
    def wkt(self) -> str:
        def format_ring(points: list) -> str:
            return "(" + ", ".join(f"{x!r} {y!r}" for x, y in points) + ")"

        return (
            "MULTIPOLYGON ("
            + ", ".join(f"({', '.join(map(format_ring, p))})" for p in self.polygons)
            + ")"
        )

    @cached_property
    def edges(self) -> np.ndarray:
        return np.array(
            [(*a, *b) for r in self.rings for a, b in zip(r, r[1:] or r)], float
        )

    @cached_property
    def crossings(self) -> int:
        return int(_intersect_properly(self.edges, self.edges).sum()) // 2

    @cached_property
    def area(self) -> float:
        return region_area([self], all)

    def holds(self, x: float, y: float) -> bool:
        x1, y1, x2, y2 = self.edges[(self.edges[:, 1] > y) != (self.edges[:, 3] > y)].T
        return bool((x1 + (y - y1) / (y2 - y1) * (x2 - x1) > x).sum() % 2)


def ring_area(ring: list) -> float:
    x, y = np.subtract(ring, ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _cross_products(edges: np.ndarray, points: np.ndarray) -> np.ndarray:
    x1, y1, x2, y2 = edges.T[:, :, None]
    return (x2 - x1) * (points[:, 1] - y1) - (y2 - y1) * (points[:, 0] - x1)


def _intersect_properly(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (_cross_products(a, b) * _cross_products(a, b[:, 2:]) < 0) & (
        _cross_products(b, a) * _cross_products(b, a[:, 2:]) < 0
    ).T


def edge_distances(edges: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the distance from every edge to every point."""
    x1, y1, x2, y2 = edges.T[:, :, None]
    x, y = points[:, 0], points[:, 1]
    endpoint_dist = np.minimum(np.hypot(x - x1, y - y1), np.hypot(x - x2, y - y2))
    projects_onto_edge = ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1) > 0) & (
        (x - x2) * (x1 - x2) + (y - y2) * (y1 - y2) > 0
    )
    line_dist = np.abs(_cross_products(edges, points)) / np.maximum(
        np.hypot(x2 - x1, y2 - y1), 1e-300
    )
    line_dist = np.where(
        x1 == x2, np.abs(x - x1), np.where(y1 == y2, np.abs(y - y1), line_dist)
    )
    return np.where(projects_onto_edge, line_dist, endpoint_dist)


@cache
def distance(a: Shape, b: Shape) -> float:
    if len(a.points) == len(b.points) == 1:
        return math.dist(a.centre, b.centre)
    if all(a.box[n] <= b.box[n + 2] and b.box[n] <= a.box[n + 2] for n in (0, 1)):
        nested = any(
            outer.holds(*ring[0])
            for outer, inner in ((a, b), (b, a))
            for ring in inner.rings
        )
        if nested or _intersect_properly(a.edges, b.edges).any():
            return 0.0
    return float(
        min(
            edge_distances(a.edges, b.points).min(),
            edge_distances(b.edges, a.points).min(),
        )
    )


@cache
def buffer_pieces(shape: Shape, r: float) -> list[Shape]:
    """Return the shapes whose union is the buffer of radius `r`.

    For a point this is a 32-gon. For a polygon it is the shape itself, a rectangle per edge and
    a sector per convex corner.
    """
    if len(shape.points) == 1:
        directions = [cmath.rect(1, math.pi / 16 * (n % 32)) for n in range(33)]
        x, y = shape.centre
        return [
            Shape(
                [
                    [
                        [
                            (x + r * round(d.real, 15), y + r * round(d.imag, 15))
                            for d in directions
                        ]
                    ]
                ]
            )
        ]
    rings = [
        ring if (ring_area(ring) >= 0) == (ring_index == 0) else ring[::-1]
        for polygon in shape.polygons
        for ring_index, ring in enumerate(polygon)
    ]
    pieces = []
    for ring in rings:
        corners = [complex(*a) for a, b in zip(ring, ring[1:]) if a != b]
        for a, b, c in zip(corners[-1:] + corners, corners, corners[1:] + corners[:1]):
            prev_normal, next_normal = (b - a) / abs(b - a) * -1j * r, (c - b) / abs(
                c - b
            ) * -1j * r
            pieces.append([b, b + next_normal, c + next_normal, c, b])
            if (angle := cmath.phase(next_normal / prev_normal)) > 0:
                chords = max(1, round(math.degrees(angle) / 11.25))
                arc = [
                    b + prev_normal * cmath.rect(1, angle * n / chords)
                    for n in range(chords)
                ]
                pieces.append([b, *arc, b + next_normal, b])
    return [shape, *(Shape([[[(z.real, z.imag) for z in piece]]]) for piece in pieces)]


@cache
def in_buffer(shape: Shape, around: Shape, r: float) -> bool:
    if math.dist(shape.rings[0][0], around.rings[0][0]) < 0.98 * r:
        return True
    if not 0.98 * r < (dist := distance(shape, around)) <= r:
        return dist <= r
    if (
        around.crossings and dist <= 0.989 * r
    ):  # Safe bound even if edge offsets point inward
        return True
    candidates = [
        p
        for p in buffer_pieces(around, r)
        if box_distances(np.array([p.box]), shape.box)[0] == 0
    ]
    return any(distance.__wrapped__(piece, shape) == 0 for piece in candidates)


def box_distances(boxes: np.ndarray, box: tuple) -> np.ndarray:
    gaps = np.maximum(np.maximum(boxes[:, :2] - box[2:], box[:2] - boxes[:, 2:]), 0)
    return np.hypot(gaps[:, 0], gaps[:, 1])


def region_area(shapes: list[Shape], predicate) -> float:
    """Return the area where `predicate`, given one containment flag per shape, is true.

    Splits the plane into vertical slabs with no edge crossings and measures each at its midline.
    """
    edges = np.concatenate([shape.edges for shape in shapes]) - shapes[0].centre * 2
    shape_ids = np.repeat(
        np.arange(len(shapes)), [len(shape.edges) for shape in shapes]
    )
    i, j = np.nonzero(_intersect_properly(edges, edges))
    start = _cross_products(edges, edges)[i, j]
    end = _cross_products(edges, edges[:, 2:])[i, j]
    x1, y1, x2, y2 = edges.T
    slab_bounds = np.unique(
        np.concatenate([x1, x1[j] + (x2[j] - x1[j]) * start / (start - end)])
    )
    total = 0.0
    for west, east in zip(slab_bounds, slab_bounds[1:]):
        x = (west + east) / 2
        active = np.flatnonzero((x1 > x) != (x2 > x))
        heights = y1[active] + (x - x1[active]) / (x2[active] - x1[active]) * (
            y2[active] - y1[active]
        )
        events = sorted(zip(heights.tolist(), shape_ids[active].tolist()))
        inside = [False] * len(shapes)
        for (low, shape_id), (high, _) in zip(events, events[1:]):
            inside[shape_id] = not inside[shape_id]
            total += (east - west) * (high - low) * predicate(inside)
    return float(total)
