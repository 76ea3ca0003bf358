"""Row-by-row Python reference implementation of site selection, for verifying the Spark jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.plain_geometry import Shape, box_distances, distance, in_buffer

POINT_TABLES = ("services", "other_services", "service_changes")
VALID_OPS = {
    "parcel_changes": ("upsert", "delete"),
    "service_changes": ("open", "update", "close"),
}
PHARMACY_RULES = SimpleNamespace(
    keyword="comercio",
    zone_radius=500,
    parcel_radius=200,
    distance_cap=5000,
    catchment_radius=500,
    distance_weight=0.4,
    population_weight=0.6,
)


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def group_by_town(items: Iterable) -> dict:
    return group_by(items, lambda item: item.town_id)


def sum_population(blocks: Iterable) -> int | None:
    """Return the total population of the blocks, or None if there are no non-null values."""
    values = [block.total_pers for block in blocks if block.total_pers is not None]
    return sum(values) if values else None


def people(blocks: Iterable) -> int:
    return sum_population(blocks) or 0


def get_centre(row) -> tuple:
    return row.shape.centre if row.shape else (None, None)


def sort_by_score(sites: Iterable, score: Callable = lambda site: site.score) -> list:
    return sorted(sites, key=lambda site: (-round(score(site), 4), site.gid))


class Features(list):
    """A list of rows with a valid `shape` that supports distance queries."""

    def __init__(self, rows: Iterable) -> None:
        super().__init__(row for row in rows if row.shape)
        self.boxes = np.array([row.shape.box for row in self]).reshape(-1, 4)

    def near(self, shape: Shape, radius: float) -> list:
        return [
            self[n]
            for n in np.flatnonzero(
                box_distances(self.boxes, shape.box) <= radius + 1e-6
            )
        ]

    def within(self, shape: Shape, radius: float = 0) -> list:
        return [
            row
            for row in self.near(shape, radius)
            if distance(row.shape, shape) <= radius
        ]

    def nearest(self, shape: Shape, radius: float) -> tuple:
        """Return (distance, row) for the nearest feature within `radius`, or (inf, None)."""
        if self:
            candidate = self[box_distances(self.boxes, shape.box).argmin()]
            radius = min(radius, distance(candidate.shape, shape) + 0.01)
        matches = [
            (distance(row.shape, shape), row) for row in self.within(shape, radius)
        ]
        return min(
            matches, key=lambda m: (round(m[0], 4), m[1].gid), default=(np.inf, None)
        )

    def in_buffer_of(self, shape: Shape, radius: float) -> list:
        return [
            row
            for row in self.near(shape, radius)
            if in_buffer(row.shape, shape, radius)
        ]

    def buffering(self, shape: Shape, radius: float) -> list:
        return [
            row
            for row in self.near(shape, radius)
            if in_buffer(shape, row.shape, radius)
        ]


def find_connected_components(features: Features, radius: float) -> dict[int, int]:
    """Map each gid to the lowest gid in its component, connecting features within `radius`."""
    components = {}
    for root in sorted(features, key=lambda row: row.gid):
        stack = [root]
        while stack:
            if (row := stack.pop()).gid not in components:
                components[row.gid] = root.gid
                stack += features.within(row.shape, radius)
    return components


def density_clusters(points: Features, radius: float, min_points: int) -> list[tuple]:
    cores = Features(
        p for p in points if len(points.within(p.shape, radius)) >= min_points
    )
    clusters = find_connected_components(cores, radius)
    rows = []
    for point in points:
        core = point if point.gid in clusters else cores.nearest(point.shape, radius)[1]
        role = "core" if core is point else "border" if core else "isolated"
        rows.append((point.gid, role, core and clusters[core.gid]))
    return rows


def nearest_rivals(shops: Features, k: int) -> list[tuple]:
    brands = {
        shop.gid: (shop.brand or "").strip(" ").lower() or shop.gid for shop in shops
    }
    rows = []
    for shop in shops:
        competitors = [
            other for other in shops if brands[other.gid] != brands[shop.gid]
        ]
        neighbours = [
            (c.gid, math.dist(c.shape.centre, shop.shape.centre)) for c in competitors
        ]
        neighbours.sort(key=lambda neighbour: (round(neighbour[1], 4), neighbour[0]))
        rows += [
            (shop.gid, rank, *neighbour)
            for rank, neighbour in enumerate(neighbours[:k], 1)
        ]
    return rows


def permitted(zones: list, keyword: str = "comercio") -> list:
    codes = {
        zone.zona for zone in zones if keyword.lower() in (zone.uperm or "").lower()
    }
    return [zone for zone in zones if zone.zona is not None and zone.zona in codes]


class ReferenceSelection:
    """A single site selection run over in-memory rows."""

    def __init__(
        self,
        parcels: list,
        zones: list,
        blocks: list,
        services: list,
        rules=PHARMACY_RULES,
    ):
        self.parcels, self.blocks, self.services = map(
            Features, (parcels, blocks, services)
        )
        self.permitted = Features(permitted(zones, rules.keyword))
        self.rules = rules
        self.open_zones = Features(
            zone
            for zone in self.permitted
            if not self.services.buffering(zone.shape, rules.zone_radius)
        )

    def score(self, dist: float, pop: int | None, k: int = 1) -> float:
        if pop is None:
            return 0.0
        return (
            self.rules.distance_weight * dist + self.rules.population_weight * k * pop
        )

    def dist(self, shape: Shape) -> float:
        return min(
            self.services.nearest(shape, self.rules.distance_cap)[0],
            self.rules.distance_cap,
        )

    def pop(self, shape: Shape) -> int | None:
        return sum_population(
            self.blocks.in_buffer_of(shape, self.rules.catchment_radius)
        )

    @cached_property
    def zoned(self) -> list:
        matches = (
            (parcel, self.open_zones.within(parcel.shape)) for parcel in self.parcels
        )
        return [
            SimpleNamespace(**vars(parcel), zones=zones)
            for parcel, zones in matches
            if zones
        ]

    @cached_property
    def eligible(self) -> list:
        return [
            p
            for p in self.zoned
            if not self.services.within(p.shape, self.rules.parcel_radius)
        ]

    @cached_property
    def sites(self) -> list:
        sites = []
        for parcel in self.eligible:
            if blocks := self.blocks.within(parcel.shape):
                site = SimpleNamespace(
                    **vars(parcel), blocks=blocks, k=len(parcel.zones) * len(blocks)
                )
                site.dist, site.pop = self.dist(parcel.shape), self.pop(parcel.shape)
                site.score = self.score(site.dist, site.pop, site.k)
                site.score_once = self.score(site.dist, site.pop)
                sites.append(site)
        return sites


class ReferenceDataset:
    """A folder's tables as lists of rows, each with a Web Mercator `shape` (None if invalid)."""

    def __init__(self, folder: Path | str) -> None:
        self.folder = Path(folder)

    @cache
    def table(self, name: str) -> list:
        rows = pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        is_point = name in POINT_TABLES
        return [
            SimpleNamespace(**row, shape=Shape.read(row.get("geometry"), is_point))
            for row in rows
        ]

    @cache
    def layer(self, name: str) -> Features:
        return Features(self.table(name))

    def layers(self) -> dict[str, list]:
        return {
            name: self.table(name)
            for name in ("parcels", "zones", "blocks", "services")
        }

    @cached_property
    def run(self) -> ReferenceSelection:
        return ReferenceSelection(**self.layers())

    def changes(self, feed: str) -> list:
        """Return a feed's valid changes, deduplicated and sorted by timestamp and change ID."""
        valid_changes = {
            change.change_id: change
            for change in self.table(feed)
            if change.gid is not None
            and change.changed_at
            and change.op in VALID_OPS[feed]
        }
        return sorted(
            valid_changes.values(),
            key=lambda change: (change.changed_at, change.change_id),
        )

    def updated(self, name: str, changes: Iterable) -> list:
        """Apply changes to a table, keeping the last record per gid unless deleted or closed."""
        rows = {row.gid: row for row in [*self.table(name), *changes]}
        return [
            row
            for row in rows.values()
            if getattr(row, "op", None) not in ("delete", "close")
        ]
