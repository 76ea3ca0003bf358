"""Eligibility and scoring configuration for site selection."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from plotscout.functions.sql import number
from plotscout.operators.frames import attach

RADII = ("zone_radius", "parcel_radius", "distance_cap", "catchment_radius")
WEIGHTS = ("distance_weight", "population_weight")


@dataclass(frozen=True)
class SitingRules:
    """Rules for selecting and scoring candidate parcels. The defaults target pharmacies.

    Distances are in projected units (EPSG:3857), which equal metres only at the equator.

    Attributes:
        keyword: A zone code is permitted if any of its use texts contains this (case-insensitive).
        zone_radius: Service buffer radius. A zone that intersects a buffer is excluded entirely.
        parcel_radius: A parcel with a service within this distance is excluded.
        distance_cap: Upper bound on the nearest-service distance used for scoring.
        catchment_radius: Parcel buffer radius. Intersecting blocks count toward its population.
        distance_weight: Score per unit of distance to the nearest service.
        population_weight: Score per resident.
        zone_column: Zone code column in the zones table.
        use_column: Permitted-use column in the zones table.
        population_column: Population column in the blocks table.
    """

    keyword: str = "comercio"
    zone_radius: float = 500.0
    parcel_radius: float = 200.0
    distance_cap: float = 5000.0
    catchment_radius: float = 500.0
    distance_weight: float = 0.4
    population_weight: float = 0.6
    zone_column: str = "zona"
    use_column: str = "uperm"
    population_column: str = "total_pers"

    keys: ClassVar[tuple[str, ...]] = ()

    def __post_init__(self) -> None:
        for name in RADII + WEIGHTS:
            value = getattr(self, name)
            if not math.isfinite(value) or (name in RADII and value < 0):
                raise ValueError(f"{name} cannot be {value}")

    @property
    def population(self) -> str:
        """SQL expression that aliases the population column to the name the jobs expect."""
        return f"`{self.population_column}` AS total_pers"

    def sql(self, setting: str) -> str:
        """Returns the named radius or weight as a SQL literal."""
        return number(getattr(self, setting))

    def widest(self, *radius_names: str) -> float:
        """Returns the maximum of the named radii."""
        return max(getattr(self, name) for name in radius_names)


@dataclass(frozen=True)
class Profiles:
    """A table of rule profiles applied in a single run, matched to rows by `profile_id`.

    Radii and weights are joined to the rows as columns, so any number of profiles is supported.
    """

    table: DataFrame
    largest: Mapping[str, float]

    keys: ClassVar[tuple[str, ...]] = ("profile_id",)

    @classmethod
    def of(cls, table: DataFrame) -> Profiles:
        max_radii = table.selectExpr(
            *(f"coalesce(max({name}), 0D) AS {name}" for name in RADII)
        )
        return cls(table, max_radii.first().asDict())

    def with_settings(self, df: DataFrame) -> DataFrame:
        """Joins each row to its profile's radii and weights."""
        settings = self.table.select(*self.keys, *RADII, *WEIGHTS)
        return attach(df, settings.dropDuplicates([*self.keys]), self.keys)

    def sql(self, setting: str) -> str:
        """Returns the named radius or weight as a SQL column reference."""
        return setting

    def widest(self, *radius_names: str) -> float:
        """Returns the maximum of the named radii across all profiles."""
        return max(self.largest[name] for name in radius_names)


DEFAULT_RULES = SitingRules()
