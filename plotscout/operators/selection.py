"""Site selection: derive scored candidate parcels from four input layers.

1. A zone code is permitted if any zone with that code contains the keyword in its land-use text.
2. A zone is open if its code is permitted and it intersects no service buffer.
3. A parcel is eligible if it intersects an open zone and has no service nearby.
4. An eligible parcel is a candidate if it intersects a census block.
5. The score is a weighted sum of the nearest-service distance and the catchment population.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from plotscout.functions.geometry import to_geometry
from plotscout.functions.sql import number, rounded_sort_key
from plotscout.functions.text import contains_keyword
from plotscout.operators.frames import (
    attach,
    require_columns,
    require_unique,
    summarize,
)
from plotscout.operators.layer import Layer, usable
from plotscout.operators.nearest import find_nearest_pairs, with_nearest_distance
from plotscout.operators.pyramid import sum_with_pyramid
from plotscout.operators.spatial import (
    TOUCHES,
    SpatialPredicate,
    distance_join,
    in_buffer,
    spatial_join,
)
from plotscout.rules import DEFAULT_RULES, RADII, Profiles, SitingRules
from plotscout.runtime import run_concurrently

RESULT_TABLE = "resultado_predios"

# Ascending sort keys that rank the best site first, and the aggregate that selects it.
RANKING_ORDER = (f"-{rounded_sort_key('score')}", "gid")
BEST_SITE = f"min(struct({RANKING_ORDER[0]} AS rank, gid, score))"


def score_sql(
    rules: SitingRules | Profiles, population: str = "pop", dist: str = "dist"
) -> str:
    """Build the SQL expression for the score. A null population makes the whole score 0.

    The population term uses decimal arithmetic where possible, so 3 people at weight 0.6 give 1.8.
    """
    weight = rules.sql("population_weight")
    exact_term = f"double(({population}) * try_cast({weight} AS DECIMAL(17, 16)))"
    population_term = f"coalesce({exact_term}, ({population}) * {weight})"
    return f"coalesce({dist} * {rules.sql('distance_weight')} + {population_term}, 0D)"


def mark_permitted(
    zones: DataFrame, rules: SitingRules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Set `permitted` to whether any zone with the same code and scope matches the keyword.

    Geometry is ignored, and a null code is never permitted.
    """
    require_columns(zones, "zones", rules.zone_column, rules.use_column)
    keys = [*scope, rules.zone_column]
    codes = (
        zones.where(contains_keyword(rules.use_column, rules.keyword))
        .select(keys)
        .dropna()
        .distinct()
    )
    lookup = codes.selectExpr("*", "true AS permitted")
    return attach(zones.drop("permitted"), lookup, keys, "left").fillna(
        False, "permitted"
    )


def build_zone_layer(
    zones: DataFrame, rules: SitingRules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> Layer:
    """Build a layer of usable zones with the `scope` columns, `gid`, `zona` and `permitted`."""
    flagged = mark_permitted(zones, rules, scope)
    return Layer.of(
        usable(flagged, *scope, "gid", f"`{rules.zone_column}` AS zona", "permitted")
    )


def find_areas_near_services(
    areas: Layer, services: Layer, predicate: SpatialPredicate, on: Sequence[str] = ()
) -> DataFrame:
    """Return the `on` columns and `gid` of zones or blocks matching any service on `predicate`."""
    radii = [name for name in RADII if name in services.rows.columns]
    pairs = spatial_join(
        services.merge_copies(by=[*on, *radii]), areas, predicate, on=on
    )
    return pairs.selectExpr(*on, "other_gid AS gid").distinct()


def mark_open(
    zones: Layer,
    services: Layer,
    rules: SitingRules | Profiles = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> Layer:
    """Add an `open` flag for zones that are `permitted` and intersect no service buffer."""
    join_keys = [*scope, *rules.keys]
    predicate = in_buffer(rules.widest("zone_radius"), rules.sql("zone_radius"))
    closed = find_areas_near_services(
        zones.where("permitted"), services, predicate, join_keys
    )
    rows = zones.rows.join(
        closed.selectExpr("*", "true AS closed"), [*join_keys, "gid"], "left"
    )
    return zones.with_rows(
        rows.selectExpr("* EXCEPT (closed)", "permitted AND closed IS NULL AS open")
    )


def build_result_rows(sites: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Build the result table with `k` identical rows per site, from its `shape` and `score`."""
    rows = sites.withColumn("geometry", to_geometry("shape"))
    columns = [*scope, "gid", "geometry", "score AS puntuacion_final"]
    return rows.selectExpr(*columns, "explode(sequence(1, k)) AS copy").drop("copy")


def aggregate_block_population(blocks: Layer, scope: Sequence[str] = ()) -> Layer:
    """Deduplicate blocks by geometry, counting `copies` and summing `total_pers`."""
    return blocks.merge_copies("sum(total_pers) AS total_pers", by=scope)


@dataclass(frozen=True)
class Selection:
    """Prepared layers for a site selection, with methods for the parcel-level steps.

    `zones` holds all usable zones, with `permitted` and `open` flags. Features are matched only
    when their `scope` columns are equal. A layer that a job does not need may be None.
    """

    parcels: Layer | None
    zones: Layer
    blocks: Layer | None
    services: Layer
    rules: SitingRules | Profiles = DEFAULT_RULES
    scope: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        parcels: DataFrame | None,
        zones: DataFrame,
        blocks: DataFrame | None,
        services: DataFrame,
        rules: SitingRules = DEFAULT_RULES,
        *,
        scope: Sequence[str] = (),
        parcel_columns: Sequence[str] = (),
        block_columns: Sequence[str] = (),
    ) -> Selection:
        """Build layers from tables with a `gid` and a stored `geometry`, keeping the given columns.

        Raises ValueError if a gid is duplicated within a scope.
        """
        spark = zones.sparkSession
        require_columns(zones, "zones", rules.zone_column, rules.use_column)
        if blocks is not None:
            require_columns(blocks, "blocks", rules.population_column)

        def build_layer(
            rows: DataFrame | None, *columns: str, points: bool = False
        ) -> Layer | None:
            if rows is None:
                return None
            return Layer.from_table(rows, *scope, "gid", *columns, points=points)

        def prepare_zones_and_services() -> tuple[Layer, Layer]:
            zone_layer, service_layer = run_concurrently(
                spark,
                lambda: build_zone_layer(zones, rules, scope),
                lambda: build_layer(services, points=True),
            )
            return (
                mark_open(zone_layer, service_layer, rules, scope).materialized(),
                service_layer,
            )

        parcel_layer, (zone_layer, service_layer), block_layer, _ = run_concurrently(
            spark,
            lambda: build_layer(parcels, *parcel_columns),
            prepare_zones_and_services,
            lambda: build_layer(blocks, rules.population, *block_columns),
            lambda: require_unique(
                [*scope, "gid"],
                parcels=parcels,
                zones=zones,
                blocks=blocks,
                services=services,
            ),
        )
        return cls(parcel_layer, zone_layer, block_layer, service_layer, rules, scope)

    @property
    def open_zones(self) -> Layer:
        return self.zones.where("open")

    def zoned(self) -> Layer:
        """Return parcels that intersect an open zone, with `n_zones`, once per profile if any."""
        zones = self.open_zones.merge_copies(by=[*self.scope, *self.rules.keys])
        pairs = spatial_join(self.parcels, zones, on=self.scope)
        pairs = pairs.withColumnsRenamed(
            {f"other_{key}": key for key in self.rules.keys}
        )
        key = [*self.scope, "gid", *self.rules.keys]
        zoned = self.parcels.regroup(pairs, "sum(other_copies) AS n_zones", key=key)
        return (
            Layer.of(self.rules.with_settings(zoned.rows)) if self.rules.keys else zoned
        )

    def away_from_services(self, parcels: Layer) -> Layer:
        """Return parcels with no service nearby, with the capped service distance as `dist`."""
        search_radius = self.rules.widest("distance_cap", "parcel_radius")
        join_keys = [*self.scope, *self.rules.keys]
        with_distance = with_nearest_distance(
            parcels, self.services, search_radius, join_keys
        )
        eligible = with_distance.where(
            f"dist IS NULL OR dist > {self.rules.sql('parcel_radius')}"
        )
        capped_distance = expr(f"least(dist, {self.rules.sql('distance_cap')})")
        return replace(eligible, rows=eligible.rows.withColumn("dist", capped_distance))

    def eligible(self) -> Layer:
        """Return parcels in open zones with no service nearby, with `n_zones`.

        Profiles are not supported. Both checks return only keys, to avoid grouping by geometry.
        """
        scope, key = self.scope, [*self.scope, "gid"]
        geometries = self.parcels.select(*key)
        zones, services = (
            layer.merge_copies(by=scope) for layer in (self.open_zones, self.services)
        )
        zone_pairs = spatial_join(geometries, zones, on=scope)
        service_pairs = distance_join(
            geometries, services, self.rules.parcel_radius, on=scope
        )
        zone_counts = summarize(zone_pairs, key, "sum(other_copies) AS n_zones")
        eligible = attach(
            zone_counts, service_pairs.select(key).distinct(), key, "left_anti"
        )
        return self.parcels.with_rows(attach(self.parcels.rows, eligible, key))

    def catchments(
        self,
        parcels: Layer,
        shapes: bool = False,
        outer: bool = False,
        key: Sequence[str] = ("gid",),
        cases: str | None = None,
    ) -> DataFrame:
        """Add each parcel's intersecting block count (`n_blocks`) and catchment population (`pop`).

        Each is null when there is nothing to sum. Parcels far from all blocks are included only
        with `outer`. With `cases`, each case yields a row of its fields; see `sum_with_pyramid`.
        """
        rules = self.rules
        schema = (
            parcels.rows.schema[cases].dataType.elementType
            if cases
            else parcels.rows.schema
        )
        in_catchment = in_buffer(
            rules.widest("catchment_radius"), rules.sql("catchment_radius")
        )
        return sum_with_pyramid(
            parcels,
            aggregate_block_population(self.blocks, self.scope),
            {"n_blocks": ("copies", TOUCHES), "pop": ("total_pers", in_catchment)},
            keep=[name for name in schema.names if shapes or name != "shape"],
            key=[*self.scope, *key, *rules.keys],
            on=self.scope,
            outer=outer,
            fewest_levels=2,  # Too few parcels remain to justify the cost of a single level
            cases=cases,
        )

    def candidates(self, shapes: bool = False) -> DataFrame:
        """Return one row per candidate parcel, with its columns, bounding box and optional shape.

        `k` is `n_zones` times `n_blocks`. `score` counts the population k times, matching the
        fan-out of joining parcels to zones and blocks; `score_once` counts it once.
        """
        return self._scored(
            self.catchments(self.away_from_services(self.zoned()), shapes)
        )

    def candidates_by_profile(self) -> DataFrame:
        """Return the keys and metrics of `candidates` when the rules are `Profiles`.

        Each parcel holds an array of the profiles in which it intersects an open zone, so its
        geometry is shuffled and stored only once. Only keys and metrics have a row per profile.
        """
        rules = self.rules
        key = [*self.scope, "gid", "profile_id"]
        parcels = self._with_profiles()
        catchments, distances = run_concurrently(
            parcels.rows.sparkSession,
            lambda: self.catchments(parcels, cases="profiles"),
            lambda: self._nearest_by_profile(parcels),
        )
        with_distance = rules.with_settings(
            attach(catchments.drop("catchment_radius"), distances, key, "left")
        )
        eligible = with_distance.where("dist IS NULL OR dist > parcel_radius")
        return self._scored(eligible.withColumn("dist", least("dist", "distance_cap")))

    def _with_profiles(self) -> Layer:
        """Return parcels in open zones, with their `profiles` and maximum `catchment_radius`."""
        key = [*self.scope, "gid"]
        geometries = self.parcels.select(*key)
        zones = self.open_zones.merge_copies(by=[*self.scope, "profile_id"])
        zone_counts = summarize(
            spatial_join(geometries, zones, on=self.scope),
            [*key, "other_profile_id AS profile_id"],
            "sum(other_copies) AS n_zones",
        )
        parcel_profiles = summarize(
            self.rules.with_settings(zone_counts),
            key,
            "sort_array(collect_list(struct(profile_id, n_zones, catchment_radius))) AS profiles",
            "max(catchment_radius) AS catchment_radius",
        )
        return Layer.of(attach(geometries.rows, parcel_profiles, key))

    def _nearest_by_profile(self, parcels: Layer) -> DataFrame:
        """Return the nearest-service `dist` for each parcel and profile with a service in range."""
        radius = self.rules.widest("distance_cap", "parcel_radius")
        radius_exprs = (
            f"coalesce({name}, {number(radius)})"
            for name in ("distance_cap", "parcel_radius")
        )
        services = self.services.merge_copies(by=[*self.scope, "profile_id"])
        services_with_radius = self.rules.with_settings(services.rows).selectExpr(
            *services.rows.columns, f"greatest({', '.join(radius_exprs)}) AS reach"
        )
        pairs = find_nearest_pairs(
            parcels.select(*self.scope, "gid", "profiles.profile_id AS profile_ids"),
            services.with_rows(services_with_radius),
            radius,
            self.scope,
            by=["profile_id"],
            wanted="array_contains(profile_ids, other_profile_id)",
            reach="reach",
        )
        key = [*self.scope, "gid", "other_profile_id AS profile_id"]
        return summarize(pairs, key, "min(dist) AS dist")

    def _scored(self, catchments: DataFrame) -> DataFrame:
        return catchments.where("n_blocks > 0").selectExpr(
            "*",
            "n_zones * n_blocks AS k",
            f"{score_sql(self.rules, 'n_zones * n_blocks * pop')} AS score",
            f"{score_sql(self.rules)} AS score_once",
        )

    def candidate_shapes(self, *columns: str) -> Layer:
        """Return the candidates as a layer, with `gid` and the given columns."""
        return self.parcels.with_rows(self.candidates(shapes=True)).select(
            "gid", *columns
        )

    def candidate_centres(self, *columns: str) -> Layer:
        """Return the candidates' centres as a point layer, with `gid` and the given columns."""
        return self.parcels.with_rows(self.candidates()).centres("gid", *columns)

    def result(self, count_once: bool = False) -> DataFrame:
        """Return k identical rows per candidate: scope, `gid`, `geometry` and `puntuacion_final`.

        With `count_once`, return one row per candidate and count its population once.
        """
        sites = self.candidates(shapes=True)
        if count_once:
            sites = sites.selectExpr(
                "* EXCEPT (k, score)", "1 AS k", "score_once AS score"
            )
        return build_result_rows(sites, self.scope)
