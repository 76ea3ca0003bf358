"""Select a few sites per town that jointly minimize resident travel distance (p-median).

Each town is initialized with the best selection on a coarse grid that aggregates all its residents
by cell. Each iteration then evaluates all its sites and residents and applies the best single-site
swap, until no swap reduces the cost by about 1%.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plotscout.functions.sql import length, number
from plotscout.operators.frames import attach, stack, summarize
from plotscout.operators.grid import CENTRE_DISTANCE, grid_join
from plotscout.operators.layer import Layer
from plotscout.operators.ordering import top_k
from plotscout.runtime import materialize, materialize_with

# Number of cells per axis in the grid used to compute a town's initial solution.
START_CELLS = 31
# A swap is accepted if it reduces the cost below this fraction of the current cost.
SWAP_COST_THRESHOLD = 0.9905
# Sites are prefiltered by grid square. Every site is within _SLACK of its square's centre.
_SQUARE, _SLACK = 128.0, 91.0


def _select_initial_sites(sites: pa.Table, homes: pa.Table, count: int) -> pa.Table:
    """Run a local search on one town's cells, reassigning each slot in turn until convergence."""
    sites, homes = sites.sort_by("gid"), homes.sort_by("cell")
    dx, dy = (
        sites[name].to_numpy()[:, None] - homes[name].to_numpy()
        for name in ("xmin", "ymin")
    )
    baseline = homes["dist"].to_numpy()
    weights = homes["total_pers"].to_numpy().astype(float)
    distances = np.minimum(np.sqrt(dx * dx + dy * dy), baseline)
    selected = list(range(min(count, len(sites))))
    cost = np.inf
    while selected:
        previous_cost = cost
        for slot in range(len(selected)):
            other_sites = selected[:slot] + selected[slot + 1 :]
            dist_without_slot = np.vstack([baseline, distances[other_sites]]).min(
                axis=0
            )
            costs = (np.minimum(distances, dist_without_slot) * weights).sum(axis=1)
            costs[other_sites] = np.inf
            selected[slot], cost = int(costs.argmin()), costs.min()
        if cost >= previous_cost:
            break
    return sites.take(pa.array(selected, pa.int64())).select(
        ["town_id", "gid", "xmin", "ymin"]
    )


def _aggregate_by_cell(points: DataFrame, *aggregates: str) -> DataFrame:
    """Aggregate each town's points by cell, using a grid that covers their extent."""
    extent = "greatest(max(xmin) - min(xmin), max(ymin) - min(ymin)) + 1"
    origin = "min(xmin) AS west", "min(ymin) AS south"
    grids = summarize(
        points, ["town_id"], *origin, f"({extent}) / {START_CELLS} AS side"
    )
    cell = f"floor((xmin - west) / side) * {START_CELLS} + floor((ymin - south) / side) AS cell"
    return summarize(attach(points, grids, ["town_id"]), ["town_id", cell], *aggregates)


def aggregate_residents_by_cell(homes: Layer) -> DataFrame:
    """Return the population and its weighted mean position and distance per initial grid cell."""
    # Decimal sums are independent of row order, which keeps the initial solution deterministic.
    weighted_means = (
        f"double(sum(cast(total_pers * {name} AS DECIMAL(28, 3)))) / sum(total_pers) AS {name}"
        for name in ("xmin", "ymin", "dist")
    )
    return _aggregate_by_cell(
        homes.rows, "sum(total_pers) AS total_pers", *weighted_means
    )


def _build_initial_plans(sites: Layer, homes: Layer, count: int) -> DataFrame:
    def select_town_sites(town_sites: pa.Table, town_homes: pa.Table) -> pa.Table:
        return _select_initial_sites(town_sites, town_homes, count)

    cell_sites = _aggregate_by_cell(sites.rows, "min(struct(gid, xmin, ymin)) AS site")
    cell_sites = cell_sites.select("town_id", "site.*")
    # Add the lowest gids to ensure enough candidates when a town's sites occupy too few cells.
    fallback_sites = top_k(sites.rows, count, ["gid"], by=["town_id"]).select(
        cell_sites.columns
    )
    candidates = cell_sites.union(fallback_sites).distinct().toDF(*cell_sites.columns)
    town_id = col("town_id")
    cogrouped = candidates.groupBy(town_id).cogroup(
        aggregate_residents_by_cell(homes).groupBy(town_id)
    )
    selected = cogrouped.applyInArrow(
        select_town_sites, "town_id bigint, gid bigint, xmin double, ymin double"
    )
    chosen_sql = "sort_array(collect_list(struct(gid, xmin, ymin))) AS chosen"
    return summarize(selected, ["town_id"], chosen_sql)


@dataclass(frozen=True)
class _PlanEvaluation:
    """Resident travel distances under each town's current plan, and with each site removed."""

    trips: Layer
    slots: range
    cap: float

    @classmethod
    def of(
        cls, plans: DataFrame, homes: Layer, count: int, max_distance: float
    ) -> _PlanEvaluation:
        slots = range(count)
        site_distances = [
            length(f"xmin - get(chosen, {n}).xmin", f"ymin - get(chosen, {n}).ymin")
            for n in slots
        ]

        def min_distance_sql(excluded_slot: int | None = None) -> str:
            distances = (
                site_distances[n] if n != excluded_slot else "NULL" for n in slots
            )
            return f"least(dist, {', '.join(distances)})"

        trips = homes.rows.join(plans, "town_id").selectExpr(
            *homes.rows.columns,
            f"{min_distance_sql()} AS trip",
            *(f"{min_distance_sql(n)} AS without_{n}" for n in slots),
            f"greatest(0D, {', '.join(map(min_distance_sql, slots))}) AS longest_trip",
        )
        return cls(Layer.of(trips), slots, max_distance)

    def costs(self) -> DataFrame:
        return summarize(
            self.trips.rows,
            ["town_id"],
            "sum(total_pers * dist) AS cost_before",
            "sum(total_pers * trip) AS cost",
            *(f"sum(total_pers * without_{n}) AS without_{n}" for n in self.slots),
        )

    def worthwhile(self, candidates: Layer, slack: float = 0.0) -> DataFrame:
        """Return candidates that meet the swap threshold when their distances shrink by `slack`.

        `best` holds the `slot` to replace and the town's `cost` after the swap.
        """
        limit = f"other_longest_trip + {number(slack)}"
        pairs = grid_join(
            candidates, self.trips, self.cap + slack, on=["town_id"], limit=limit
        )
        distance = f"greatest({CENTRE_DISTANCE} - {number(slack)}, 0D)"
        savings = (
            f"sum(other_total_pers * greatest(other_without_{n} - {distance}, 0D)) AS saved_{n}"
            for n in self.slots
        )
        swaps = ", ".join(
            f"(without_{n} - saved_{n} AS cost, {n} AS slot)" for n in self.slots
        )
        return (
            summarize(pairs, candidates.rows.columns, *savings)
            .join(self.costs(), "town_id")
            .selectExpr("*", f"array_min(array({swaps})) AS best")
            .where(f"best.cost < {number(SWAP_COST_THRESHOLD)} * cost - 1e-6")
        )

    def best_moves(self, sites: Layer) -> DataFrame:
        """Return the best swap as `move` for each town where one meets the swap threshold."""
        x, y = (
            f"(floor({axis} / {_SQUARE}D) + 0.5D) * {_SQUARE}D"
            for axis in ("xmin", "ymin")
        )
        binned = sites.rows.selectExpr("*", f"{x} AS x", f"{y} AS y")
        centres = binned.selectExpr(
            "town_id", "x AS xmin", "y AS ymin", "x AS xmax", "y AS ymax"
        )
        squares = self.worthwhile(sites.with_rows(centres.distinct()), _SLACK)
        squares = squares.selectExpr("town_id", "xmin AS x", "ymin AS y")
        candidates = sites.with_rows(binned.join(squares, squares.columns, "left_semi"))
        return summarize(
            self.worthwhile(candidates.merge_copies("min(gid) AS gid", by=["town_id"])),
            ["town_id"],
            "min(struct(best.cost, struct(gid, xmin, ymin) AS site, best.slot)) AS move",
        )


def place_medians(
    sites: Layer, homes: Layer, count: int, max_distance: float
) -> DataFrame:
    """Return the `chosen` sites, resulting `cost` and `cost_before` for each town with sites.

    Args:
        sites: Materialized points with `town_id` and `gid`.
        homes: Materialized points with `town_id`, `total_pers` and `dist`, the current distance
            to a service.
        max_distance: Upper bound on `dist`.
    """
    swap_sql = (
        "transform(chosen, (site, n) -> if(n = move.slot, move.site, site)) AS chosen"
    )
    plans = materialize(_build_initial_plans(sites, homes, count))
    converged = []
    while True:
        evaluation = _PlanEvaluation.of(plans, homes, count, max_distance)
        moves = evaluation.best_moves(
            sites.with_rows(sites.rows.join(plans, "town_id", "left_semi"))
        )
        result = plans.join(evaluation.costs(), "town_id", "left").join(
            moves, "town_id", "left"
        )
        result, counts = materialize_with(result, moves="count(move)")
        converged.append(result.where("move IS NULL"))
        if not counts["moves"]:
            cost_cols = ["cost_before", "cost"]
            return (
                stack(converged)
                .select("town_id", "chosen", *cost_cols)
                .fillna(0.0, cost_cols)
            )
        plans = result.where("move IS NOT NULL").selectExpr("town_id", swap_sql)
