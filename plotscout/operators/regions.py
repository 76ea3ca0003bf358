"""Partition a layer by region so that a small batch reads only nearby partitions."""

from __future__ import annotations

from dataclasses import dataclass

from plotscout.functions.sql import CENTRE_X, CENTRE_Y, number
from plotscout.operators.layer import Layer
from plotscout.settings import REGION_BYTES
from plotscout.sources.namespace import Namespace

# Features are assigned to the square containing their centre. Those wider than a square go to a
# separate partition.
_SQUARE_SIZE = 2**15
_WIDE_FEATURES, _EVERYTHING = -1, -2
_MAX_SQUARES_PER_AXIS = 16


@dataclass(frozen=True)
class RegionalLayer:
    """A layer hash-partitioned by grid square into `regions` table partitions."""

    layer: Layer
    regions: int

    @classmethod
    def of(cls, layer: Layer) -> RegionalLayer:
        spark = layer.rows.sparkSession
        n_regions = layer.n_bytes // REGION_BYTES.get(spark) + 1
        if n_regions == 1:
            return cls(layer, n_regions)
        centre_region = _region_partition_sql(
            f"floor({CENTRE_X} / {_SQUARE_SIZE})",
            f"floor({CENTRE_Y} / {_SQUARE_SIZE})",
            n_regions,
        )
        region = f"if(greatest(xmax - xmin, ymax - ymin) > {_SQUARE_SIZE}, {_WIDE_FEATURES}, {centre_region})"
        df = layer.rows.selectExpr("*", f"{region} AS region").hint(
            "rebalance", "region"
        )
        partitioned = Namespace.for_output(spark, None).replace(
            "regions", df, ["region"]
        )
        return cls(layer.with_rows(partitioned), n_regions)

    def near(self, batch: Layer, radius: float) -> Layer:
        """Return a subset of the layer that includes every feature within `radius` of the batch."""
        if self.regions == 1:
            return self.layer
        padding, squares = number(radius + _SQUARE_SIZE / 2), batch.rows
        width = f"greatest(xmax - xmin, ymax - ymin) + 2 * {padding}"
        is_wide = f"{width} > {_MAX_SQUARES_PER_AXIS * _SQUARE_SIZE}"
        for axis in "xy":
            lower = f"{axis}min - {padding}"
            upper = f"{axis}max + {padding}"
            indices = f"sequence(floor(({lower}) / {_SQUARE_SIZE}), floor(({upper}) / {_SQUARE_SIZE}))"
            bounded_indices = f"if({is_wide}, array(0L), {indices})"
            squares = squares.selectExpr("*", f"explode({bounded_indices}) AS _{axis}")
        region = f"if({is_wide}, {_EVERYTHING}, {_region_partition_sql('_x', '_y', self.regions)})"
        region_ids = [
            region_id
            for (region_id,) in squares.selectExpr(region).distinct().collect()
        ]
        df = self.layer.rows
        if _EVERYTHING not in region_ids:
            df = df.where(df["region"].isin(_WIDE_FEATURES, *region_ids))
        return Layer.of(df.drop("region"))


def _region_partition_sql(x_index: str, y_index: str, n_regions: int) -> str:
    return f"pmod(xxhash64({x_index}, {y_index}), {n_regions})"
