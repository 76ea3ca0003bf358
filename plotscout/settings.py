"""Spark settings for performance tuning. None of them affects a job's result."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer session setting with a default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum size of a broadcast layer, measured after replication to its grid cells.
BROADCAST_BYTES = Setting("spark.plotscout.broadcastBytes", 128 << 20)
# Target output size per task when replicating a layer to its grid cells.
COPY_TASK_BYTES = Setting("spark.plotscout.copyTaskBytes", 32 << 20)
# Row count above which a join key is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.plotscout.hotKeyRows", 50_000)
# Pair count above which a join key is treated as skewed and split across tasks.
HOT_KEY_PAIRS = Setting("spark.plotscout.hotKeyPairs", 25_000_000)
# Feature count on both join sides above which a grid cell is subdivided.
CELL_ROWS = Setting("spark.plotscout.cellRows", 256)
# Size of the feature data stored in one row of an aggregation pyramid.
PYRAMID_ROW_BYTES = Setting("spark.plotscout.pyramidRowBytes", 4 << 20)
# Keys per partition in a new table that is updated by key. A change rewrites its whole partition.
KEY_RANGE = Setting("spark.plotscout.keyRange", 65_536)
# Row group size of a projected layer, the smallest unit read by a bounding box filter.
ROW_GROUP_BYTES = Setting("spark.plotscout.rowGroupBytes", 16 << 20)
# Size of the static layer region that a stream reads for each location in a micro-batch.
REGION_BYTES = Setting("spark.plotscout.regionBytes", 32 << 20)
# Size of the geometries dissolved in one batch.
DISSOLVE_BYTES = Setting("spark.plotscout.dissolveBytes", 512 << 10)
# Size of the shapefile byte range decoded in one batch.
SHAPEFILE_RANGE_BYTES = Setting("spark.plotscout.shapefileRangeBytes", 8 << 20)
