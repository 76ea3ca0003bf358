"""Merge rows into a stored table by key, using an anti-join and a union on affected partitions.

The table is range-partitioned on its first key column, so adjacent keys share a partition.
The range width is encoded in the partition directory name, as in `gid_over_65536=3`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, unix_date
from pyspark.sql.types import DateType

from plotscout.operators.frames import filter_by_keys, stack
from plotscout.runtime import hadoop_path, materialize, path_exists
from plotscout.settings import KEY_RANGE
from plotscout.sources.namespace import TABLE, Namespace

# Sparse keys use wider ranges, sized to produce about this many partitions.
_SPARSE_RANGES = 64


class KeyedTable:
    """A table updated by key. Requires a single writer and an integer or date first `key` column.

    `width` is the key range width for a new table. By default it is inferred from the first write.
    """

    def __init__(
        self, store: Namespace, name: str, key: Sequence[str], width: int | None = None
    ) -> None:
        self.store = store
        self.name = name
        self.key = list(key)
        self.width = width
        self._finish_renaming()

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that cover the keys in `near`."""
        (partition_col,) = self.store.partition_columns(self.name)
        if near is None:
            return self.store.read(self.name).drop(partition_col)
        return self._stored(
            partition_col, self._touched(partition_col, near)
        ) or self.read().limit(0)

    def patch(self, keys: DataFrame, df: DataFrame) -> None:
        """Delete stored rows matching `keys` and insert `df`, whose rows must all match `keys`.

        The first call creates the table. The operation is idempotent.
        """
        keys = keys.select(self.key)
        affected_partitions = None
        if self.exists():
            (partition_col,) = self.store.partition_columns(self.name)
            if not (affected_partitions := self._touched(partition_col, keys)):
                return
            if existing := self._stored(partition_col, affected_partitions):
                df = stack([filter_by_keys(existing, keys, "left_anti"), df])
        else:
            partition_col = (
                f"{self.key[0]}_over_{self.width or self._fitting_width(keys)}"
            )
        df = df.withColumn(partition_col, self._range(partition_col, df)).hint(
            "rebalance", partition_col
        )
        self.store.replace(self.name, df, [partition_col], only=affected_partitions)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        df = materialize(df)
        self.patch(df, df)

    def _position(self, df: DataFrame) -> Column:
        first_key = col(self.key[0])
        is_date = df.select(first_key).schema[0].dataType == DateType()
        return (unix_date(first_key) if is_date else first_key).cast("long")

    def _range(self, partition_col: str, df: DataFrame) -> Column:
        return call_function(
            "div", self._position(df), lit(int(partition_col.rpartition("_")[2]))
        )

    def _fitting_width(self, keys: DataFrame) -> int:
        key_col = self._position(keys)
        min_width = KEY_RANGE.get(self.store.spark)
        count, low, high = keys.select(
            F.count(key_col), F.min(key_col), F.max(key_col)
        ).first()
        return (
            max(min_width, (high - low) // max(_SPARSE_RANGES, count // min_width))
            if count
            else min_width
        )

    def _touched(self, partition_col: str, keys: DataFrame) -> list[tuple]:
        return keys.select(self._range(partition_col, keys)).distinct().collect()

    def _stored(
        self, partition_col: str, partitions: Sequence[tuple]
    ) -> DataFrame | None:
        paths = (
            self.store.location(self.name, {partition_col: value})
            for (value,) in partitions
        )
        existing_paths = [path for path in paths if path_exists(self.store.spark, path)]
        return (
            self.store.spark.read.parquet(*existing_paths) if existing_paths else None
        )

    def _finish_renaming(self) -> None:
        """Recover partitions left in staging by an interrupted commit.

        Spark deletes a partition just before renaming its replacement into place. If the
        application crashes in between, the completed staging output is the only copy of those rows.
        """
        spark = self.store.spark
        staging_glob = f"{self.store.path}/.spark-staging-*"
        fs, pattern = hadoop_path(spark, f"{staging_glob}/{TABLE}={self.name}/*=*")
        statuses = sorted(
            fs.globStatus(pattern) or [], key=lambda f: -f.getModificationTime()
        )
        for source in (status.getPath() for status in statuses):
            _, target = hadoop_path(
                spark, f"{self.store.location(self.name)}/{source.getName()}"
            )
            is_complete = fs.exists(source.getParent().getParent().suffix("/_SUCCESS"))
            if is_complete and not fs.exists(target):
                if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
                    raise OSError(f"Cannot rename {source} to {target}")
