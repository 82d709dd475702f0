"""Append-only partitioned tables, from which each micro-batch reads only a few partitions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from neighborframe.sources.folders import Folder, glob_paths


@dataclass(frozen=True)
class PartitionedTable:
    """A table of numbered parts, partitioned by the integer ``column``.

    Rows are stored under ``rows/<column>=<value>/part=<name>``, so reading one partition neither
    lists nor opens the others. As in any ``Folder``, a part is visible only once it is committed.
    """

    folder: Folder
    column: str

    def append(
        self, df: DataFrame, number: int, settings: dict[str, Any] | None = None
    ) -> None:
        """Write part ``number`` idempotently, skipping it if it is already committed."""
        if self.folder.versions(number):
            return
        with self.folder.new_version(number) as part:
            part_df = df.hint("rebalance", self.column).withColumn(
                "part", lit(_parse_part_name(part.path))
            )
            part_df.write.mode("append").partitionBy(self.column, "part").parquet(
                self._root
            )
            part.describe(df.drop(self.column).schema, settings)

    def read(
        self, partition_values: Iterable[int], before: int | None = None
    ) -> DataFrame:
        """Read the given partitions, optionally from only the parts numbered below ``before``.

        The result omits the partition column. Part 0 must exist, as it provides the schema.
        """
        pattern = f"{self._root}/{self.column}={{{','.join(map(str, sorted(partition_values)))}}}/part=*"
        names_by_path = {
            path: _parse_part_name(path)
            for path in glob_paths(self.folder.spark, pattern)
        }
        part_numbers = {Folder.number_of(name) for name in names_by_path.values()}
        selected_numbers = (
            number for number in part_numbers if before is None or number < before
        )
        committed_names = {
            _parse_part_name(part.path)
            for number in selected_numbers
            for part in self.folder.versions(number)
        }
        reader = self.folder.spark.read.schema(self.folder.versions(0)[0].schema)
        paths = [
            path for path, name in names_by_path.items() if name in committed_names
        ]
        # Spark optimizes away a join against limit(0), but not one against a scan of zero files.
        return reader.parquet(*paths) if paths else reader.parquet().limit(0)

    @property
    def _root(self) -> str:
        return f"{self.folder.path}/rows"


def _parse_part_name(path: str) -> str:
    return path.rpartition("/")[2].removeprefix("part=")
