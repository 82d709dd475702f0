"""Versioned job outputs that are replaced atomically and never deleted.

Each write goes to a new numbered subfolder and is committed with a completion marker. Readers see
only committed subfolders, so a job can safely be interrupted and restarted. A folder holds either
*versions* of one table, where the latest is current, or *parts*, whose union forms the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from neighborframe.sources.shared import resolve_checkpoint_dir

_COMPLETION_MARKER = "_COMPLETE"
_SCHEMA_FILE = "_schema.json"
_SETTINGS_FILE = "_settings.json"


@dataclass(frozen=True)
class Version:
    """A single committed write, containing Parquet data, JSON settings or both."""

    spark: SparkSession
    path: str
    number: int

    @property
    def settings(self) -> dict[str, Any]:
        return json.loads(self.read_bytes(_SETTINGS_FILE))

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.read_bytes(_SCHEMA_FILE)))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def describe(
        self, schema: StructType | None, settings: dict[str, Any] | None
    ) -> None:
        """Write the schema and settings, if provided. Call before the version is committed."""
        if schema is not None:
            self.write_text(_SCHEMA_FILE, schema.json())
        if settings is not None:
            self.write_text(_SETTINGS_FILE, json.dumps(settings))

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small sidecar file. Call before the version is committed."""
        file_system, file_path = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        with closing(file_system.create(file_path, False)) as stream:
            stream.write(content)

    def read_bytes(self, name: str) -> bytes:
        file_system, file_path = _resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        with closing(file_system.open(file_path)) as stream:
            return bytes(stream.readAllBytes())


@dataclass(frozen=True)
class Folder:
    """A folder on any Hadoop-compatible file system. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @staticmethod
    def number_of(name: str) -> int:
        """Parse the version number from a version's subfolder name."""
        return int(name[1:].partition("-")[0])

    def versions(self, number: int | None = None) -> list[Version]:
        """List the committed versions in ascending order, optionally filtered by ``number``."""
        prefix = "*" if number is None else f"{number:08d}"
        markers = glob_paths(
            self.spark, f"{self.path}/v{prefix}-*/{_COMPLETION_MARKER}"
        )
        names = sorted(marker.split("/")[-2] for marker in markers)
        names_by_number = {self.number_of(name): name for name in names}
        return [
            Version(self.spark, f"{self.path}/{name}", n)
            for n, name in names_by_number.items()
        ]

    def latest(self) -> Version:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions[-1]

    def read(self) -> DataFrame:
        """Read the latest version as a DataFrame."""
        return self.latest().read()

    def read_parts(self, before: int | None = None) -> DataFrame:
        """Read all committed parts, or only those numbered below ``before``."""
        paths = [
            part.path
            for part in self.versions()
            if before is None or part.number < before
        ]
        if not paths:
            return self.read().limit(0)
        return self.spark.read.schema(self.latest().schema).parquet(*paths)

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[Version]:
        """Yield a new version and commit it if the block exits without an exception."""
        if number is None:
            number = max((version.number + 1 for version in self.versions()), default=0)
        version = Version(
            self.spark, f"{self.path}/v{number:08d}-{uuid.uuid4().hex[:8]}", number
        )
        yield version
        version.write_text(_COMPLETION_MARKER, "")

    def write(
        self,
        rows: DataFrame | None = None,
        settings: dict[str, Any] | None = None,
        number: int | None = None,
        files: Mapping[str, bytes] | None = None,
    ) -> Version:
        """Write a new version. The write is idempotent if ``number`` is given.

        The names of sidecar ``files`` must start with "_" so that Parquet readers skip them.
        """
        if number is not None and (existing_versions := self.versions(number)):
            return existing_versions[0]
        with self.new_version(number) as version:
            if rows is not None:
                rows.write.parquet(version.path)
            version.describe(None if rows is None else rows.schema, settings)
            for name, content in (files or {}).items():
                version.write_bytes(name, content)
        return version

    def read_or_compute(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the latest version, computing and writing it first if none has been committed."""
        return (self.latest() if self.versions() else self.write(compute())).read()

    def claim(self, **settings: Any) -> None:
        """Record the job's input and settings, or raise if they differ from those already stored.

        This prevents a resumed job from mixing results from different inputs or settings.
        """
        stored_settings = (
            self.claimed() or (self / "job").write(settings=settings, number=0).settings
        )
        if stored_settings != json.loads(json.dumps(settings)):
            raise ValueError(
                f"{self.path} holds results for {stored_settings}, not for {settings}"
            )

    def claimed(self) -> dict[str, Any]:
        """Return the settings recorded by ``claim``, or an empty dict if there are none."""
        return next((version.settings for version in (self / "job").versions(0)), {})


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at ``path``, defaulting to a new one in the shared checkpoint directory."""
    if path is None:
        path = f"{resolve_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
    return Folder(spark, str(path).rstrip("/"))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
