"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes partial data.

Spark's overwrite mode deletes the old files before the new ones are committed. Here, each write
goes to a new folder and becomes visible only when a small manifest referencing it is committed::

    <root>/data/write=<id>/[reporting_date=<day>/]part-*.parquet
    <root>/versions/0000000007.json

Files are never deleted, so active readers keep a consistent snapshot. ``superseded_folders`` lists
what a retention job may expire once no reader or restarted stream can still need it. Each table
supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Container, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanegauge.sources import folders
from lanegauge.sources.literals import literal_frame

_MANIFEST_NAME_PATTERN = re.compile(r"(\d{10})\.json")


@dataclass(frozen=True)
class Version:
    """The manifest of a table version: its schema, data folders and commit metadata (``notes``)."""

    number: int
    schema: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any]


class VersionedTable:
    """A Parquet table that supports atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._data = folders.join(root, "data")
        self._manifests = folders.join(root, "versions")
        self._newest_seen: int | None = None

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in range(self._newest_number(), 0, -1):
            if not folders.exists(self.spark, self._manifest(number)):
                return
            yield Version(
                **json.loads(folders.read_text(self.spark, self._manifest(number)))
            )

    def latest(self) -> Version | None:
        """Return the latest version, or None before the first commit."""
        return next(self.history(), None)

    def exists(self) -> bool:
        # Some file systems raise an error when checking a path nested under a regular file.
        return folders.is_folder(self.spark, self.root) and self.latest() is not None

    def current(self) -> Version:
        """Return the latest version, or raise FileNotFoundError before the first commit."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no table has been stored at {self.root}")
        return version

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot of ``version`` (the latest by default), unaffected by later writes."""
        version = version or self.current()
        return self._scan(StructType.fromJson(version.schema), version.folders)

    def create(self, schema: StructType, **notes: Any) -> None:
        """Create an empty table. Fails if it already exists."""
        self._commit(None, schema, [], notes)

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table's rows and ``notes``. ``df`` may be derived from the table itself."""
        self._commit(self.latest(), df.schema, self._write(df), notes)

    def append(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Append ``df`` without rewriting existing data, and return the new rows from storage."""
        base = self._base_for(df)
        new_folders = self._write(df)
        self._commit(base, df.schema, base.folders + new_folders, base.notes | notes)
        return self._scan(df.schema, new_folders)

    def superseded_folders(self) -> list[str]:
        """List the data folders referenced only by older versions."""
        referenced = {
            folder for version in self.history() for folder in version.folders
        }
        superseded = referenced - set(self.current().folders)
        return [folders.join(self._data, folder) for folder in sorted(superseded)]

    def _manifest(self, number: int) -> str:
        return folders.join(self._manifests, f"{number:010d}.json")

    def _newest_number(self) -> int:
        # Streams commit a version per batch, so list the manifests once, then probe for newer ones.
        if self._newest_seen is None:
            matches = map(
                _MANIFEST_NAME_PATTERN.fullmatch,
                folders.list_names(self.spark, self._manifests),
            )
            self._newest_seen = max(
                (int(match[1]) for match in matches if match), default=0
            )
        while folders.exists(self.spark, self._manifest(self._newest_seen + 1)):
            self._newest_seen += 1
        return self._newest_seen

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"write={folders.unique_name()}"
        df.write.parquet(folders.join(self._data, folder))
        return [folder]

    def _scan(self, schema: StructType, data_folders: Sequence[str]) -> DataFrame:
        if not data_folders:
            return literal_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        df = reader.parquet(
            *(folders.join(self._data, folder) for folder in data_folders)
        )
        return df.select(*schema.names)

    def _base_for(self, df: DataFrame) -> Version:
        """Return the base version for a write, validating ``df`` against any existing schema."""
        base = self.latest() or Version(0, df.schema.jsonValue(), [], {})
        table_schema = StructType.fromJson(base.schema).simpleString()
        if table_schema != df.schema.simpleString():
            raise ValueError(
                f"{self.root} holds {table_schema}, not {df.schema.simpleString()}"
            )
        return base

    def _commit(
        self,
        base: Version | None,
        schema: StructType,
        data_folders: list[str],
        notes: dict[str, Any],
    ) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer committed it first."""
        number = base.number + 1 if base else 1
        manifest = json.dumps(
            asdict(Version(number, schema.jsonValue(), data_folders, notes))
        )
        folders.create_text(self.spark, self._manifest(number), manifest)


class DayPartitionedTable(VersionedTable):
    """A table partitioned by date key, with partition-level reads and overwrites.

    Filters on the day column use partition pruning, as with any partitioned Parquet table.
    """

    def __init__(
        self, spark: SparkSession, root: str, day_column: str = "reporting_date"
    ) -> None:
        super().__init__(spark, root)
        self.day_column = day_column

    def days(self) -> list[int]:
        """List the non-empty day partitions from the manifest, without scanning any data."""
        return sorted(
            {_parse_partition_day(folder) for folder in self.current().folders}
        )

    def read_days(self, days: Container[int]) -> DataFrame:
        """Read the partitions for ``days`` without listing files in other partitions."""
        version = self.current()
        selected = [
            folder for folder in version.folders if _parse_partition_day(folder) in days
        ]
        return self.read(replace(version, folders=selected))

    def replace_days(self, days: Container[int], df: DataFrame, **notes: Any) -> None:
        """Overwrite the partitions for ``days`` with ``df``, dropping any that receive no rows."""
        base = self._base_for(df)
        new_folders = self._write(df)
        unexpected_days = [
            _parse_partition_day(folder)
            for folder in new_folders
            if _parse_partition_day(folder) not in days
        ]
        if unexpected_days:
            raise ValueError(
                f"rows dated {unexpected_days} lie outside the days being replaced"
            )
        retained_folders = [
            folder
            for folder in base.folders
            if _parse_partition_day(folder) not in days
        ]
        self._commit(
            base, df.schema, retained_folders + new_folders, base.notes | notes
        )

    def compact(
        self,
        most_pieces: int,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact day partitions that appends have split over more than ``most_pieces`` folders."""
        folder_counts = Counter(
            _parse_partition_day(folder) for folder in self.current().folders
        )
        days = {day for day, count in folder_counts.items() if count > most_pieces}
        if days:
            fragmented_df = self.read_days(days)
            self.replace_days(
                days, transform(fragmented_df).select(fragmented_df.columns)
            )

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"write={folders.unique_name()}"
        path = folders.join(self._data, folder)
        # Rebalance so small partitions are written as one file while large ones are still split.
        df.hint("rebalance", self.day_column).write.partitionBy(
            self.day_column
        ).parquet(path)
        partitions = [
            name for name in folders.list_names(self.spark, path) if "=" in name
        ]
        if not all(re.fullmatch(r"\w+=-?\d+", name) for name in partitions):
            raise ValueError(f"every row needs an integer {self.day_column}")
        return [folders.join(folder, name) for name in partitions]


def _parse_partition_day(folder: str) -> int:
    return int(folder.rpartition("=")[2])
