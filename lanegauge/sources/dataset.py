"""The reporting dataset: the latest published metrics plus any uploads appended since."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lanegauge.columns import METRIC_COLUMNS
from lanegauge.functions.dates import key_date
from lanegauge.functions.text import strip_space
from lanegauge.operators.compare import snapshot_changed
from lanegauge.sources import folders
from lanegauge.sources.csv_files import read_metrics_csv, write_metrics_csv
from lanegauge.sources.literals import literal_frame
from lanegauge.sources.scratch import materialize
from lanegauge.sources.tables import CATALOG_PREFIX, get_schema_ddl, scan_table
from lanegauge.sources.versioned import DayPartitionedTable, Version, VersionedTable

# Metric rows are partitioned by day. User-supplied dates can be arbitrary, so any value that is
# not a valid date in this century goes to a single fallback partition.
STORED_DAY = "stored_day"
FALLBACK_DAY_PARTITION = 0
_VALID_DATE_KEY_RANGE = (20000101, 20991231)


@dataclass(frozen=True)
class DatasetSnapshot:
    """A dataset's rows, including ``STORED_DAY``, at a given version and append count."""

    version: int
    appends: int
    published: DataFrame
    appended: DataFrame | None


class MetricsDataset:
    """Daily metrics stored under one root folder.

    Appended records are scoped to the version they were added to, so replacing the dataset also
    supersedes them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._base = DayPartitionedTable(spark, root, STORED_DAY)

    def exists(self) -> bool:
        return self._base.exists()

    def contents(self, known: tuple[int, int] = (0, 0)) -> DatasetSnapshot:
        """Return a snapshot of the published rows (original types) and appended rows (strings).

        ``known`` is the ``(version, appends)`` the caller has already read. If that version is
        still current, only later appends are included.
        """
        version = self._base.current()
        append_table = self._appended_to(version)
        append_version = append_table.latest()
        append_folders = append_version.folders if append_version else []
        new_folders = (
            append_folders[known[1] :] if known[0] == version.number else append_folders
        )
        appended = (
            append_table.read(replace(append_version, folders=new_folders))
            if new_folders
            else None
        )
        return DatasetSnapshot(
            version.number, len(append_folders), self._base.read(version), appended
        )

    def read(self) -> DataFrame:
        """Read all rows in their published types, or as strings if any records were appended.

        Reports should use ``load_metrics``, which preserves the types of the published counts.
        """
        snapshot = self.contents()
        if snapshot.appended is None:
            return snapshot.published.drop(STORED_DAY)
        return _cast_to_strings(snapshot.published).unionByName(
            _cast_to_strings(snapshot.appended)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the dataset with ``df``, which may hold typed columns or raw strings."""
        self._base.replace(with_stored_day(df.select(*METRIC_COLUMNS)))

    def publish(self, metrics: DataFrame) -> bool:
        """Replace the dataset and write a CSV copy, unless both already hold exactly these rows.

        Both formats become visible in one atomic commit. Returns whether anything was written.
        """
        new_metrics = materialize(metrics.select(*METRIC_COLUMNS))
        if (
            self.exists()
            and self.csv_path()
            and not snapshot_changed(self.read(), new_metrics)
        ):
            return False
        self._base.replace(
            with_stored_day(new_metrics), csv=_write_csv_under(self.root, new_metrics)
        )
        return True

    def csv_path(self) -> str | None:
        """Return the CSV folder of the latest published metrics, or None if there is none."""
        csv_folder = self._base.current().notes.get("csv")
        return csv_folder and folders.join(self.root, csv_folder)

    def export(self, folder: str) -> str:
        """Export the published and appended rows as CSV under ``folder`` and return the CSV path.

        For readers using this library, the new export atomically replaces any previous one in
        ``folder``. The previous files are then listed by ``superseded_folders``.
        """
        df = self.read()
        export_table = VersionedTable(self.spark, folder)
        if export_table.exists() and not _is_export(export_table):
            raise ValueError(f"{folder} holds a table, not exports")
        empty_df = literal_frame(self.spark, get_schema_ddl("metric_rows"))
        export_table.replace(empty_df, csv=_write_csv_under(folder, df), export=True)
        return MetricsDataset(self.spark, folder).csv_path()

    def append(self, records: DataFrame, batch: tuple[str, int] | None = None) -> None:
        """Append records without deduplication, so records sent twice are counted twice.

        Streams pass ``batch`` as ``(stream name, batch ID)`` for idempotent writes. A previously
        appended batch is skipped, even if a refresh has since removed its rows.
        """
        notes = dict([batch] if batch else [])
        if not batch or self._last_batch(batch[0]) < batch[1]:
            df = with_stored_day(_cast_to_strings(records))
            self._appended_to(self._base.current()).append(df, **notes)

    def superseded_folders(self) -> list[str]:
        """List the data, CSV and append folders referenced only by older versions."""
        old_versions = list(self._base.history())[1:]
        csv_folders = {version.notes.get("csv") for version in old_versions} - {None}
        candidates = [
            *self._base.superseded_folders(),
            *(folders.join(self.root, folder) for folder in sorted(csv_folders)),
            *(self._appended_to(version).root for version in old_versions),
        ]
        return [path for path in candidates if folders.exists(self.spark, path)]

    def _appended_to(self, version: Version) -> DayPartitionedTable:
        root = folders.join(self.root, "appended", str(version.number))
        return DayPartitionedTable(self.spark, root, STORED_DAY)

    def _last_batch(self, stream: str) -> int:
        append_versions = (
            self._appended_to(version).latest() for version in self._base.history()
        )
        return next(
            (v.notes[stream] for v in append_versions if v and stream in v.notes), -1
        )


def with_stored_day(df: DataFrame) -> DataFrame:
    """Add the ``STORED_DAY`` partition column to typed or string metric rows."""
    date_key = strip_space(col("reporting_date").cast("string")).try_cast("int")
    is_valid = date_key.between(*_VALID_DATE_KEY_RANGE) & key_date(date_key).isNotNull()
    return df.withColumn(
        STORED_DAY, when(is_valid, date_key).otherwise(FALLBACK_DAY_PARTITION)
    )


def read_stored_metric_parts(spark: SparkSession, location: str) -> list[DataFrame]:
    """Read raw metric rows from a dataset, an export, Parquet, ``table:db.name`` or CSV.

    A dataset's appended records, if any, are returned as a second DataFrame.
    """
    if location.startswith(CATALOG_PREFIX) or location.rstrip("/").endswith(".parquet"):
        return [scan_table(spark, "metric_rows", location)]
    dataset = MetricsDataset(spark, location)
    if not dataset.exists():
        return [read_metrics_csv(spark, location)]
    if _is_export(VersionedTable(spark, location)):
        return [read_metrics_csv(spark, dataset.csv_path())]
    snapshot = dataset.contents()
    return [df for df in (snapshot.published, snapshot.appended) if df is not None]


def read_stored_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Union the results of ``read_stored_metric_parts``, casting to strings if there are two."""
    base_df, *appended = read_stored_metric_parts(spark, location)
    return (
        _cast_to_strings(base_df).unionByName(_cast_to_strings(*appended))
        if appended
        else base_df.drop(STORED_DAY)
    )


def _is_export(table: VersionedTable) -> bool:
    return table.current().notes.get("export", False)


def _write_csv_under(root: str, df: DataFrame) -> str:
    relative_path = folders.join("csv", folders.unique_name())
    write_metrics_csv(df, folders.join(root, relative_path))
    return relative_path


def _cast_to_strings(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({name} AS string) AS {name}" for name in METRIC_COLUMNS)
    )
