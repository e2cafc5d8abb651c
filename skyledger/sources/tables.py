"""Versioned Parquet tables with atomic commits.

Spark cannot update Parquet in place, and overwriting partitions exposes partial writes to readers.
Each change is therefore written to a new folder and committed by creating a numbered manifest that
lists the table's folders. Unaffected partitions keep their folders. A table supports one writer at
a time, and this module never deletes data: see `Table.unused_folders`.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.operators.blocks import rebalance
from skyledger.session import COMPACT_CODEC, SHORT_ROW_SETTINGS, using_settings
from skyledger.sources.files import Files

UNPARTITIONED = "all"
# Up to this many partitions, the file count stays low even if every task writes to all of them.
FEW_PARTITIONS = 6
# Each write task sorts its rows, which take about 30 times their compressed size in memory.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    **SHORT_ROW_SETTINGS,
}
# Without a shuffle, that sort runs in the scan tasks, and joins must preserve the caller's partitioning.
IN_PLACE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "12m",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


@dataclass(frozen=True)
class Partitioning:
    """Partition spec for folders named `<name>=<label>`. Labels must be low-cardinality, path-safe and non-null.

    Each file is sorted by `order`, which lets filters on those columns skip Parquet pages.
    """

    name: str
    label: Callable[[], Column]
    order: tuple[str, ...] = ()


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its folders by partition label, and metadata (`notes`) in which jobs record their progress."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def changed_since(self, previous_folders: dict[str, list[str]]) -> set[str]:
        """Return the labels of the partitions whose folders differ from `previous_folders`."""
        labels = self.folders.keys() | previous_folders.keys()
        return {
            label
            for label in labels
            if self.folders.get(label) != previous_folders.get(label)
        }


class Table:
    """A versioned table under `path`. It reads as empty until its first commit creates it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        after_commit: Callable[[Table], None] = lambda table: None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partitioning = partitioning
        self._after_commit = after_commit
        self._files = Files(spark, path)
        self._last_seen = TableVersion()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table for reading, using the schema of its latest commit."""
        table = cls(spark, path, StructType())
        version = table.version()
        if not version.number:
            raise FileNotFoundError(f"No table at {path}.")
        return cls(spark, path, StructType.fromJson(version.notes["schema"]))

    def version(self) -> TableVersion:
        """Return the current version. Version 0 is the empty table."""
        if self._files.exists(self._version_file(self._last_seen.number + 1)):
            self._last_seen = self._stored(self._latest_number())
        return self._last_seen

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._files.exists(self._version_file(1))

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all). Later commits do not affect the returned DataFrame."""
        folders = (version or self.version()).folders
        labels = (
            folders if partitions is None else sorted(folders.keys() & set(partitions))
        )
        paths = [
            f"{self.path}/{folder}" for label in labels for folder in folders[label]
        ]
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition labels of `rows`."""
        return {
            row[0]
            for row in rows.select(self.partitioning.label()).distinct().collect()
        }

    def draft(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        prepartitioned: bool = False,
    ) -> TableVersion:
        """Write `rows` and return an uncommitted version in which they replace `partitions` (default: all).

        A draft is invisible to readers until `commit`, but can be read explicitly for validation. The write
        skips the shuffle if the rows are `prepartitioned` by table partition or replace only a few partitions.
        """
        base = self.version()
        folders = (
            {}
            if partitions is None
            else {k: v for k, v in base.folders.items() if k not in partitions}
        )
        skip_shuffle = prepartitioned or 0 < len(partitions or ()) <= FEW_PARTITIONS
        for label, folder in self._write(rows, skip_shuffle).items():
            folders[label] = [*folders.get(label, []), folder]
        return TableVersion(base.number + 1, folders, base.notes)

    def commit(self, draft: TableVersion, **metadata: Any) -> None:
        """Commit a draft with updated metadata. Raises `FileExistsError` if its version number is already committed."""
        version = TableVersion(
            draft.number,
            draft.folders,
            draft.notes | metadata | {"schema": self.schema.jsonValue()},
        )
        self._files.create_text(
            self._version_file(draft.number), json.dumps(asdict(version))
        )
        self._last_seen = version
        self._after_commit(self)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        **metadata: Any,
    ) -> None:
        """Overwrite the given partitions (default: the whole table) in one commit."""
        self.commit(self.draft(rows, partitions), **metadata)

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        """Append rows in one commit."""
        self.replace(rows, (), **metadata)

    def create_if_absent(self, rows: DataFrame, **metadata: Any) -> None:
        """Create the table from `rows` if it does not exist."""
        if not self.exists():
            self.replace(rows, **metadata)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data folders not referenced by the latest `keep_versions` versions, for a retention job to delete.

        Call this only while no job is writing, as an uncommitted draft's folder counts as unused.
        """
        latest = self._latest_number()
        retained_versions = [
            self._stored(number)
            for number in range(latest, max(latest - keep_versions, 0), -1)
        ]
        used = {
            folder
            for version in retained_versions
            for folders in version.folders.values()
            for folder in folders
        }
        unused = []
        for name in self._files.names(f"{self.path}/data"):
            data_folder = f"data/{name}"
            partitions = [
                f"{data_folder}/{part}"
                for part in self._files.names(f"{self.path}/{data_folder}")
                if "=" in part
            ]
            unused += [
                folder
                for folder in (partitions if used & set(partitions) else [data_folder])
                if folder not in used
            ]
        return [f"{self.path}/{folder}" for folder in unused]

    def _write(self, rows: DataFrame, skip_shuffle: bool) -> dict[str, str]:
        rows = rows.select(*self.schema.names)
        mismatched_columns = [
            name
            for name, dtype in rows.dtypes
            if dtype != self.schema[name].dataType.simpleString()
        ]
        if mismatched_columns:
            raise TypeError(
                f"Columns {mismatched_columns} do not have the types that {self.path} declares."
            )
        folder = f"data/{uuid.uuid4().hex}"
        if self.partitioning:
            partition_column = self.partitioning.name
            rows = rows.withColumn(partition_column, self.partitioning.label())
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            rows = rows if skip_shuffle else rebalance(rows, partition_column)
            writer = rows.sortWithinPartitions(
                partition_column, *self.partitioning.order
            ).write.partitionBy(partition_column)
            settings = PARTITIONED_WRITE_SETTINGS | (
                IN_PLACE_SETTINGS if skip_shuffle else {}
            )
        else:
            writer, settings = rows.write, {}
        with using_settings(rows.sparkSession, settings):
            writer.option("compression", COMPACT_CODEC).parquet(f"{self.path}/{folder}")
        return self._partition_folders(folder)

    def _partition_folders(self, folder: str) -> dict[str, str]:
        if not self.partitioning:
            return {UNPARTITIONED: folder}
        prefix = f"{self.partitioning.name}="
        names = self._files.names(f"{self.path}/{folder}")
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _stored(self, number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._files.read_text(self._version_file(number)))
        )

    def _latest_number(self) -> int:
        """Find the latest version number by binary search. Numbers are contiguous, so no file listing is needed."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"
