"""Keyed, append-only change log tables whose write cost depends only on the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import deduplicate_by_key
from skyledger.operators.versions import diff_snapshots
from skyledger.schemas import BOOLEAN, LONG, schema
from skyledger.sources.tables import Table

CHANGE_METADATA_SCHEMA = schema(batch_id=LONG, is_deleted=BOOLEAN)
# Table metadata: the last committed batch, and the key and precedence columns readers use to select current rows.
LAST_BATCH_KEY = "last_batch"
CURRENT_BY_KEY = "current_by"
# Table metadata: each partition's initial directory. A partition with no other directory holds a single batch.
FIRST_FOLDERS_KEY = "first_folders"
MAX_FOLDERS = 64

RowSelector = Callable[[DataFrame], DataFrame]


def all_rows(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged (the identity selector)."""
    return rows


@dataclass(frozen=True)
class ChangeLog:
    """A table with `CHANGE_METADATA_SCHEMA` columns, where each key's current row is the highest by `precedence`.

    Writes are idempotent per batch ID. `pick_grouped` is an optional alternative for deduplicating a batch
    that leaves its rows grouped by partition, which avoids a shuffle.
    """

    table: Table
    keys: Sequence[str]
    precedence: Sequence[str] = ("batch_id",)
    pick_grouped: RowSelector | None = None

    @property
    def columns(self) -> list[str]:
        """The data columns, excluding change metadata."""
        return [
            name
            for name in self.table.schema.names
            if name not in CHANGE_METADATA_SCHEMA.names
        ]

    def read(
        self,
        partitions: Collection[str] | None = None,
        only: RowSelector = all_rows,
        before: int | None = None,
    ) -> DataFrame:
        """Return the current rows, or the state `before` the latest batch. `only` filters keys ahead of the shuffle."""
        rows = only(self.table.read(partitions))
        if before is not None:
            rows = rows.filter(F.col("batch_id") < before)
        return self._current(rows).filter("NOT is_deleted").select(*self.columns)

    def read_columns(
        self,
        names: Sequence[str],
        partitions: Collection[str],
        only: RowSelector = all_rows,
    ) -> DataFrame:
        """Return the key columns and the requested columns of the current rows.

        Keys are unique within a batch, so precedence columns are read only from partitions with multiple batches.
        """
        version = self.table.version()
        columns = [*self.keys, *names]
        changed_partitions = version.changed_since(
            version.notes.get(FIRST_FOLDERS_KEY, {})
        ) & set(partitions)
        rows = self.table.read(set(partitions) - changed_partitions, version).select(
            *columns, "is_deleted"
        )
        if changed_partitions:
            rows = self._current(
                only(
                    self.table.read(changed_partitions, version).unionByName(
                        rows, allowMissingColumns=True
                    )
                )
            )
        else:
            rows = only(rows)
        return rows.filter("NOT is_deleted").select(*columns)

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch without looking up existing rows. A row with `is_deleted` set to true is a tombstone."""
        metadata_columns = {"batch_id": F.lit(batch_id).cast("long")}
        if "is_deleted" not in rows.columns:
            metadata_columns["is_deleted"] = F.lit(False)
        metadata = {CURRENT_BY_KEY: [list(self.keys), list(self.precedence)]}
        deduplicated_df = (self.pick_grouped or self._current)(
            rows.withColumns(metadata_columns)
        )
        append_idempotent(
            self.table,
            deduplicated_df,
            batch_id,
            self._current,
            self.pick_grouped is not None,
            **metadata,
        )

    def changes(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Return the upserts and deletes to `put` to turn `old` into `new`. `is_new` flags keys absent from `old`."""
        return (
            diff_snapshots(
                old,
                new,
                self.keys,
                [name for name in self.columns if name not in self.keys],
            )
            .withColumns(
                {
                    "is_new": F.isnull("old"),
                    "is_deleted": F.isnull("new"),
                    "new": F.coalesce("new", "old"),
                }
            )
            .select(*self.keys, "new.*", "is_new", "is_deleted")
        )

    def _current(self, rows: DataFrame) -> DataFrame:
        return deduplicate_by_key(rows, self.keys, self.precedence)


def append_idempotent(
    table: Table,
    rows: DataFrame,
    batch_id: int,
    compact_fn: RowSelector = all_rows,
    grouped: bool = False,
    **metadata: object,
) -> None:
    """Append a batch unless a previous attempt has already committed it.

    Each batch adds a directory, so partitions that have reached `MAX_FOLDERS` are compacted in the same commit.
    """
    version = table.version()
    if version.notes.get(LAST_BATCH_KEY) != batch_id:
        partitions_to_compact = [
            partition
            for partition, folders in version.folders.items()
            if len(folders) >= MAX_FOLDERS
        ]
        rows = rows.select(*table.schema.names)
        if partitions_to_compact:
            rows = rows.unionByName(compact_fn(table.read(partitions_to_compact)))
        draft = table.draft(rows, partitions_to_compact, grouped)
        new_partitions = {
            partition: folders
            for partition, folders in draft.folders.items()
            if partition not in version.folders
        }
        first_folders = version.notes.get(FIRST_FOLDERS_KEY, {}) | new_partitions
        table.commit(
            draft,
            **metadata,
            **{LAST_BATCH_KEY: batch_id, FIRST_FOLDERS_KEY: first_folders},
        )
