"""Incrementally updated tables with idempotent batch writes.

Each batch is published once to its own directory. Replaying a completed batch is a no-op, and
partially written batches are invisible to readers.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortkit.runtime import records_to_dataframe
from cohortkit.sources import files
from cohortkit.sources.outputs import OutputFolder

SNAPSHOT_INTERVAL = 32

_BATCH_PREFIX = "batch-"


def batch_name(batch_id: int) -> str:
    return f"{_BATCH_PREFIX}{batch_id:010d}"


def get_latest_batch_id(folder: OutputFolder) -> int:
    """Return the ID of the latest completed batch in ``folder``, or -1 if there is none."""
    names = files.list_directory(folder.spark, folder.path)
    batch_ids = (
        int(name.removeprefix(_BATCH_PREFIX))
        for name in names[::-1]
        if name.startswith(_BATCH_PREFIX)
    )
    return next(
        (batch_id for batch_id in batch_ids if folder.current(batch_name(batch_id))), -1
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of batches with consecutive IDs starting at 0."""

    folder: OutputFolder
    schema: str

    def add(self, batch_id: int, df: DataFrame) -> None:
        self.folder.publish_once(
            batch_name(batch_id), lambda path: files.write_table(df, path)
        )

    def read(self) -> DataFrame:
        """Read all batches, discovering them with a single file listing."""
        paths = self.folder.all_current()
        return self._rows_in(
            [paths.get(batch_name(batch_id)) for batch_id in range(len(paths))]
        )

    def read_last(self) -> DataFrame:
        latest_batch_id = get_latest_batch_id(self.folder)
        return self.read_batches([latest_batch_id] if latest_batch_id >= 0 else [])

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._rows_in(
            [self.folder.current(batch_name(batch_id)) for batch_id in batch_ids]
        )

    def _rows_in(self, paths: list[str | None]) -> DataFrame:
        if None in paths:
            raise FileNotFoundError(f"A batch is missing from {self.folder.path}")
        if not paths:
            return records_to_dataframe(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)


@dataclass(frozen=True)
class MergeTable:
    """A keyed merge-on-read table. ``combine`` merges batch deltas, e.g. by latest row or sum.

    Each batch writes only its delta, so write cost does not grow with the table. A full snapshot
    is written instead every ``snapshot_every`` batches to bound read amplification.
    """

    folder: OutputFolder
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    snapshot_every: int = SNAPSHOT_INTERVAL

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write a batch's changes. Missing columns become null and extra columns are dropped."""
        changes_df = changes_df.to(StructType.fromDDL(self.schema))
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            changes_df = self.stored_rows(batch_id - 1).unionByName(changes_df)
        AppendTable(self.folder, self.schema).add(batch_id, self.combine(changes_df))

    def read(self) -> DataFrame:
        return self.combine(self.stored_rows(get_latest_batch_id(self.folder)))

    def stored_rows(self, as_of_batch_id: int) -> DataFrame:
        """Return the latest snapshot and later deltas as of a batch, unmerged to allow filtering."""
        snapshot_batch_id = max(
            as_of_batch_id - as_of_batch_id % self.snapshot_every, 0
        )
        return AppendTable(self.folder, self.schema).read_batches(
            range(snapshot_batch_id, as_of_batch_id + 1)
        )
