"""The output directory for a job's tables, models and reports.

A table or model named ``scores`` is versioned as ``scores/v00001``, ``scores/v00002`` and so on. A
version is committed once its ``_COMPLETE`` marker exists, and readers use the latest committed
version. Reruns therefore publish atomically, interrupted runs are safe, and no file is ever deleted.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.runtime import LOCAL_ROWS, collect_bounded, settled, get_shared_dir
from cohortkit.sources import files

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class OutputFolder:
    spark: SparkSession
    path: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, out_dir: str | None, job_name: str
    ) -> "OutputFolder":
        """Use ``out_dir`` if given, otherwise a unique path under the shared directory."""
        return cls(
            spark,
            out_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}",
        )

    def child(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write a new version of ``name`` with ``write_fn``, commit it and return its path."""
        path = self._version_path(name, max(self._versions(name), default=0) + 1)
        write_fn(path)
        files.write_text(self.spark, f"{path}/{_COMPLETION_MARKER}", "")
        return path

    def publish_once(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Publish ``name`` unless a committed version exists, so a rerun can resume."""
        return self.current(name) or self.publish(name, write_fn)

    def current(self, name: str) -> str | None:
        """Return the path of the latest committed version of ``name``, or None."""
        paths = (
            self._version_path(name, version)
            for version in reversed(self._versions(name))
        )
        return next(
            (
                path
                for path in paths
                if files.exists(self.spark, f"{path}/{_COMPLETION_MARKER}")
            ),
            None,
        )

    def all_current(self) -> dict[str, str]:
        """Map each published name to the path of its latest committed version."""
        marker_parts = (
            path.split("/")
            for path in files.glob_paths(
                self.spark, f"{self.path}/*/v*/{_COMPLETION_MARKER}"
            )
        )
        return {
            name: f"{self.path}/{name}/{version}"
            for *_, name, version, _ in marker_parts
        }

    def table(
        self, name: str, df: DataFrame, file_format: str = "parquet", **options: Any
    ) -> DataFrame:
        """Publish a table and read it back to avoid recomputation."""
        path = self.publish(
            name,
            lambda version_path: files.write_table(
                df, version_path, file_format, **options
            ),
        )
        return files.read_table(self.spark, path, file_format, df.schema)

    def read(
        self,
        name: str,
        file_format: str = "parquet",
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the latest committed version of a table."""
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"No complete version of {name!r} in {self.path}")
        return files.read_table(self.spark, path, file_format, schema)

    def report(
        self, name: str, summary_df: DataFrame, file_format: str = "json"
    ) -> DataFrame:
        """Write a small summary as one JSON or CSV file and return the materialized DataFrame."""
        summary_df = settled(summary_df)
        records = collect_bounded(summary_df, f"rows for the report {name}", LOCAL_ROWS)
        {"json": self.json, "csv": self.csv}[file_format](name, records)
        return summary_df

    def json(self, name: str, content: Any) -> None:
        files.write_json(self.spark, f"{self.path}/{name}.json", content)

    def csv(self, name: str, records: Sequence[Mapping[str, Any]]) -> None:
        files.write_records(self.spark, f"{self.path}/{name}.csv", records)

    def _versions(self, name: str) -> list[int]:
        entries = files.list_directory(self.spark, f"{self.path}/{name}")
        return sorted(
            int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, entries) if match
        )

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.path}/{name}/v{version:05d}"
