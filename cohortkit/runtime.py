"""Helpers for caching, checkpointing, collecting results and running concurrent Spark jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from cohortkit.functions.expressions import array, quoted

LOCAL_ROWS = 100_000
LOCAL_BYTES = 32 << 20
PARALLEL_JOBS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and default outputs.

    Uses ``spark.checkpoint.dir``. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="cohortkit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` and unpersist on exit. An existing cache is left untouched."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``persisted``, but materialize eagerly so concurrent jobs do not recompute ``rows``."""
    with persisted(rows):
        rows.count()
        yield rows


def settled(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary as a local relation if it is small, otherwise as a checkpoint.

    Small means at most ``LOCAL_ROWS`` rows and ``LOCAL_BYTES`` of variable-length data.
    """
    if summary_df.isLocal():
        return summary_df
    variable_length_types = StringType | BinaryType | ArrayType | MapType | StructType
    string_exprs = (
        f"string({quoted(f.name)})"
        for f in summary_df.schema
        if isinstance(f.dataType, variable_length_types)
    )
    row_size_expr = (
        f"octet_length(concat_ws('', CAST({array(string_exprs)} AS array<string>)))"
    )
    with persisted(summary_df):
        row_sizes = (
            summary_df.selectExpr(row_size_expr)
            .limit(LOCAL_ROWS + 1)
            .toArrow()[0]
            .to_numpy()
        )
        if len(row_sizes) > LOCAL_ROWS or row_sizes.sum() > LOCAL_BYTES:
            return checkpoint_to_shared_dir(summary_df.select("*"))
        return summary_df.sparkSession.createDataFrame(
            summary_df.select("*").toArrow(), summary_df.schema
        )


def collect_bounded(
    summary_df: DataFrame, description: str, limit: int = 1_000_000
) -> list[dict[str, Any]]:
    """Collect a summary to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    arrow_table = summary_df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(f"Too many {description}: more than {limit:,}")
    return arrow_table.to_pylist()


def collect_single_row(summary_df: DataFrame) -> dict[str, Any]:
    """Return the single row of a global aggregation as a dict."""
    (row,) = summary_df.take(2)
    return row.asDict(recursive=True)


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side records, ignoring keys not in ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to scale bucket counts with the cluster."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
