"""Repartitioning for inputs that are too small to scan in parallel."""

from pyspark.sql import DataFrame

from cohortkit.sources.files import (
    list_input_paths,
    count_parquet_row_groups,
    get_size_and_mtime,
)

_SMALL_INPUT_BYTES_PER_CORE = 128 << 20
_BYTES_PER_SCAN_TASK = 4 << 20


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small Parquet input across all cores before expensive per-row work.

    Scan parallelism is limited by the number of row groups. An input that already uses more than
    half of the cores is returned unchanged, so large tables never incur this shuffle.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    paths = list_input_paths(rows)
    if 2 * len(paths) > num_cores:
        return rows
    total_bytes = sum(get_size_and_mtime(spark, path)[0] for path in paths)
    num_tasks = len(paths)
    if total_bytes >= num_cores * _SMALL_INPUT_BYTES_PER_CORE:
        return rows
    if num_cores < 2 * total_bytes / _BYTES_PER_SCAN_TASK:
        num_tasks = sum(count_parquet_row_groups(spark, path) for path in paths)
    return rows if 2 * num_tasks > num_cores else rows.repartition(num_cores)
