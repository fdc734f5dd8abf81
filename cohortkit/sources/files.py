"""I/O helpers for tables and small text files on any Hadoop-compatible file system."""

import csv
import io
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType, StructType

from cohortkit.functions.csv_text import null_if_missing
from cohortkit.functions.expressions import quoted

# Standard CSV: embedded quotes are doubled and whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null sentinel that never occurs, so only unquoted empty fields are null and "" stays a string.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": "\0null\0", "mode": "FAILFAST"}


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table. CSV files must have a header and round-trip exactly when given a schema.

    CSV without a schema is treated as external data: markers such as NA and N/A become null, and
    each column is cast to the first of bigint, double or string that fits all its values.
    """
    reader = spark.read.format(file_format)
    if file_format != "csv":
        return reader.load(path, schema=schema)
    df = reader.options(**_CSV_READ_OPTIONS).load(
        path, schema=schema, multiLine=_has_multiline_records(spark, path)
    )
    return _with_inferred_types(df) if schema is None else df


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Check for newlines inside quoted fields, which force each file to be read by a single task."""
    return (
        not spark.read.text(path)
        .filter("""regexp_count(value, '"') % 2 = 1""")
        .isEmpty()
    )


def _with_inferred_types(raw_df: DataFrame) -> DataFrame:
    value_exprs = [null_if_missing(quoted(name)) for name in raw_df.columns]
    type_exprs = (f"""CASE
            WHEN count({value}) > count(try_cast({value} AS double)) THEN 'string'
            WHEN nullif(count({value}), 0) = count(try_cast({value} AS bigint)) THEN 'bigint'
            ELSE 'double'
        END""" for value in value_exprs)
    inferred_types = raw_df.selectExpr(*type_exprs).first()
    cast_exprs = (
        f"CAST({value} AS {dtype})"
        for value, dtype in zip(value_exprs, inferred_types, strict=True)
    )
    return raw_df.selectExpr(*cast_exprs).toDF(*raw_df.columns)


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    decimals: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a table to a new directory, optionally with a fixed number of decimal places."""
    if decimals is not None:
        rows = _with_decimals(rows, decimals)
    writer = rows.write.format(file_format)
    if file_format == "csv":
        writer = writer.options(**_CSV_DIALECT)
    writer.save(path, partitionBy=list(partition_by) or None)


def _with_decimals(rows: DataFrame, decimals: int) -> DataFrame:
    return rows.selectExpr(
        *(
            (
                f"CAST({quoted(field.name)} AS decimal(38, {decimals})) AS {quoted(field.name)}"
                if isinstance(field.dataType, FractionalType)
                else quoted(field.name)
            )
            for field in rows.schema
        )
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI so it resolves identically in every process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent}/working-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size in bytes and modification time in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def list_input_paths(rows: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    return sorted(map(unquote, rows.inputFiles()))


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hadoop_path))


def count_parquet_row_groups(spark: SparkSession, path: str) -> int:
    _, hadoop_path = _get_filesystem_and_path(spark, path)
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader_class.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write one JSON document. NumPy arrays and scalars are serialized as lists and numbers."""
    text = json.dumps(
        content, indent=2, ensure_ascii=False, default=lambda value: value.tolist()
    )
    write_text(spark, path, text + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_records(
    spark: SparkSession, path: str, records: Sequence[Mapping[str, Any]]
) -> None:
    """Write a small report as a single CSV file, using the first record's keys as the header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(records[0]) if records else [], lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows(records)
    write_text(spark, path, buffer.getvalue())
