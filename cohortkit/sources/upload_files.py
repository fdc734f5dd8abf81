"""Read a directory of uploaded CSV files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.groups import running_totals


def read_upload_folder(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Return ``upload_id``, ``line_no`` and ``line_text`` for each line of every ``*.csv`` file.

    A numeric file name, such as ``70000021.csv``, supplies the upload ID; any other name is hashed.
    The original name is kept in ``file_name``. Large files are read in multiple splits, so line
    numbers are offset by the line counts of the preceding splits.
    """
    file_number_expr = r"regexp_extract(_metadata.file_name, r'^(0|[1-9][0-9]*)\.csv$')"
    upload_id_expr = f"coalesce(try_cast({file_number_expr} AS bigint), xxhash64(_metadata.file_name))"
    lines_df = spark.read.text(upload_dir, pathGlobFilter="*.csv").selectExpr(
        f"{upload_id_expr} AS upload_id",
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS piece",
        "monotonically_increasing_id() AS read_order",
        "1L AS lines",
        "value AS line_text",
    )
    numbered_df = running_totals(
        lines_df, ["upload_id"], "piece", "read_order", ["lines"]
    )
    return numbered_df.selectExpr(
        "upload_id", "lines_before + 1 AS line_no", "line_text", "file_name"
    )
