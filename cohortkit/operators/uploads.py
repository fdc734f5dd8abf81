"""Parse many CSV files at once into typed columns, using each file's own header.

The input has one row per text line: ``upload_id``, ``line_no`` (1 is the header) and ``line_text``.
Rows with the same ``upload_id`` and ``line_no`` are duplicates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.csv_text import (
    DECIMAL_NUMBER,
    split_fields,
    matches_patterns,
    null_if_missing,
)
from cohortkit.functions.expressions import (
    array,
    literal,
    aliased_columns,
    quoted,
    string_array,
)

# Runs of LINES_PER_RUN consecutive lines go round-robin into at most MAX_CHUNKS chunks per file.
LINES_PER_RUN = 1_000
MAX_CHUNKS = 16_384

_NUMBER_PATTERNS = {"bigint": "[0-9]{1,18}", "double": DECIMAL_NUMBER}
_WHOLE_NUMBER = "-?[0-9]{1,18}"


@dataclass(frozen=True)
class UploadFormat:
    """Expected schema of the uploaded files.

    ``columns`` maps each name to 'string', 'double' or 'bigint' (an identifier of up to 18 digits).
    The header must contain every ``required`` column, and each line must have a value for ``key``.
    ``other_headings`` maps a column to an alias accepted in the header. ``carried`` lists input
    columns, such as the sender, that are passed through alongside the parsed columns.
    """

    columns: Mapping[str, str]
    required: Sequence[str]
    key: str
    other_headings: Mapping[str, str] = field(default_factory=dict)
    carried: Sequence[str] = ()


def validate_headers(lines: DataFrame, upload_format: UploadFormat) -> DataFrame:
    """Return each file's header ``width``, column ``positions`` and ``file_fault``, if any.

    Header matching ignores case, spaces and underscores, and uses the first match.
    """
    accepted_names = array(
        string_array([name, upload_format.other_headings.get(name, name)])
        for name in upload_format.columns
    )
    match_positions = f"transform(names, name -> nullif(array_position(headings, {_normalise_heading('name')}), 0))"
    column_indices = {name: index for index, name in enumerate(upload_format.columns)}
    missing_columns = (
        f"nvl2(positions[{column_indices[n]}], NULL, {literal(n)})"
        for n in upload_format.required
    )
    error_expr = f"""CASE
        WHEN header_text IS NULL THEN 'no header'
        WHEN header IS NULL THEN 'broken quoting in the header'
        ELSE 'header lacks ' || nullif(concat_ws(', ', {array(missing_columns)}), '')
    END"""
    return (
        _summarise_files(lines)
        .selectExpr(
            "*",
            f"transform(header, heading -> {_normalise_heading('heading')}) AS headings",
        )
        .selectExpr(
            "*",
            f"transform({accepted_names}, names -> int(array_min({match_positions})) - 1) AS positions",
        )
        .selectExpr(
            "upload_id", "chunks", "width", "positions", f"{error_expr} AS file_fault"
        )
    )


def parse_lines(
    lines: DataFrame, validated_files: DataFrame, upload_format: UploadFormat
) -> DataFrame:
    """Parse distinct data lines into typed columns; invalid ones get ``reason`` and ``line_text``."""
    value_exprs = {
        name: f"get(values, {index})"
        for index, name in enumerate(upload_format.columns)
    }
    patterns = {
        name: _NUMBER_PATTERNS[dtype]
        for name, dtype in upload_format.columns.items()
        if dtype != "string"
    }
    # One regex over all numeric fields of a line is several times faster than one per field.
    joined_numbers = (
        f"array_join({array(value_exprs[name] for name in patterns)}, ';', '0')"
    )
    reason_expr = f"""CASE
        WHEN file_fault IS NOT NULL THEN file_fault
        WHEN fields IS NULL THEN 'broken quoting'
        WHEN array_size(fields) != width THEN 'wrong number of fields'
        WHEN {value_exprs[upload_format.key]} IS NULL THEN {literal(f"no {upload_format.key}")}
        WHEN NOT {matches_patterns(joined_numbers, *patterns.values())} THEN 'bad number'
    END"""
    ordered_fields = "transform(positions, position -> get(fields, position))"
    return (
        _extract_data_lines(lines, validated_files, upload_format.carried)
        .select(
            "*",
            *aliased_columns(
                values=f"transform({ordered_fields}, field -> {null_if_missing('field')})"
            ),
        )
        .select(
            "upload_id",
            "line_no",
            "line_text",
            "values",
            *upload_format.carried,
            *aliased_columns(reason=reason_expr),
        )
        .selectExpr(
            "upload_id",
            "line_no",
            *upload_format.carried,
            *(
                f"try_cast({value_exprs[n]} AS {t}) AS {quoted(n)}"
                for n, t in upload_format.columns.items()
            ),
            "reason",
            "nvl2(reason, line_text, NULL) AS line_text",
        )
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop("reason", "line_text")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NOT NULL").select(
        "upload_id", "line_no", "reason", "line_text"
    )


def rejected_files(validated_files: DataFrame) -> DataFrame:
    invalid_files = validated_files.filter("file_fault IS NOT NULL")
    return invalid_files.selectExpr("upload_id", "file_fault AS reason")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each file and header ``position`` from well-formed lines.

    An integer column with missing values is inferred as 'double', as in DataFrame libraries.
    """
    files_with_header = _summarise_files(lines).filter("header IS NOT NULL")
    type_rank = f"""CASE
        WHEN {matches_patterns("value", _WHOLE_NUMBER)} THEN 0
        WHEN value IS NULL OR {matches_patterns("value", DECIMAL_NUMBER)} THEN 1
        ELSE 2
    END"""
    column_stats = (
        _extract_data_lines(
            lines, files_with_header.select("upload_id", "chunks", "width")
        )
        .selectExpr(
            "upload_id", "posexplode(if(array_size(fields) = width, fields, NULL))"
        )
        .selectExpr("upload_id", "pos", f"{null_if_missing('col')} AS value")
        .groupBy("upload_id", "pos")
        .agg(
            *aliased_columns(
                kind=f"max({type_rank})", n_values="count(value)", n_fields="count(*)"
            )
        )
    )
    return (
        files_with_header.selectExpr(
            "upload_id", "posexplode(header) AS (pos, heading)"
        )
        .join(column_stats, ["upload_id", "pos"], "left")
        .selectExpr(
            "upload_id",
            "pos + 1 AS position",
            "heading",
            "array('bigint', 'double', 'string')[coalesce(kind, 1)] AS inferred_type",
            "coalesce(n_values, 0) AS n_values",
            "coalesce(n_fields - n_values, 0) AS n_missing",
        )
    )


def _normalise_heading(heading: str) -> str:
    return f"translate(lower({heading}), ' _', '')"


def _chunk_id_expr() -> str:
    return f"line_no div {LINES_PER_RUN} % {MAX_CHUNKS}"


def _summarise_files(lines: DataFrame) -> DataFrame:
    """Return each file's raw and parsed header and its chunk IDs."""
    header_expr = "if(line_no = 1 AND line_text != '', line_text, NULL)"
    return (
        lines.select(
            "upload_id",
            *aliased_columns(chunk=_chunk_id_expr(), header_text=header_expr),
        )
        .distinct()
        .groupBy("upload_id")
        .agg(
            *aliased_columns(
                header_text="max(header_text)", chunks="collect_set(chunk)"
            )
        )
        .withColumn("header", split_fields(F.col("header_text")))
        .selectExpr("*", "array_size(header) AS width")
    )


def _extract_data_lines(
    lines: DataFrame, files: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return distinct data lines with their parsed ``fields`` and file metadata.

    Deduplication and the join share a single shuffle of the lines. Partitioning by chunk
    distributes a very large file across many tasks.
    """
    file_chunks = files.selectExpr("* EXCEPT (chunks)", "explode(chunks) AS chunk")
    return (
        lines.select(
            "upload_id",
            "line_no",
            "line_text",
            *carried,
            *aliased_columns(chunk=_chunk_id_expr()),
        )
        .filter("line_no != 1 AND line_text != ''")
        .repartition("upload_id", "chunk")
        .distinct()
        .join(file_chunks, ["upload_id", "chunk"])
        .withColumn("fields", split_fields(F.col("line_text")))
    )
