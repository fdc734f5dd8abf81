"""Inject synthetic data quality issues into copies of the tables while preserving their constraints."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "student_records": {"student_id"},
    "graduates": {"record_id", "student_id", "placement_status", "salary_package"},
    "upload_lines": {"upload_id", "line_no", "uploaded_at"},
    "student_roster": {"student_id"},
    "form_requests": {"request_id", "submitted_at", "received_at"},
    "outcome_reports": {"report_id", "student_id", "reported_at", "received_at"},
    "model_scores": {"student_id", "model_name", "scored_at"},
    "salary_estimates": {"student_id", "model_name"},
    "colleges": {"college_id", "college_name"},
}
DEDUPLICATED_TABLES = {"graduates", "student_roster", "colleges"}
HOT_KEYS = {
    "student_records": "student_id",
    "graduates": "college_id",
    "student_roster": "college_id",
    "form_requests": "student_id",
    "outcome_reports": "student_id",
    "model_scores": "college_id",
}
EDGE_CASE_STRINGS = [
    "",
    " ",
    "it's \\ ${env:HOME}",
    'a,"b"\nc',
    "é",
    "\U0001f393",
    "Ａ",
    "null",
]


def write_messy_tables(source_dir: Path, target_dir: Path) -> None:
    rng = np.random.default_rng(7)
    hot_key_values = pq.read_table(source_dir / "outcome_reports.parquet").to_pylist()[
        -1
    ]
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        # Add duplicates only after corrupting values, because rows with the same key must stay identical.
        table = table.filter(~table.to_pandas().duplicated().to_numpy())
        columns = dict(zip(table.column_names, table.columns, strict=True))
        for column in sorted(columns.keys() - non_null_columns):
            columns[column] = _corrupt_column(columns[column], rng)
        if key := HOT_KEYS.get(name):
            columns[key] = _replace_random_values(
                columns[key], hot_key_values[key], 1 / 3, rng
            )
        indices = np.arange(table.num_rows)
        if name not in DEDUPLICATED_TABLES:
            sampled_indices = rng.choice(indices, len(indices) // 10)
            hot_row_indices = np.full(len(indices) // 2, rng.choice(indices))
            indices = np.concatenate([indices, sampled_indices, hot_row_indices])
        pq.write_table(
            pa.table(columns).take(rng.permutation(indices)),
            target_dir / f"{name}.parquet",
        )


def _corrupt_column(
    column: pa.ChunkedArray, rng: np.random.Generator
) -> pa.ChunkedArray:
    if pa.types.is_floating(column.type):
        column = _replace_random_values(
            _replace_random_values(column, np.nan, 0.01, rng), -0.0, 0.002, rng
        )
    if pa.types.is_string(column.type):
        for text in EDGE_CASE_STRINGS:
            column = _replace_random_values(column, text, 0.001, rng)
    return _replace_random_values(column, None, 0.02, rng)


def _replace_random_values(
    column: pa.ChunkedArray, value: object, fraction: float, rng: np.random.Generator
) -> pa.ChunkedArray:
    return pc.if_else(
        rng.random(len(column)) < fraction, pa.scalar(value, column.type), column
    )
