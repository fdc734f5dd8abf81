"""Helpers for order-independent result comparison and for running reference SQL in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortkit.statements import get_sql_statements

TABLES = (
    "student_records",
    "graduates",
    "upload_lines",
    "student_roster",
    "form_requests",
    "outcome_reports",
    "model_scores",
    "salary_estimates",
    "colleges",
)


def run_reference_sql(job_name: str, data_dir: str) -> pa.Table:
    """Run the job's reference SQL against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE TABLE {table} AS FROM read_parquet('{files}')")
        return pa.table(conn.sql(get_sql_statements()[job_name]))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal columns, types and rows (in any row order), with floats within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.type.id == right.type.id, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(left, right, tolerance, tolerance, err_msg=name)
        else:
            assert left.to_pylist() == right.to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys, rounded_keys = {}, {}
    for name, column in zip(table.column_names, table.columns, strict=True):
        if pa.types.is_floating(column.type):
            rounded_keys[name] = pa.array(np.round(column.to_numpy(), 7))
        elif not pa.types.is_nested(column.type):
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | rounded_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
