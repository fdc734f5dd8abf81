"""Column selection, validation and unpivoting from wide to long format."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

from cohortkit.functions.expressions import (
    quote_identifiers,
    array,
    number,
    quoted,
    string_array,
)
from cohortkit.runtime import records_to_dataframe


class ColumnKinds(NamedTuple):
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]


def classify_columns(df: DataFrame, exclude: Iterable[str] = ()) -> ColumnKinds:
    """Return the numeric and categorical (string or boolean) column names, in schema order."""
    excluded = set(exclude)
    dtypes = {
        field.name: field.dataType for field in df.schema if field.name not in excluded
    }
    return ColumnKinds(
        tuple(name for name, dtype in dtypes.items() if isinstance(dtype, NumericType)),
        tuple(
            name
            for name, dtype in dtypes.items()
            if isinstance(dtype, StringType | BooleanType)
        ),
    )


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def present_columns(df: DataFrame, optional: Iterable[str]) -> tuple[str, ...]:
    """Return the optional columns that exist in the DataFrame."""
    present = set(df.columns)
    return tuple(name for name in optional if name in present)


def feature_columns(
    df: DataFrame, label: str, exclude: Sequence[str] = ()
) -> tuple[str, ...]:
    """Return all columns except the label and ``exclude`` (e.g. IDs or sources of target leakage)."""
    require_columns(df, [label, *exclude])
    features = tuple(
        name for name in df.columns if name != label and name not in exclude
    )
    if not features:
        raise ValueError("No feature columns are left")
    return features


def replace_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Normalise floating-point columns by converting NaN to null and -0.0 to 0."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, FloatType | DoubleType)
    ]
    return replace_columns(
        df, {name: f"nanvl({quoted(name)}, NULL) + 0F" for name in float_columns}
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    keep_columns: Sequence[str] = (),
    only: Sequence[int] | None = None,
) -> DataFrame:
    """Unpivot to rows of ``keep_columns``, ``column_index`` and ``value`` (a nullable double).

    Aggregating in long format generates far less code than one aggregate per column.
    If given, ``only`` restricts the result to those column indexes.
    """
    require_columns(df, columns)
    if only is not None:
        structs_expr = array(
            f"struct({i} AS column_index, {number(columns[i])} AS value)" for i in only
        )
        return df.selectExpr(
            *quote_identifiers(keep_columns), f"inline({structs_expr})"
        )
    values_expr = f"CAST({array(map(number, columns))} AS array<double>)"
    return df.selectExpr(
        *quote_identifiers(keep_columns),
        f"posexplode({values_expr}) AS (column_index, value)",
    )


def unpivot_text(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like ``unpivot_numeric``, but cast each ``value`` to string."""
    require_columns(df, columns)
    values_expr = (
        f"CAST({array(f'string({quoted(name)})' for name in columns)} AS array<string>)"
    )
    return df.selectExpr(
        *quote_identifiers(keep_columns),
        f"posexplode({values_expr}) AS (column_index, value)",
    )


def column_name(columns: Sequence[str], index_expr: str = "column_index") -> str:
    """Build an expression that maps a column index to its name."""
    return f"{string_array(columns)}[{index_expr}]"


def add_missing_summary_rows(
    summary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a summary row for each missing ``column_name``, with 0 for counts and null elsewhere."""
    names_df = records_to_dataframe(
        summary_df.sparkSession,
        ({"column_name": c} for c in columns),
        "column_name string",
    )
    count_columns = [name for name, dtype in summary_df.dtypes if dtype == "bigint"]
    return names_df.join(summary_df, "column_name", "left").fillna(0, count_columns)
