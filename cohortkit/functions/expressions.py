"""Builders for Spark SQL expression strings.

Wide tables apply the same expression to dozens of columns. A SQL string costs one JVM call per
expression, whereas the ``Column`` API costs several per operator.
"""

import numbers
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.,:/+-]*")


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quoted(name) for name in names]


def literal(value: str | float | bool | None) -> str:
    """Format a SQL literal, using UTF-8 hex for strings the parser could unescape or substitute."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, numbers.Integral):
        return f"{value}L"
    if isinstance(value, numbers.Real):
        return f"double('{float(value)!r}')"
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def string_array(values: Iterable[str | None]) -> str:
    return f"CAST({array(map(literal, values))} AS array<string>)"


def double_array(values: Iterable[float | None]) -> str:
    """Build an array of doubles from one delimited string so that long arrays parse quickly."""
    text = ",".join("" if value is None else repr(float(value)) for value in values)
    return f"try_cast(split('{text}', ',') AS array<double>)"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [F.expr(f"{expr} AS {quoted(name)}") for name, expr in expressions.items()]


def number(name: str) -> str:
    """Cast a numeric column to double, replacing NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def fill_missing_numeric(name: str, fill_value: float | None) -> str:
    """Cast a numeric column to double, replacing null and NaN with ``fill_value``."""
    return f"nanvl(coalesce(double({quoted(name)}), {literal(fill_value)}), {literal(fill_value)})"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum ``terms`` as a balanced tree, since Spark's analyzer fails on deeply nested expressions."""
    if len(terms) == 1:
        return f"({terms[0]})"
    middle = len(terms) // 2
    return f"({balanced_sum(terms[:middle])} + {balanced_sum(terms[middle:])})"


def codegen_split_constant(constant: float, any_column: str) -> str:
    """Build a constant expression that makes Spark split its projection into small Java methods.

    Whole-stage codegen puts a projection into one method. With dozens of columns, that method
    exceeds the JVM's 8,000-byte JIT limit and runs interpreted, many times slower. A projection
    containing a higher-order function falls back to the code generator that splits methods.
    """
    return f"aggregate(array({any_column}), {literal(constant)}, (kept, _) -> kept)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a non-null value to ``[low, high]``."""
    return f"least(greatest({value}, {literal(low)}), {literal(high)})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Divide two counts with half-even rounding, returning null if the denominator is 0.

    Integer arithmetic detects exact ties that floating-point division could miss.
    """
    scaled = f"(({numerator}) * {10**decimals}L)"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} div {divisor})"
    rounds_up = f"2 * ({scaled} % {divisor}) + {quotient} % 2 > {divisor}"
    return f"(({quotient} + int({rounds_up})) / {10**decimals}D)"
