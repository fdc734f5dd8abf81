"""Validation and rule-based scoring of user-entered form fields."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortkit.functions.csv_text import matches_patterns
from cohortkit.functions.expressions import (
    quote_identifiers,
    array,
    clamp,
    literal,
    aliased_columns,
    quoted,
)
from cohortkit.operators.columns import replace_columns, require_columns

_WHOLE_NUMBER = "-?[0-9]{1,9}"
_DECIMAL_NUMBER = rf"{_WHOLE_NUMBER}(?:\.[0-9]++)?"


@dataclass(frozen=True)
class Field:
    """A text field that must contain a number between 0 and ``maximum``, inclusive."""

    name: str
    whole: bool = False
    maximum: float = float("inf")

    @property
    def pattern(self) -> str:
        return _WHOLE_NUMBER if self.whole else _DECIMAL_NUMBER

    def value(self) -> str:
        return f"try_cast({quoted(self.name)} AS double)"

    def in_range(self) -> str:
        return f"{self.value()} BETWEEN 0 AND {literal(float(self.maximum))}"

    def fault(self) -> str:
        """Build an expression for the field's first validation error, or null if it is valid."""
        return f"""CASE
            WHEN coalesce(trim({quoted(self.name)}), '') = '' THEN 'missing'
            WHEN NOT {matches_patterns(quoted(self.name), self.pattern)} THEN 'malformed'
            WHEN NOT {self.in_range()} THEN 'out_of_range'
        END"""


def find_field_errors(
    forms_df: DataFrame, fields: Sequence[Field], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per invalid field, with ``keep_columns``, ``field``, ``reason`` and ``raw_value``."""
    require_columns(forms_df, [field.name for field in fields])
    checks_expr = array(
        f"struct({literal(field.name)} AS field, {field.fault()} AS reason, "
        f"{quoted(field.name)} AS raw_value)"
        for field in fields
    )
    invalid_df = forms_df.filter(f"NOT {_is_valid(fields)}")
    return invalid_df.selectExpr(
        *quote_identifiers(keep_columns), f"inline({checks_expr})"
    ).filter("reason IS NOT NULL")


def filter_valid_forms(forms_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the forms that pass validation, leaving their fields as raw strings."""
    require_columns(forms_df, [field.name for field in fields])
    return forms_df.filter(_is_valid(fields))


def cast_fields(forms_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the fields to double; non-numeric strings become null."""
    return replace_columns(forms_df, {field.name: field.value() for field in fields})


def _is_valid(fields: Sequence[Field]) -> str:
    """Build a predicate that validates all fields. A combined regex is much faster than one per field."""
    concat_expr = " || ';' || ".join(quoted(field.name) for field in fields)
    well_formed = matches_patterns(
        f"({concat_expr})", *(field.pattern for field in fields)
    )
    return f"if({well_formed}, {' AND '.join(field.in_range() for field in fields)}, false)"


def _weighted_terms(
    weights: Mapping[str, float], baselines: Mapping[str, float]
) -> str:
    return " + ".join(
        f"{literal(float(weight))} * ({quoted(name)} - {literal(float(baselines.get(name, 0)))})"
        for name, weight in weights.items()
    )


@dataclass(frozen=True)
class Scorecard:
    """An integer percentage score: a weighted sum divided by ``divisor``, rounded and clamped."""

    weights: Mapping[str, float]
    divisor: float
    lowest: int
    highest: int
    cutoff: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``chance`` and ``verdict``, which is true when ``chance`` is at least the cutoff."""
        require_columns(df, self.weights)
        rounded_expr = f"rint(({_weighted_terms(self.weights, {})}) / {literal(float(self.divisor))})"
        chance_expr = clamp("_rounded", self.lowest, self.highest)
        return (
            df.select("*", *aliased_columns(_rounded=rounded_expr))
            .selectExpr(
                "* EXCEPT (_rounded)",
                f"nvl2(_rounded, int({chance_expr}), NULL) AS chance",
            )
            .select("*", *aliased_columns(verdict=f"chance >= {self.cutoff}"))
        )


@dataclass(frozen=True)
class AmountRule:
    """A linear amount with a floor. A false verdict applies a discount and a separate floor."""

    intercept: float
    weights: Mapping[str, float]
    baselines: Mapping[str, float]
    floor: float
    discount: float
    discounted_floor: float

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``amount``, rounded to 2 decimal places. It is null where ``verdict`` is null."""
        require_columns(df, [*self.weights, "verdict"])
        base_expr = f"{literal(float(self.intercept))} + {_weighted_terms(self.weights, self.baselines)}"
        amount_expr = f"""CASE
            WHEN verdict THEN greatest({literal(self.floor)}, {base_expr})
            WHEN NOT verdict
                THEN greatest({literal(self.discounted_floor)}, {literal(self.discount)} * ({base_expr}))
        END"""
        return df.select(
            "*", *aliased_columns(amount=f"rint({amount_expr} * 100) / 100")
        )


def scale_profile_axes(
    forms_df: DataFrame, factors: Mapping[str, int], max_value: int = 100
) -> DataFrame:
    """Put fields on a common scale by multiplying each by its factor and capping at ``max_value``.

    Unless the factor is 1, results are rounded half-even to 1 decimal place. Inputs are treated as
    exact decimals, so 7.125 times 10 is an exact tie and rounds to 71.2.
    """
    require_columns(forms_df, factors)
    scaled_exprs = {
        name: f"least({_multiply_expr(quoted(name), factor)} + 0D, {max_value})"
        for name, factor in factors.items()
    }
    return replace_columns(forms_df, scaled_exprs)


def _multiply_expr(text_expr: str, factor: int) -> str:
    """Build an expression that multiplies a numeric string by ``factor``.

    Short strings are exact multiples of 1e-9, so only long ones need slow decimal arithmetic.
    """
    value_expr = f"try_cast({text_expr} AS double)"
    if factor == 1:
        return value_expr
    fixed_point_expr = f"rint(rint({value_expr} * 1e9) * {factor} / 1e8) / 10"
    decimal_expr = (
        f"double(bround(try_cast({text_expr} AS decimal(34, 25)) * {factor}, 1))"
    )
    return f"if(octet_length({text_expr}) <= 11, {fixed_point_expr}, {decimal_expr})"
