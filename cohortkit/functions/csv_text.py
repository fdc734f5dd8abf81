"""Expressions for strict CSV parsing.

``from_csv`` needs one schema for all rows and silently repairs bad quoting. Each upload has its own
header and malformed lines must be detected, so lines are validated and split with regexes instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.expressions import literal

# Strings that represent a missing value.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null", "NULL")

DECIMAL_NUMBER = r"-?[0-9]++(?:\.[0-9]++)?"

# Possessive quantifiers keep the regex engine from recursing on very long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(field: str) -> str:
    """Replace missing-value markers in ``field`` with null."""
    return f"if({field} IN ({', '.join(map(literal, MISSING_MARKERS))}), NULL, {field})"


def matches_patterns(text: str, *patterns: str) -> str:
    """Check that ``text`` matches ``patterns`` joined by semicolons, ignoring surrounding spaces."""
    return rf"({text} RLIKE r'\A *+{' *+; *+'.join(patterns)} *+\z')"
