import math
from fractions import Fraction

import numpy as np
import pytest

from cohortkit.functions.expressions import balanced_sum, literal, quoted, rounded_ratio
from cohortkit.functions.hashing import random_words


def test_literals_round_trip_through_sql_parser(spark):
    strings = ["", "it's", "a\\nb", "${env:HOME}", "é\n\U0001f393"]
    values = [*strings, -(2**63), 0.1, 1e-320, True, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quotes_column_names_with_special_characters(spark):
    name = "Salary `Package`.2026"
    assert (
        spark.range(3, 4).toDF(name).selectExpr(f"{quoted(name)} + 1").first()[0] == 4
    )


def test_ratios_round_exact_halves_to_even(table):
    pairs = [
        (num, denom)
        for denom in (1, 7, 16, 80, 2000)
        for num in range(min(denom, 60) + 1)
    ]
    df = table("part bigint, whole bigint", [*pairs, (0, 0)])
    rounded = [
        row[0] for row in df.selectExpr(rounded_ratio("part", "whole", 3)).collect()
    ]
    assert rounded == [*(float(round(Fraction(*pair), 3)) for pair in pairs), None]


def test_balanced_sum_of_many_terms_passes_query_analysis(spark):
    terms = [f"id * {index}D" for index in range(500)]
    assert spark.range(1, 2).selectExpr(balanced_sum(terms)).first()[0] == sum(
        range(500)
    )


def test_random_words_match_splitmix64():
    assert random_words(np.array([0]), 2).tolist() == [
        [0xE220A8397B1DCDAF, 0x6E789E6AA1B965F4]
    ]
