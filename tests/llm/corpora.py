"""Test helpers for generating synthetic text and inspecting results."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortkit.llm.queries import reference_sql

TEXT_SCHEMA = "doc_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"


def words(seed: object, n_words: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(n_words)]


def make_text(seed: object, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns that collide with an operator's own names, plus one that needs quoting."""
    dummy_columns = (
        F.lit("junk").alias(name)
        for name in [*column_names.split(), "row", "salt", "a.b `c`"]
    )
    return df.select("*", *dummy_columns)


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row[0]: row for row in df.collect()}


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the query's reference SQL against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(conn.sql(reference_sql(query_name)))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
