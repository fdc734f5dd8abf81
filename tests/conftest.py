import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.runtime import records_to_dataframe
from cohortkit.session import build_session
from tests.messy_tables import write_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and tuples, keeping null and NaN distinct."""

    def create_df(schema: str, rows: list[tuple]) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        return records_to_dataframe(
            spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
        )

    return create_df


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a dataset large enough to evaluate model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the smallest dataset, injecting missing values, duplicates, edge cases and hot keys."""
    out_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(Path(os.environ["TEST_DATA_DIR"], "sf0.001"), out_dir)
    return str(out_dir)


@pytest.fixture(scope="session")
def graduates(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/graduates.parquet")


@pytest.fixture(scope="session")
def messy_graduates(messy_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{messy_dir}/graduates.parquet")
