"""Modes and vocabularies for categorical columns of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortkit.functions.expressions import aliased_columns
from cohortkit.operators.columns import column_name, unpivot_text
from cohortkit.operators.groups import running_totals
from cohortkit.runtime import checkpoint_to_shared_dir


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's mode (the lowest value on ties), or None if it has no non-null values."""
    modes = (
        unpivot_text(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_index", "value")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("column_index")
        .agg(*aliased_columns(mode="min(struct(-n, value)).value"))
    )
    modes_by_index = dict(modes.take(len(columns)))
    return {name: modes_by_index.get(index) for index, name in enumerate(columns)}


def vocabulary_table(
    df: DataFrame, columns: Sequence[str], train_condition: str
) -> DataFrame:
    """Return the code, indicator name and row counts per ``feature`` and non-null ``category``.

    ``train_condition`` selects the training rows. Their categories are indexed from 0 in
    code-point order; a category unseen in training gets -1 and no indicator.
    """
    counts = (
        unpivot_text(
            df.select("*", *aliased_columns(_training=train_condition)),
            columns,
            ["_training"],
        )
        .filter("value IS NOT NULL")
        .groupBy("column_index", "value")
        .agg(
            *aliased_columns(
                n_train="count_if(_training)", n_test="count(*) - count_if(_training)"
            )
        )
    )
    # Range partition boundaries are resampled on every execution. Checkpoint to keep them stable.
    partitioned = checkpoint_to_shared_dir(
        counts.repartitionByRange("column_index", "value").select(
            "*",
            *aliased_columns(
                stretch="spark_partition_id()", known="bigint(n_train > 0)"
            ),
        )
    )
    feature_expr = column_name(columns)
    return running_totals(
        partitioned, ["column_index"], "stretch", "value", ["known"]
    ).selectExpr(
        f"{feature_expr} AS feature",
        "value AS category",
        "int(if(known = 1, known_before, -1)) AS code",
        f"if(known = 1, {feature_expr} || '_' || value, NULL) AS indicator_name",
        "n_train",
        "n_test",
    )
