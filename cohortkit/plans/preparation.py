"""Feature preprocessing jobs. All transformations are fitted on training rows only."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.expressions import quote_identifiers, array, literal
from cohortkit.models.features import FeatureSpec
from cohortkit.models.store import save_model_version
from cohortkit.operators.cleaning import fill_gaps, fill_missing_text
from cohortkit.operators.columns import feature_columns, present_columns
from cohortkit.operators.profiling import class_distribution, pooled_moments
from cohortkit.operators.quantiles import column_medians
from cohortkit.operators.vocabulary import column_modes, vocabulary_table
from cohortkit.plans.students import (
    CATEGORIES,
    IDENTIFIERS,
    LABEL,
    NOMINAL,
    NUMERIC_FEATURES,
    ORDINAL,
    RECORD,
    SALARY,
    TRAIN,
    split_graduates,
)
from cohortkit.runtime import run_in_parallel
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.spreading import spread
from cohortkit.sources.tables import load


def separate_features_and_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Separate the features from the label, and return the class distribution.

    Excludes identifiers and salary, which leaks the label (it is 0 if and only if not placed).
    Writes ``features`` and ``labels``, both keyed by ``record_id``.
    """
    out = OutputFolder.for_job(spark, out_dir, "separate_features_and_target")
    graduates = load(spark, data_dir, "graduates")
    features = feature_columns(graduates, LABEL, exclude=[*IDENTIFIERS, SALARY])
    _, labels = run_in_parallel(
        spark,
        lambda: out.table(
            "features", graduates.selectExpr(RECORD, *quote_identifiers(features))
        ),
        lambda: out.table("labels", graduates.select(RECORD, LABEL)),
    )
    return class_distribution(labels, LABEL).selectExpr(
        "*",
        f"{len(features)} AS feature_count",
        f"{literal(','.join(features))} AS feature_names",
    )


def preprocess_train_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split ``graduates``, then impute, scale and encode both splits with the same encoder.

    Writes the tables ``train`` and ``test`` with one column per indicator, the fitted ``encoder``
    and ``features.json``. Categorical columns missing from the input are skipped.
    """
    out = OutputFolder.for_job(spark, out_dir, "preprocess_train_test")
    graduates = split_graduates(spark, data_dir, stratified=True)
    one_hot = present_columns(graduates, NOMINAL)
    ordinal = present_columns(graduates, ORDINAL)
    spec = FeatureSpec(NUMERIC_FEATURES, one_hot, ordinal, fill_text=False)
    encoder = spec.fit(graduates.filter(TRAIN))

    def encode_and_write(split: str) -> DataFrame:
        split_df = spread(graduates.filter(f"split = '{split}'"))
        encoded = out.table(
            split, encoder.feature_table(split_df, before=[RECORD], after=[LABEL])
        )
        # Indicator names contain raw data values, so they are kept out of SQL expressions.
        indicator_aliases = [
            f"flag_{index}" for index in range(len(encoder.indicator_names))
        ]
        return encoded.toDF(
            RECORD, *NUMERIC_FEATURES, *indicator_aliases, *ordinal, LABEL
        ).selectExpr(
            RECORD,
            f"'{split}' AS split",
            *NUMERIC_FEATURES,
            f"CAST({array(indicator_aliases)} AS array<int>) AS indicators",
            *ordinal,
            LABEL,
        )

    train_df, test_df = run_in_parallel(
        spark, lambda: encode_and_write("train"), lambda: encode_and_write("test")
    )
    save_model_version(out, "encoder", encoder)
    out.json(
        "features",
        {
            "feature_order": encoder.feature_names,
            "numeric": NUMERIC_FEATURES,
            "one_hot": one_hot,
            "indicators": encoder.indicator_names,
            "ordinal": ordinal,
        },
    )
    return train_df.unionByName(test_df)


def impute_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in all rows with the training median (numeric) or mode (categorical)."""
    graduates = split_graduates(spark, data_dir, stratified=False)
    train_df = graduates.filter(TRAIN)
    medians, modes = run_in_parallel(
        spark,
        lambda: column_medians(spread(train_df), NUMERIC_FEATURES),
        lambda: column_modes(train_df, CATEGORIES),
    )
    imputed = fill_missing_text(fill_gaps(graduates, medians), modes)
    return imputed.selectExpr(RECORD, "split", *CATEGORIES, *NUMERIC_FEATURES)


def minmax_scale_from_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale features so training values span [0, 1]. Test values may fall outside; nulls are kept."""
    graduates = split_graduates(spark, data_dir, stratified=False)
    spec = FeatureSpec(NUMERIC_FEATURES, scaling="minmax", fill_numeric=False)
    encoder = spec.fit(graduates.filter(TRAIN))
    return encoder.transform(graduates.selectExpr(RECORD, "split", *NUMERIC_FEATURES))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vocabulary for one-hot and ordinal encoding, plus values unseen in training."""
    return vocabulary_table(
        split_graduates(spark, data_dir, stratified=False), CATEGORIES, TRAIN
    )


def check_scaled_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check z-scoring: pooled training values should have mean 0 and standard deviation 1."""
    graduates = split_graduates(spark, data_dir, stratified=False)
    scaled = (
        FeatureSpec(NUMERIC_FEATURES).fit(graduates.filter(TRAIN)).transform(graduates)
    )
    return pooled_moments(scaled, NUMERIC_FEATURES, ["split"]).selectExpr(
        "split", "n_cells", "bround(mean, 4) AS mean", "bround(std, 4) AS std"
    )
