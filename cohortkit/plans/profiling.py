"""Jobs that profile the raw export, including duplicates and out-of-range values."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import correlation, profiling
from cohortkit.operators.columns import require_columns
from cohortkit.plans.students import (
    ACHIEVEMENTS,
    ASSESSMENTS,
    CATEGORIES,
    LABEL,
    MEASURES,
    NUMERIC_FEATURES,
)
from cohortkit.runtime import collect_bounded, run_in_parallel, settled
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.spreading import spread
from cohortkit.sources.tables import load

BOX_PLOT_FEATURES = (
    "cgpa",
    "attendance_percent",
    "internships",
    "projects",
    *ASSESSMENTS,
)


def profile_student_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis, and return each main feature's mean by placement class.

    Writes one CSV file per report. ``category_rates`` grows with the data, so it is a table instead.
    """
    out = OutputFolder.for_job(spark, out_dir, "profile_student_records")
    records = _load_records(spark, data_dir)
    require_columns(records, [*CATEGORIES, *MEASURES])
    report_builders = {
        "overview": profiling.overview,
        "preview": profiling.preview,
        "missing_values": profiling.missing_values,
        "class_distribution": _class_distribution,
        "box_stats": _box_stats,
        "correlation_matrix": _correlation_matrix,
        "label_correlations": _label_correlations,
        "numeric_summary": _numeric_summary,
    }
    means, *_ = run_in_parallel(
        spark,
        lambda: settled(
            profiling.group_means(_filter_labelled(records), [LABEL], ACHIEVEMENTS)
        ),
        lambda: out.table(
            "category_rates", profiling.category_rates(records, CATEGORIES, LABEL)
        ),
        *(
            lambda name=name: out.report(name, report_builders[name](records), "csv")
            for name in report_builders
        ),
    )
    means_by_feature = defaultdict(dict)
    for row in sorted(
        collect_bounded(means, "class means"), key=lambda row: row[LABEL]
    ):
        means_by_feature[row["feature"]][f"mean_class_{row[LABEL]}"] = row["mean"]
    out.csv(
        "class_means",
        [{"feature": name, **means_by_feature[name]} for name in ACHIEVEMENTS],
    )
    return means.drop("size")


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's data type and kind, with row and value counts."""
    return profiling.overview(_load_records(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns by their number of missing values."""
    return profiling.missing_values(_load_records(spark, data_dir))


def raw_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement class distribution of current students whose status is known."""
    return _class_distribution(_load_records(spark, data_dir))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return _numeric_summary(_load_records(spark, data_dir))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measure's quartiles with a relative rank error of 0.001 to save scans."""
    return profiling.approx_quartiles(spread(_load_records(spark, data_dir)), MEASURES)


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish identifiers from categorical columns."""
    return profiling.approx_distinct(spread(_load_records(spark, data_dir)))


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of eight main features for each placement class."""
    return _box_stats(_load_records(spark, data_dir))


def category_placement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the placement class distribution for each categorical value."""
    return profiling.category_rates(_load_records(spark, data_dir), CATEGORIES, LABEL)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise-complete correlations between all numeric features and the label."""
    return _correlation_matrix(_load_records(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by how strongly they correlate with placement."""
    return _label_correlations(_load_records(spark, data_dir))


def _load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "student_records")


def _filter_labelled(records: DataFrame) -> DataFrame:
    return records.filter(f"{LABEL} IS NOT NULL")


def _class_distribution(records: DataFrame) -> DataFrame:
    return profiling.class_distribution(records, LABEL)


def _numeric_summary(records: DataFrame) -> DataFrame:
    return profiling.describe(spread(records))


def _box_stats(records: DataFrame) -> DataFrame:
    return profiling.box_stats(_filter_labelled(records), [LABEL], BOX_PLOT_FEATURES)


def _correlation_matrix(records: DataFrame) -> DataFrame:
    return correlation.correlation_matrix(spread(records), (*NUMERIC_FEATURES, LABEL))


def _label_correlations(records: DataFrame) -> DataFrame:
    return correlation.target_correlations(records, NUMERIC_FEATURES, LABEL)
