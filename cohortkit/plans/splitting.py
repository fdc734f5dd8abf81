"""Jobs for deterministic splitting, fold assignment and resampling of the ``graduates`` table."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import splits
from cohortkit.operators.bootstrap import bootstrap_means
from cohortkit.plans.students import LABEL, RECORD, SALARY, STUDENT, split_graduates
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.spreading import spread
from cohortkit.sources.tables import load

NUM_FOLDS = 5
SAMPLE_SIZE = 5_000


def write_manifest(out: OutputFolder, split_df: DataFrame) -> DataFrame:
    """Write each row's split so later jobs can reproduce it with ``splits.apply_manifest``."""
    return out.table(
        "split_manifest", split_df.select(RECORD, "split"), partition_by=["split"]
    )


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the split manifest that a job wrote to ``out_dir``."""
    return OutputFolder(spark, out_dir).read(
        "split_manifest", schema=f"{RECORD} bigint, split string"
    )


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``graduates`` into exactly 80% training and 20% test rows."""
    return split_graduates(spark, data_dir, stratified=False).select(RECORD, "split")


def split_three_way_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split ``graduates`` 60/20/20, stratified by label, and write ``split_manifest``."""
    out = OutputFolder.for_job(spark, out_dir, "split_three_way_manifest")
    split_df = splits.three_way_split(
        load(spark, data_dir, "graduates"), RECORD, stratify=LABEL
    )
    write_manifest(out, split_df)
    return split_df.select(RECORD, LABEL, "split")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a shuffled fold and a stratified fold for five-fold cross-validation."""
    df = load(spark, data_dir, "graduates").select(RECORD, LABEL)
    df = splits.assign_folds(df, RECORD, NUM_FOLDS, output="plain_fold")
    df = splits.assign_folds(
        df, RECORD, NUM_FOLDS, stratify=LABEL, output="stratified_fold"
    )
    return df.drop(LABEL)


def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement rate per stratified fold, plus the overall rate (null fold)."""
    graduates = load(spark, data_dir, "graduates")
    return splits.fold_balance(
        splits.assign_folds(graduates, RECORD, NUM_FOLDS, stratify=LABEL), LABEL
    )


def sample_graduates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 5,000 rows without replacement."""
    graduates = load(spark, data_dir, "graduates").select(RECORD, STUDENT, LABEL)
    sample = splits.sample_rows(graduates, RECORD, SAMPLE_SIZE)
    return sample.select(RECORD, "position", STUDENT, LABEL)


def bootstrap_replicate_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1,000 bootstrap replicates of placement rate and mean salary to show uncertainty."""
    graduates = spread(load(spark, data_dir, "graduates").select(RECORD, LABEL, SALARY))
    means = bootstrap_means(graduates, RECORD, [LABEL, SALARY])
    return means.withColumnsRenamed({LABEL: "placement_rate", SALARY: "mean_salary"})
