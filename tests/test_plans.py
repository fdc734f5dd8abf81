"""Test scans, shuffles and partition skew, which affect performance at scale but not results."""

import re

import pytest

from cohortkit.jobs import discover_jobs
from cohortkit.models.features import FeatureSpec
from cohortkit.models.logistic import LogisticLearner
from cohortkit.operators.blocks import RowBlocks
from cohortkit.operators.splits import assign_folds
from cohortkit.operators.uploads import UploadFormat, validate_headers, parse_lines
from cohortkit.sources.files import read_table


@pytest.fixture
def large(spark):
    """Return a session with partition coalescing and auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def largest_partition_fraction(df):
    sizes = (
        df.selectExpr("spark_partition_id() AS task", "*")
        .toPandas()
        .task.value_counts()
    )
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize(
    ("job", "columns", "pushed", "shuffles"),
    [
        ("salary_band_shares", "placed salary", "EqualTo(placed,true)", 1),
        (
            "probability_losses",
            "student_id model_name true_label score",
            "In(true_label",
            2,
        ),
        ("split_holdout", "record_id", "", 0),
    ],
)
def test_column_pruning_predicate_pushdown_and_shuffle_count(
    large, data_dir, capsys, job, columns, pushed, shuffles
):
    discover_jobs()[job](large, data_dir).explain()
    plan = capsys.readouterr().out
    assert (
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
        == columns.split()
    )
    assert pushed in re.search(r"PushedFilters: (.*), ReadSchema", plan)[1]
    assert plan.count("Exchange") == shuffles


def test_stratified_fold_assignment_avoids_skew_for_single_class(large):
    df = large.range(20_000).selectExpr("id", "1 AS label")
    assert largest_partition_fraction(assign_folds(df, "id", stratify="label")) < 0.3


def test_single_large_upload_is_parsed_in_parallel(large):
    lines_df = large.range(1, 60_000).selectExpr(
        "id div 99999 AS upload_id",
        "id AS line_no",
        "if(id = 1, 'x', string(id)) AS line_text",
    )
    fmt = UploadFormat({"x": "bigint"}, required=["x"], key="x")
    assert (
        largest_partition_fraction(
            parse_lines(lines_df, validate_headers(lines_df, fmt), fmt)
        )
        < 0.3
    )


def test_line_text_is_shuffled_once(large, capsys):
    lines_df = large.range(9).selectExpr(
        "id % 2 AS upload_id", "id AS line_no", "string(id) AS line_text"
    )
    fmt = UploadFormat({"x": "bigint"}, required=["x"], key="x")
    headers_df = large.createDataFrame([], validate_headers(lines_df, fmt).schema)
    parse_lines(lines_df, headers_df, fmt).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_csv_without_multiline_records_is_read_in_parallel(large, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "id,text\n" + "".join(f'{n},"a, ""b"""\n' for n in range(5000))
    )
    large.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    assert largest_partition_fraction(read_table(large, str(tmp_path), "csv")) < 0.3


def test_high_cardinality_logistic_fit_needs_few_data_passes(spark, monkeypatch):
    passes, original_total = [], RowBlocks.total
    monkeypatch.setattr(
        RowBlocks, "total", lambda *args: passes.append(1) or original_total(*args)
    )
    df = spark.range(30_000).selectExpr(
        "string(int(sqrt(id))) AS school",
        "string(int(sqrt(id)) % 3) AS tier",
        "sin(id) AS x",
        "x + int(sqrt(id)) % 3 / 3 > cos(7 * id) AS y",
    )
    LogisticLearner(FeatureSpec(["x"], ["tier", "school"]), "y").fit(df)
    assert len(passes) <= 7
