"""Test that jobs produce correct results after interruptions and with incremental input."""

import os
import shutil
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cohortkit.jobs import discover_jobs
from cohortkit.plans.outcomes import merge_outcome_reports
from cohortkit.plans.students import LABEL, NUMERIC_FEATURES
from cohortkit.plans.study import run_study_from_raw
from cohortkit.sources import files
from cohortkit.sources.tables import BATCH_BYTES_SETTING
from tests import brute_force
from tests.comparing import assert_same_rows, run_reference_sql


@contextmanager
def stopped_at(part_of_path: str, after_commit: bool = False):
    """Inject and expect a failure just before or after a matching completion marker is written."""
    write_text = files.write_text

    def write_or_fail(spark, path, text):
        should_fail = part_of_path in path and path.endswith("_COMPLETE")
        if after_commit or not should_fail:
            write_text(spark, path, text)
        if should_fail:
            raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(files, "write_text", write_or_fail)
        yield


def run_with_restart(
    spark, job, source, messy_dir, work_dir: Path, fail_at: str, after_commit=False
):
    """Feed the source in two batches, interrupting and restarting the job during the second."""
    source_dir = work_dir / f"{source}.parquet"
    out_dir = str(work_dir / "out")
    source_dir.mkdir()
    if source != "graduates":
        shutil.copyfile(
            f"{messy_dir}/graduates.parquet", work_dir / "graduates.parquet"
        )
    rows = pq.read_table(f"{messy_dir}/{source}.parquet")
    pq.write_table(rows[: len(rows) // 2], source_dir / "first.parquet")
    discover_jobs()[job](spark, str(work_dir), out_dir)
    pq.write_table(rows[len(rows) // 2 :], source_dir / "second.parquet")
    with stopped_at(fail_at, after_commit):
        discover_jobs()[job](spark, str(work_dir), out_dir)
    return discover_jobs()[job](spark, str(work_dir), out_dir)


def read_committed_rows(table_dir: Path) -> pd.DataFrame:
    return pd.concat(
        pd.read_parquet(marker.parent) for marker in table_dir.glob("*/*/_COMPLETE")
    )


@pytest.mark.parametrize(
    ("job", "source", "stop", "after_commit"),
    [
        ("stream_record_quality", "student_records", "/quality/", True),
        ("stream_clean_new_records", "student_records", "/cleaned/", False),
        ("stream_model_monitor", "model_scores", "/weekly_totals/", True),
        ("stream_college_placements", "outcome_reports", "/college_totals/", False),
        ("stream_college_placements", "outcome_reports", "/college_totals/", True),
    ],
)
def test_restarted_stream_processes_records_exactly_once(
    spark, messy_dir, tmp_path, job, source, stop, after_commit
):
    result = run_with_restart(
        spark, job, source, messy_dir, tmp_path, stop, after_commit
    )
    assert_same_rows(result.toArrow(), run_reference_sql(job, messy_dir))


def test_superseded_reports_are_retracted_across_micro_batches(
    spark, messy_dir, tmp_path
):
    job = "stream_college_placements"
    source_dir = tmp_path / "outcome_reports.parquet"
    spark.read.parquet(f"{messy_dir}/{source_dir.name}").repartition(4).write.parquet(
        str(source_dir)
    )
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 1)
    result = discover_jobs()[job](session, str(tmp_path), f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/college_totals/batch-*"))) == 4
    assert_same_rows(result.toArrow(), run_reference_sql(job, messy_dir))


def test_students_are_bucketed_into_shared_state_store_keys(spark, tmp_path):
    reports_df = spark.range(30_000).selectExpr(
        "id AS report_id",
        "id % 20000 AS student_id",
        f"if(id < 20000, {2**60 + 1}, NULL) AS college_id",
        "TIMESTAMP_NTZ '2020-01-01' AS reported_at",
        "id % 2 = 0 AS placed",
        "if(id % 4 = 0, 5D, NULL) AS salary",
    )
    reports_df.write.parquet(f"{tmp_path}/outcome_reports.parquet")
    result = discover_jobs()["stream_college_placements"](
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert result.collect() == [(2**60 + 1, 10_000, 5000, 50.0, 5.0)]
    assert spark.read.load(f"{tmp_path}/out/checkpoint", "statestore").count() < 5000


def test_each_record_is_scored_once(spark, messy_dir, tmp_path):
    job = "stream_score_with_saved_model"
    expected = brute_force.score_current_records(messy_dir)
    totals_df = run_with_restart(
        spark, job, "student_records", messy_dir, tmp_path, "/year_totals/"
    )
    assert len(read_committed_rows(tmp_path / "out" / "scores")) == len(expected)
    assert {row.batch_year: row[1:] for row in totals_df.collect()} == {
        year: pytest.approx(
            (len(scores), scores.mean(), (scores > 0.5).mean()), abs=1e-4
        )
        for year, scores in expected.groupby("batch_year").score
    }


def test_kmeans_centroids_are_updated_once_per_batch(
    spark, messy_dir, messy_graduates, tmp_path
):
    job = "stream_kmeans_centres"
    n = len(messy_graduates)
    clusters_df = run_with_restart(
        spark, job, "graduates", messy_dir, tmp_path, "/centres/", True
    )
    result = clusters_df.toPandas()
    x = brute_force.z_scores(
        messy_graduates[: n // 2], messy_graduates, NUMERIC_FEATURES
    )
    assert result.inertia.sum() == pytest.approx(brute_force.inertia(x, result.centre))
    assert result.inertia.sum() < 1.02 * brute_force.best_inertia(x, 2)
    latest_state_path = max((tmp_path / "out" / "centres").glob("*/*/centres.json"))
    assert (
        sum(files.read_json(spark, str(latest_state_path))["sizes"])
        == result.n.sum()
        == n
    )


@pytest.mark.parametrize(("order", "portions"), [("cgpa", 8), ("cgpa_tier", 4)])
def test_streaming_kmeans_is_robust_to_sorted_input(
    spark, data_dir, graduates, tmp_path, order, portions
):
    rows = pq.read_table(f"{data_dir}/graduates.parquet").sort_by(order)
    (tmp_path / "graduates.parquet").mkdir()
    for i, row_indices in enumerate(np.array_split(range(len(rows)), portions)):
        pq.write_table(
            rows.take(row_indices),
            path := tmp_path / "graduates.parquet" / f"{i}.parquet",
        )
        os.utime(path, (i, i))
    session = spark.newSession()
    job = discover_jobs()["stream_kmeans_centres"]
    session.conf.set(BATCH_BYTES_SETTING, 1)
    with stopped_at("batch-0000000002"):
        job(session, str(tmp_path), f"{tmp_path}/out")
    inertia = job(session, str(tmp_path), f"{tmp_path}/out").toPandas().inertia.sum()
    assert len(list(tmp_path.glob("out/centres/batch-*"))) == portions
    assert inertia < 1.02 * brute_force.best_inertia(
        brute_force.standardize_features(graduates), 2
    )


def test_late_arriving_reports_are_merged(spark, messy_dir, tmp_path):
    shutil.copyfile(
        f"{messy_dir}/student_roster.parquet", tmp_path / "student_roster.parquet"
    )
    reports = pq.read_table(f"{messy_dir}/outcome_reports.parquet").sort_by(
        "received_at"
    )
    (source_dir := tmp_path / "outcome_reports.parquet").mkdir()
    for name, batch in {"recent": reports[100:], "old one": reports[:100]}.items():
        pq.write_table(batch, source_dir / f"{name}.parquet")
        merged_df = merge_outcome_reports(
            spark, str(tmp_path), f"{tmp_path}/out", batches=2
        )
    assert_same_rows(
        merged_df.toArrow(), run_reference_sql("merge_outcome_reports", messy_dir)
    )
    merge_outcome_reports(spark, str(tmp_path), f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/student_list/batch-*"))) == 5


def test_interrupted_merge_resumes_and_replay_is_idempotent(spark, messy_dir, tmp_path):
    expected = run_reference_sql("merge_outcome_reports", messy_dir)
    with stopped_at("batch-0000000003"):
        merge_outcome_reports(spark, messy_dir, str(tmp_path))
    for num_batches in (2, 1):
        merged_df = merge_outcome_reports(spark, messy_dir, str(tmp_path), num_batches)
        assert_same_rows(merged_df.toArrow(), expected)


def test_study_resumes_without_rerunning_completed_stages(spark, messy_dir, tmp_path):
    for stage in ("/examples/", "/model/"):
        with stopped_at(stage):
            run_study_from_raw(spark, messy_dir, str(tmp_path))
    result = run_study_from_raw(spark, messy_dir, str(tmp_path)).first()
    attempts = {stage.name: len(list(stage.iterdir())) for stage in tmp_path.iterdir()}
    assert attempts == {
        "cleaned": 1,
        "examples": 2,
        "split_manifest": 1,
        "model": 2,
        "metrics": 1,
    }

    cleaned = run_reference_sql("clean_student_records", messy_dir).to_pandas()
    student_ids = brute_force.shuffled(
        cleaned, "split", key="student_id"
    ).student_id.unique()
    is_test = cleaned.student_id.isin(student_ids[: int(np.ceil(len(student_ids) / 5))])
    train, test = cleaned[~is_test], cleaned[is_test]
    x_train, x_test = (
        brute_force.z_scores(train, pdf, NUMERIC_FEATURES) for pdf in (train, test)
    )
    labels_and_scores = test[LABEL], brute_force.logistic(
        x_train, train[LABEL].to_numpy(), x_test
    )
    metrics = (brute_force.accuracy, brute_force.f1, brute_force.roc_area)
    expected_metrics = [metric(*labels_and_scores) for metric in metrics]
    assert result[1:] == pytest.approx(
        (len(cleaned), len(train), len(test), *expected_metrics)
    )


def test_study_fails_fast_on_missing_required_columns(spark, messy_graduates, tmp_path):
    messy_graduates.drop(columns="cgpa").to_parquet(
        tmp_path / "student_records.parquet"
    )
    with pytest.raises(ValueError, match="Missing required columns: cgpa"):
        run_study_from_raw(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
