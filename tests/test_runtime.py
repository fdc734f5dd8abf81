from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit import runtime
from cohortkit.__main__ import main
from cohortkit.jobs import discover_jobs
from cohortkit.operators import blocks


def test_checkpoint_writes_to_configured_shared_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = runtime.checkpoint_to_shared_dir(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 5


def test_cluster_without_checkpoint_dir_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_only_small_summaries_are_materialized_locally(spark, monkeypatch):
    monkeypatch.setattr(runtime, "LOCAL_ROWS", 10)
    small_df = runtime.settled(spark.range(10))
    large_df = runtime.settled(spark.range(11))
    assert (small_df.isLocal(), large_df.isLocal(), large_df.count()) == (
        True,
        False,
        11,
    )


def test_summary_over_byte_limit_stays_distributed_and_is_computed_once(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "LOCAL_BYTES", 1000)
    call_count = spark.sparkContext.accumulator(0)
    long_text_udf = F.udf(lambda _: call_count.add(1) or "x" * 400)
    summary_df = runtime.settled(
        spark.range(3).select(long_text_udf("id").alias("text"))
    )
    assert (summary_df.isLocal(), len(summary_df.collect()), call_count.value) == (
        False,
        3,
        3,
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="Too many things"):
        runtime.collect_bounded(spark.range(4), "things", limit=3)


def test_cached_unpersists_unless_already_cached_by_caller(spark):
    df = spark.range(7)
    with runtime.cached(df):
        with runtime.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_tree_aggregation_merges_partial_results_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    df = spark.range(0, 30_000, numPartitions=11)
    expected = [sum(range(30_000)), 30_000]
    assert (
        blocks.reduce_rows(df, ["id", "1"], lambda x: x.sum(axis=0)).tolist()
        == expected
    )
    with blocks.cached_blocks(df, ["id", "1"]) as cached:
        assert cached.total(lambda x: x.sum(axis=0)).tolist() == expected
        cached.packed.unpersist(blocking=True)
        assert cached.count() == 30_000


def test_reduce_rows_aggregates_empty_input_as_empty_block(spark):
    assert np.array_equal(
        blocks.reduce_rows(spark.range(0), ["id"], lambda x: x.T @ x), [[0]]
    )


def test_cli_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    usage = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        job for job in discover_jobs() if job not in usage or f"`{job}`" not in readme
    ] == []
