from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit.sources import files, spreading
from cohortkit.sources.batch_tables import AppendTable, get_latest_batch_id
from cohortkit.sources.outputs import OutputFolder
from cohortkit.streaming.batches import create_totals_table


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def test_csv_round_trip_preserves_values(table, out):
    texts = [
        None,
        "",
        " ",
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "\\",
        '\\"',
    ]
    texts += ['"', '""', "#hash", "NA", "null", "\ttab", "é\U0001f393", "x" * 20_000]
    df = table(
        "text string, id bigint, value double",
        [(text, 2**62 + i, None if i % 3 else i / 7) for i, text in enumerate(texts)],
    )
    assert out.table("copy", df, "csv").orderBy("id").collect() == df.collect()


def test_csv_schema_inference_recognizes_common_null_markers(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'ID,Salary Package,City,Empty\n1,NA,N/A,\n2,4.5,"a,b",null\n'
    )
    df = files.read_table(spark, str(tmp_path), "csv")
    assert [dtype for _, dtype in df.dtypes] == ["bigint", "double", "string", "double"]
    assert df.collect() == [(1, None, None, None), (2, 4.5, "a,b", None)]


def test_csv_supports_fixed_decimal_places(table, out):
    df = table("id int, x double", [(1, 0.12345678), (2, -3e-9), (3, 2.0), (4, 1e-6)])
    out.table("fixed", df.coalesce(1), "csv", decimals=6)
    (csv_path,) = Path(out.current("fixed")).glob("*.csv")
    _, *lines = csv_path.read_text().split()
    assert lines == ["1,0.123457", "2,0.000000", "3,2.000000", "4,0.000001"]


def test_rerun_replaces_table_atomically(spark, out):
    def write_then_fail(path):
        files.write_table(spark.range(99), path)
        raise InterruptedError

    out.table("rows", spark.range(1))
    with pytest.raises(InterruptedError):
        out.publish("rows", write_then_fail)
    assert out.read("rows").count() == 1
    out.table("rows", spark.range(2))
    assert out.read("rows").count() == 2


def test_write_table_does_not_overwrite_existing_dir(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="already exists"):
        files.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()


def test_reports_are_single_files(spark, table, out):
    summary_df = table("name string, n bigint", [("a,b", 1), ("é", None)])
    out.report("summary", summary_df)
    out.report("summary", summary_df, "csv")
    assert files.read_json(spark, f"{out.path}/summary.json")[1] == {
        "name": "é",
        "n": None,
    }
    assert files.read_text(spark, f"{out.path}/summary.csv") == 'name,n\n"a,b",1\né,\n'


def test_batch_replay_is_idempotent(spark, out):
    append_table = AppendTable(out, "id bigint")
    assert append_table.read().count() == 0
    for batch_id in (0, 1, 1, 0):
        append_table.add(batch_id, spark.range(batch_id + 1))
    assert (append_table.read().count(), get_latest_batch_id(out)) == (3, 1)


def test_snapshots_limit_number_of_batches_read(table, out):
    totals = create_totals_table(out, ["key"], "key string, n bigint", snapshot_every=2)
    for batch_id in (0, 1, 2, 2, 3):
        totals.merge(
            batch_id, table("key string, n bigint", [("all", 1), (f"own{batch_id}", 1)])
        )
    assert dict(totals.read().collect()) == {
        "all": 4,
        "own0": 1,
        "own1": 1,
        "own2": 1,
        "own3": 1,
    }
    assert len({Path(path).parent for path in totals.read().inputFiles()}) == 2


def test_only_inputs_with_few_row_groups_are_repartitioned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spreading, "_BYTES_PER_SCAN_TASK", 1)
    arrow_table = pa.table({"x": range(1000)})
    pq.write_table(arrow_table, tmp_path / "one piece.parquet")
    pq.write_table(arrow_table, tmp_path / "many.parquet", row_group_size=2)
    single_group_df, multi_group_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("one piece", "many")
    )
    assert (
        spreading.spread(single_group_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert spreading.spread(multi_group_df) is multi_group_df


def test_working_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").write_text("")
    with pytest.raises(KeyError), files.working_folder(
        spark, str(tmp_path)
    ) as work_dir:
        files.write_text(spark, f"{work_dir}/inner/note", "")
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
