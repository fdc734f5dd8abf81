import pytest

import corpus_pipeline
from cohortkit.sources.outputs import OutputFolder
from tests.llm.corpora import (
    collect_by_id,
    get_query_plan,
    make_text,
    with_conflicting_columns,
    words,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = make_text("question", 20)


@pytest.fixture
def folder(table, tmp_path):
    benchmark_df = table("item_id bigint, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, table, folder, monkeypatch):
    story = words("story", 200)
    quote = make_text("quote", 10)
    texts = {n: f"{make_text(n, 30)}\nfooter" for n in range(5)}
    texts |= {n: f"{quote}\n{make_text(n, 30)}" for n in (10, 11, 12)}
    texts |= {n: make_text("copied", 30) for n in (20, 21, 22)}
    texts |= {
        30: " ".join(story),
        31: " ".join(story[3:]),
        40: f"{make_text(40, 30)} {QUESTION}",
    }
    texts |= {50: "too short", 51: "again and " * 30}
    rows = [(n, text, "en", "site", len(text)) for n, text in texts.items()]
    table(DOCUMENT_SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")

    packed_df = corpus_pipeline.run(spark, folder, f"{folder}/out")
    output = OutputFolder(spark, f"{folder}/out")
    expected_ids = set(texts)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{50, 51}, {20, 21}, {31}, {40}]
    ):
        rows_by_id, expected_ids = (
            collect_by_id(output.read(name)),
            expected_ids - dropped_ids,
        )
        assert set(rows_by_id) == expected_ids
        assert output.read(name).schema == table(DOCUMENT_SCHEMA, []).schema
        assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    assert [rows_by_id[n].text for n in (0, 10, 12)] == [
        make_text(0, 30),
        make_text(10, 30),
        texts[12],
    ]
    assert set(collect_by_id(packed_df)) == expected_ids

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, folder, f"{folder}/out").count() == packed_df.count()
    )


def test_removes_near_duplicates_without_shuffling_text(spark, table, folder, capsys):
    rows = [(n, make_text(n // 2, 30), "en", "site", 239) for n in range(4)]
    table(DOCUMENT_SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, docs_df, folder)
    assert "hashpartitioning" not in get_query_plan(deduplicated_df, capsys)
    assert set(collect_by_id(deduplicated_df)) == {0, 2}


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("line_dedup", [1, 2, 3, 3, 4, None]),
        ("jaccard_join", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, table, folder, name, expected
):
    texts = [
        (1, None),
        (2, ""),
        *[(3, make_text(3, 30))] * 2,
        (4, make_text(4, 50_000)),
        (None, make_text(5, 30)),
    ]
    docs_df = table(DOCUMENT_SCHEMA, [(*row, None, None, None) for row in texts])
    docs_df = with_conflicting_columns(
        docs_df, "kept n_dropped component_id repeat item_id length"
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs_df, folder)
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == expected
    assert stage(spark, table(DOCUMENT_SCHEMA, []), folder).collect() == []
