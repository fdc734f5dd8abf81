import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cohortkit.llm import lines
from cohortkit.llm.lines import apply_bitmaps, build_keep_bitmaps
from cohortkit.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_row_counts,
    collect_by_id,
    make_text,
    run_reference_sql,
    with_conflicting_columns,
)

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
NOTICE = "a notice on every page"


def brute_force_deduplicate_lines(rows, min_documents=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    row_counts = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in doc_lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        row_counts[
            doc_id,
            "\n".join(retained_lines),
            len(doc_lines),
            len(doc_lines) - len(retained_lines),
        ] += 1
    return row_counts


def run_line_deduplication(docs, **kwargs):
    cleaned_df = apply_bitmaps(docs, build_keep_bitmaps(docs, **kwargs))
    return cleaned_df.select("doc_id", "text", "n_lines", "n_dropped")


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 7)
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def test_query_matches_reference_sql(spark, data_dir):
    actual = deduplicated_lines(spark, data_dir).toArrow()
    assert_same_rows(actual, run_reference_sql("deduplicated_lines", data_dir))


@pytest.mark.parametrize("min_documents", [2, 3, 5])
def test_deduplication_across_batches_matches_brute_force(
    table, tiny_batches, min_documents
):
    rng = random.Random(5)
    line_pool = [make_text(n, 1 + n % 5) for n in range(150)]
    weights = [1 / (1 + n) for n in range(150)]
    rows = [
        (n, "\n".join(rng.choices(line_pool, weights, k=rng.randrange(12))))
        for n in range(-60, 60)
    ]
    result_df = run_line_deduplication(
        table(TEXT_SCHEMA, rows), min_documents=min_documents
    )
    assert collect_row_counts(result_df) == brute_force_deduplicate_lines(
        rows, min_documents
    )


def test_bitmaps_store_only_transition_positions(table):
    text = "\n".join(["a", "b", NOTICE, NOTICE, NOTICE, "c", NOTICE])
    bitmaps = collect_by_id(
        build_keep_bitmaps(table(TEXT_SCHEMA, [(1, text), (2, NOTICE), (3, text)]))
    )
    assert [bitmaps[n].bitmap for n in (1, 2, 3)] == [[2, 5, 6, 7], [0, 1], []]


def test_hot_line_key_is_salted_before_shuffle():
    batch = pa.record_batch(
        {"doc_id": range(1_000), "text": [NOTICE] * 1_000, "version": [1] * 1_000}
    )
    premarked = lines._premark_duplicates(lines._line_occurrences(batch, 20), 3)
    assert max(Counter(premarked["high"].to_pylist()).values()) == 3
    assert (
        max(Counter(high >> 61 for high in premarked["high"].to_pylist()).values())
        < 200
    )


def test_texts_with_same_doc_id_use_separate_bitmaps(table, tiny_batches):
    rng = random.Random(8)
    line_pool = [make_text(n, 4) for n in range(60)]
    rows = [(n % 9, "\n".join(rng.choices(line_pool, k=6))) for n in range(30)]
    rows += [(n, "\n".join([NOTICE] * 25)) for n in (1, 2, 3)]
    assert collect_row_counts(
        run_line_deduplication(table(TEXT_SCHEMA, rows))
    ) == brute_force_deduplicate_lines(rows)


def test_stale_bitmap_is_not_applied_to_changed_text(table):
    bitmaps_df = build_keep_bitmaps(
        table(TEXT_SCHEMA, [(n, NOTICE) for n in (1, 2, 3)])
    )
    actual = collect_by_id(
        apply_bitmaps(table(TEXT_SCHEMA, [(1, "rewritten"), (2, NOTICE)]), bitmaps_df)
    )
    assert [actual[n].text for n in (1, 2)] == ["rewritten", ""]


def test_handles_edge_case_rows(table):
    long_text = "\n".join(NOTICE if n % 2 else f"line {n}" for n in range(40_000))
    rows = [
        (1, None),
        (2, ""),
        (3, f"\t{NOTICE.upper()}\r\n\n{'é' * 19}\n{'é' * 20}"),
        (4, f"{'é' * 19}\n{'É' * 20}\n{NOTICE}\n"),
        (5, f"{long_text}\n{'é' * 19}\n{'é' * 20}"),
        (6, f"{NOTICE}\n{NOTICE}"),
        *[(7, "held by one repeated document")] * 3,
    ]
    docs = with_conflicting_columns(
        table(TEXT_SCHEMA, [*rows, (None, NOTICE)]), "bitmap n_dropped position high"
    )
    assert collect_row_counts(
        run_line_deduplication(docs)
    ) == brute_force_deduplicate_lines(rows) + Counter([(None, NOTICE, 1, 0)])


def test_handles_empty_input(table):
    assert run_line_deduplication(table(TEXT_SCHEMA, [])).collect() == []
