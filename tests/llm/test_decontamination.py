import re

import pandas as pd
import pytest

from cohortkit.llm import decontamination
from cohortkit.llm.decontamination import find_benchmark_matches, flag_contamination
from cohortkit.llm.queries import contaminated_documents
from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_by_id,
    get_query_plan,
    make_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"

# These questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. If {} then walks {} {} more, "
    "how far has she walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ada", 3, "km", "Ben", "Ada", 2, "km")
SERIES_QUESTION = "Continue 1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377"


def test_query_finds_exactly_the_documents_containing_benchmark_items(
    spark, data_dir, documents, capsys
):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    items = (
        pd.read_parquet(f"{data_dir}/benchmark.parquet")
        .set_index("item_id")
        .text.map(normalize)
    )
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in documents.text.map(normalize).items()
    }
    result_df = contaminated_documents(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(result_df, capsys))
    assert {row.doc_id: row.item_ids for row in result_df.collect()} == expected
    assert any(expected.values())


@pytest.mark.parametrize("broadcast_windows", [0, 1_000])
def test_slot_substitutions_match_only_when_consistent(
    table, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", broadcast_windows)
    texts = {
        "verbatim": ORIGINAL_QUESTION,
        "shouted": ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        "lower case": ORIGINAL_QUESTION.lower(),
        "title case": ORIGINAL_QUESTION.title(),
        "another title": re.sub(
            "walk|meet|market|more|far|has", "other", ORIGINAL_QUESTION
        ).title(),
        "a word added": ORIGINAL_QUESTION.replace("there", "right there"),
        "new values": QUESTION_TEMPLATE.format(
            "Émilie", "1,250.5", "miles", "Tom", "Émilie", "six", "miles"
        ),
        "a name split": QUESTION_TEMPLATE.format(
            "Eve", 4, "miles", "Tom", "Zoe", 5, "miles"
        ),
        "names merged": QUESTION_TEMPLATE.format(
            "Eve", 4, "miles", "Eve", "Eve", 5, "miles"
        ),
        "a unit split": QUESTION_TEMPLATE.format(
            "Eve", 4, "miles", "Tom", "Eve", 5, "hours"
        ),
        "a short quote": " ".join(ORIGINAL_QUESTION.split()[:12]),
        "the series": SERIES_QUESTION,
        "other figures": "Continue " + ", ".join(map(str, range(500, 530))),
    }
    rows = [
        (n, f"{make_text(n, 30)} {text} {make_text(-n, 9)}")
        for n, text in enumerate(texts.values())
    ]
    actual = collect_by_id(
        flag_contamination(
            table(TEXT_SCHEMA, rows),
            table(ITEM_SCHEMA, [(7, ORIGINAL_QUESTION), (8, SERIES_QUESTION)]),
        )
    )
    flagged = {
        name: actual[n][2:] for n, name in enumerate(texts) if actual[n].contaminated
    }
    assert flagged == {
        "verbatim": ([7], False),
        "shouted": ([7], False),
        "lower case": ([7], False),
        "title case": ([7], False),
        "a word added": ([7], False),
        "new values": ([7], True),
        "the series": ([8], False),
    }


def test_matches_names_and_numbers_with_different_word_counts(table):
    template = "{0} gives {1} {2} pears and {1} gives {3} {4} plums so {0} owes {1} {2} figs today"
    texts = {
        "short": template.format("Ada", "Ben", 3, "Ada", 4),
        "long names": template.format("Mary Lee", "Tom Hart", 5, "Mary Lee", 6),
        "long numbers": template.format(
            "Eve", "Tom", "twenty-five", "Eve", "two hundred"
        ),
        "a long name split": template.format("Ann Roe", "Sam Fox", 7, "Zoe Hill", 8),
    }
    rows = [
        (n, f"{make_text(n, 9)} {text} {make_text(-n, 9)}")
        for n, text in enumerate(texts.values())
    ]
    items = [(0, texts["short"]), (1, texts["long names"])]
    actual = collect_by_id(
        flag_contamination(table(TEXT_SCHEMA, rows), table(ITEM_SCHEMA, items))
    )
    assert {name: actual[n].item_ids for n, name in enumerate(texts)} == {
        "short": [0, 1],
        "long names": [0, 1],
        "long numbers": [0, 1],
        "a long name split": [],
    }


def test_numeric_windows_have_distinct_join_keys(table):
    numeric_items = [
        (n, " ".join(map(str, range(100 * n, 100 * n + 20)))) for n in range(10)
    ]
    windows_df = decontamination._question_windows(
        table(ITEM_SCHEMA, numeric_items), 8, 3
    )
    assert windows_df.select("key").distinct().count() == 10 * 13


def test_handles_edge_case_rows(table):
    short_text = make_text("short", 8)
    null_id_text = make_text("nameless", 20)
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, None),
        (3, ""),
        (4, "too few words"),
        (5, short_text),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too few words"),
        (4, f"{make_text('long', 100_000)} {ORIGINAL_QUESTION} {short_text}"),
        *[(5, ORIGINAL_QUESTION)] * 2,
        (6, null_id_text),
        (None, ORIGINAL_QUESTION),
    ]
    docs = with_conflicting_columns(
        table(TEXT_SCHEMA, rows), "item_id key start template values"
    )
    benchmark_df = with_conflicting_columns(
        table(ITEM_SCHEMA, [*items, (None, null_id_text)]), "doc_id key slots"
    )
    actual = flag_contamination(docs, benchmark_df).collect()
    assert len(actual) == len(rows)
    flagged = {row.doc_id: row.item_ids for row in actual if row.contaminated}
    assert flagged == {4: [1, 5], 5: [1], 6: []}


def test_handles_empty_inputs(table):
    assert (
        find_benchmark_matches(
            table(TEXT_SCHEMA, [(1, ORIGINAL_QUESTION)]), table(ITEM_SCHEMA, [])
        ).collect()
        == []
    )
    assert (
        flag_contamination(
            table(TEXT_SCHEMA, []), table(ITEM_SCHEMA, [(1, ORIGINAL_QUESTION)])
        ).collect()
        == []
    )
