import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortkit.llm.batches import utf8_bytes
from cohortkit.llm.language import (
    LANE_BYTES,
    Lanes,
    LanguageModel,
    SuffixAutomaton,
    fit_languages,
)
from cohortkit.llm.queries import predicted_languages
from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_by_id,
    make_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = "the weather is fine and the children are playing in the garden"
RUSSIAN = "погода хорошая и дети играют в саду"


def longest_match_phrases(text, reference):
    n_phrases = 0
    for start in range(0, len(text), LANE_BYTES):
        chunk = text[start : start + LANE_BYTES]
        while chunk:
            length = 1
            while length < len(chunk) and chunk[: length + 1] in reference:
                length += 1
            n_phrases, chunk = n_phrases + 1, chunk[length:]
    return n_phrases


@settings(max_examples=100, deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=4),
)
def test_automaton_phrase_counts_match_brute_force(reference, texts):
    texts = [*texts, texts[0] * 60]
    automaton = SuffixAutomaton(np.frombuffer(reference.encode(), np.uint8))
    phrase_counts = automaton.phrases(Lanes(*utf8_bytes(pa.array(texts))))
    assert phrase_counts.tolist() == [
        longest_match_phrases(text, reference) for text in texts
    ]


def test_predicts_language_of_holdout_documents(spark, data_dir, documents):
    result_df = (
        predicted_languages(spark, data_dir).toPandas().join(documents, "doc_id")
    )
    assert sorted(result_df.doc_id) == sorted(documents.index)
    assert list(result_df.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in result_df.doc_id
    ]
    assert result_df.score.between(0, 1).all()
    assert (result_df.lang_pred == result_df.lang)[result_df.held_out].mean() > 0.98


def test_references_are_bounded_and_independent_of_row_order(table):
    rows = [(make_text(n, 60), "ab"[n % 2]) for n in range(400)] + [(ENGLISH, "rare")]
    model = fit_languages(table(LABELLED_SCHEMA, rows), chars_per_language=1_024)
    assert [len(model.references[lang]) // 256 for lang in ("a", "b", "rare")] == [
        4,
        4,
        0,
    ]
    reordered_df = table(LABELLED_SCHEMA, rows[::-1] * 2).repartition(5)
    assert fit_languages(reordered_df, chars_per_language=1_024) == model


def test_handles_edge_case_rows(table):
    train_rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (RUSSIAN, "ru"),
        ("xyz", None),
        (None, "de"),
    ]
    model = fit_languages(
        with_conflicting_columns(
            table(LABELLED_SCHEMA, [*train_rows, ("12", "fr")]), "draw texts rank"
        )
    )
    assert sorted(model.references) == ["en", "ru"]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 €"),
        (4, "ДЕТИ В САДУ!"),
        (4, "ДЕТИ В САДУ!"),
    ]
    rows += [(5, f"{ENGLISH} " * 2_000 + f"{RUSSIAN} " * 20_000), (None, "The Garden")]
    predictions_df = model.predict(
        with_conflicting_columns(table(TEXT_SCHEMA, rows), "lang lang_pred score")
    )
    actual = collect_by_id(predictions_df)
    assert predictions_df.count() == len(rows)
    assert [actual[n][1:] for n in (1, 2, 3)] == [("und", 0.0, None)] * 3
    assert [actual[n].lang_pred for n in (4, 5, None)] == ["ru", "ru", "en"]


def test_breaks_ties_alphabetically():
    predictions = LanguageModel({"b": ENGLISH, "a": ENGLISH}).judge(
        pa.array(["the garden"])
    )
    assert (predictions["lang_pred"].to_pylist(), predictions["score"].to_pylist()) == (
        ["a"],
        [0.5],
    )


def test_handles_empty_inputs(table):
    model = fit_languages(table(LABELLED_SCHEMA, []))
    assert model.predict(table(TEXT_SCHEMA, [(1, ENGLISH)])).collect() == [
        (1, "und", 0.0, None)
    ]
    assert model.predict(table(TEXT_SCHEMA, [])).collect() == []
