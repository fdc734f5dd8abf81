import random
import re
from collections import Counter

from cohortkit.llm.quality import QualityRules, apply_quality_rules
from cohortkit.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_row_counts,
    collect_by_id,
    get_query_plan,
    make_text,
    run_reference_sql,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_expected_signals(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_reference_sql_without_shuffling_text(spark, data_dir, capsys):
    result_df = quality_verdicts(spark, data_dir)
    plan = get_query_plan(result_df, capsys)
    assert not re.search("Python|Pandas|Arrow", plan)
    assert not re.search(r"\b(text|row)#", plan[: plan.index("Generate")])
    assert_same_rows(
        result_df.toArrow(), run_reference_sql("quality_verdicts", data_dir)
    )


def test_boilerplate_removal_is_scoped_to_host(table):
    menu = make_text("menu", 100)
    rows = [
        (n, f"{make_text(n, 40)}\n  Page {n * 37}  of\tTHE site", "a") for n in range(5)
    ]
    rows += [(n, f"{make_text(n, 40)}\npage 1 of the site", "b") for n in range(10, 14)]
    rows += [(n, f"{menu}\n{make_text(n, n)}", None) for n in (19, 20, 33, 34, 35)]
    rows += [(n, make_text("mirrored", 30), "a") for n in range(100, 110)]
    verdicts = collect_by_id(apply_quality_rules(table(DOCUMENT_SCHEMA, rows)))
    assert [verdicts[n].text for n in range(5)] == [make_text(n, 40) for n in range(5)]
    assert [verdicts[n].n_boilerplate_lines for n in (0, 10, 19, 100)] == [1, 0, 1, 0]
    assert {n for n, row in verdicts.items() if not row.kept} == {19, 20, 33}
    assert (verdicts[33].depleted, verdicts[33].n_words_left) == (True, 33)


def test_boilerplate_is_removed_per_row_with_null_or_duplicate_ids(table):
    rows = [(n, f"footer\n{make_text(n, 30)}", "a") for n in (1, 2, 3, 4, 5, None)]
    unchanged_rows = [
        (1, f"{make_text('other', 30)}\nthe end", "a"),
        (2, f"footer\n{make_text(2, 30)}", "b"),
    ]
    valid_df = apply_quality_rules(table(DOCUMENT_SCHEMA, rows + unchanged_rows)).where(
        "kept"
    )
    stripped_rows = [(n, make_text(n, 30), host) for n, _, host in rows]
    assert collect_row_counts(valid_df.select("doc_id", "text", "source")) == Counter(
        stripped_rows + unchanged_rows
    )


def test_boilerplate_must_exceed_max_line_share(table):
    rows = [
        (n, make_text(n, 20) + "\nfooter" * (n < 6) + "\nquote" * (n < 5), "a")
        for n in range(50)
    ]
    verdicts = collect_by_id(
        apply_quality_rules(
            table(DOCUMENT_SCHEMA, rows), QualityRules(max_line_share=0.1)
        )
    )
    assert verdicts[0].text == make_text(0, 20) + "\nquote"


def test_signals_match_brute_force_on_edge_case_rows(table):
    rng = random.Random(6)
    phrase = make_text("run", 9)
    texts = [
        None,
        "",
        " \n \n\t",
        "a\u00a0b 😀 #*$%&|<>\nx\nx\nx \n\n\n",
        "w " * 8,
        "w " * 9,
        f"{phrase} {make_text(1, 42)} {phrase}",
        f"{phrase} {make_text(2, 41)} {phrase}",
        f"{phrase} {make_text('long', 100_000)} {phrase}",
        *("".join(rng.choices("ab \n", [5, 1, 5, 1], k=300)) for _ in range(20)),
    ]
    rows = [(n, text, str(n)) for n, text in enumerate(texts)]
    rows += [rows[6], (None, make_text("nameless", 20), None)]
    docs_df = with_conflicting_columns(
        table(DOCUMENT_SCHEMA, rows), "n_words Kept positions host line"
    )
    verdicts_df = apply_quality_rules(docs_df).cache()
    expected = Counter((n, *compute_expected_signals(text)) for n, text, _ in rows)
    assert collect_row_counts(verdicts_df.select("doc_id", *SIGNAL_COLUMNS)) == expected
    verdicts = collect_by_id(verdicts_df.select("doc_id", "kept", "positions"))
    verdicts_df.unpersist()
    assert [verdicts[n].kept for n in (0, 1, 6, 7, 8, None)] == [
        False,
        False,
        True,
        False,
        True,
        True,
    ]
    assert verdicts[0].positions == "junk"


def test_empty_input_returns_no_rows(table):
    assert apply_quality_rules(table(DOCUMENT_SCHEMA, [])).collect() == []
