import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest

from cohortkit.llm import shingles, similarity
from cohortkit.llm.components import connected_components
from cohortkit.llm.queries import near_duplicate_groups
from cohortkit.llm.similarity import similar_groups, similar_links
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    TEXT_SCHEMA,
    collect_row_counts,
    make_text,
    run_reference_sql,
    with_conflicting_columns,
    words,
)


def brute_force_duplicate_groups(rows, width=5, percent=80):
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + width]) for start in starts
        }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= percent * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), group_ids[doc_id]) for doc_id, _ in rows
    )


def apply_random_edits(tokens, rng, num_edits):
    edited_tokens = list(tokens)
    for _ in range(num_edits):
        edited_tokens[rng.randrange(len(edited_tokens))] = f"edit{rng.randrange(10**6)}"
    return edited_tokens


def test_query_matches_reference_sql(spark, data_dir):
    result = near_duplicate_groups(spark, data_dir).toArrow()
    assert_same_rows(result, run_reference_sql("near_duplicate_groups", data_dir))


def test_near_duplicate_clusters_match_brute_force_across_many_blocks(
    table, monkeypatch
):
    monkeypatch.setattr(shingles, "BLOCK_TEXT_BYTES", 5_000)
    monkeypatch.setattr(similarity, "BROADCAST_IDS", 0)
    rng, texts = random.Random(1), []
    for cluster_id in range(12):
        members = [words(cluster_id, rng.choice([12, 50, 120])) + words("footer", 20)]
        for _ in range(20):
            members.append(
                apply_random_edits(
                    rng.choice(members), rng, rng.choice([0, 1, 1, 2, 4])
                )
            )
        texts += map(" ".join, members)
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    assert collect_row_counts(
        similar_groups(table(TEXT_SCHEMA, rows).repartition(3))
    ) == brute_force_duplicate_groups(rows)


def test_groups_match_brute_force_with_more_buckets_than_shingles(table, monkeypatch):
    monkeypatch.setattr(shingles, "BUCKET_TEXT_BYTES", 1)
    rng = random.Random(9)
    rows = [
        (n, " ".join(apply_random_edits(words(n % 3, 70), rng, n % 4)))
        for n in range(12)
    ] + [(12, None)]
    assert collect_row_counts(
        similar_groups(table(TEXT_SCHEMA, rows).repartition(3))
    ) == brute_force_duplicate_groups(rows)


def test_finds_all_links_in_long_posting_lists_of_unrelated_documents(table):
    rng = random.Random(2)
    vocabulary = words("few", 22)
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(8, 12)))) for n in range(300)
    ]
    expected = brute_force_duplicate_groups(rows, width=1, percent=70)
    assert 20 < len({group_id for *_, group_id in expected}) < 280
    assert (
        collect_row_counts(
            similar_groups(table(TEXT_SCHEMA, rows), width=1, threshold=0.7)
        )
        == expected
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(table, monkeypatch):
    pair_counts = []
    original_verify = similarity._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    rng = random.Random(3)
    base_words = words("hot", 80)
    rows = [
        (n, " ".join(apply_random_edits(base_words, rng, int(n != 700))))
        for n in range(1_500)
    ]
    assert {
        row.component_id for row in similar_groups(table(TEXT_SCHEMA, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 4 * len(rows)


def test_links_connect_transitive_near_duplicates(table):
    base_words = words("chain", 104)
    rows = [
        (n, " ".join(base_words[:length]))
        for n, length in {1: 104, 2: 104, 3: 89, 4: 74, 5: 40}.items()
    ]
    links_df = similar_links(
        table(TEXT_SCHEMA, [*rows, rows[1], (None, rows[0][1]), (6, None)])
    )
    assert collect_row_counts(links_df) == Counter(
        [(1, 2, 1.0), (1, 3, 85 / 100), (3, 4, 70 / 85)]
    )


def test_groups_match_brute_force_on_edge_case_rows(table):
    long_doc_words = words("long", 60_000)
    base_words = words("edge", 14)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two\x0bWORDS"),
        (5, " two words "),
        (6, "two\u00a0words"),
        (7, "É a"),
        (8, "é a"),
        (9, " ".join(base_words)),
        (10, " ".join(base_words[:12])),
        (11, " ".join(base_words[3:])),
        (12, " ".join(long_doc_words)),
        (13, " ".join(long_doc_words[5_000:])),
        (14, " ".join(long_doc_words[:30_000]) + " " + make_text("tail", 30_000)),
        (15, make_text("twice", 9)),
        (15, make_text("twice", 9)),
    ]
    expected = brute_force_duplicate_groups(rows)
    assert {(5, 1, 4), (8, 1, 8), (10, 8, 9), (11, 7, 11), (13, 54_996, 12)} <= set(
        expected
    )
    docs_df = with_conflicting_columns(
        table(TEXT_SCHEMA, [*rows, (None, "two words")]), "shared token component_id"
    )
    assert collect_row_counts(similar_groups(docs_df)) == expected + Counter(
        [(None, 1, None)]
    )


def test_empty_input_returns_no_rows_and_leaves_no_temp_tables(spark, table):
    assert similar_groups(table(TEXT_SCHEMA, [])).collect() == []
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("working-*"))


def test_prefix_filter_requires_shared_token_in_every_ordering(table):
    prefixes = [(1, [[1, 2], [7]]), (2, [[2], [7, 8]]), (3, [[1], [9]])]
    candidates_df = table("doc_id bigint, prefixes array<array<bigint>>", prefixes)
    pairs_df = table("a_doc_id bigint, b_doc_id bigint", [(1, 2), (1, 3), (2, 3)])
    assert similarity._apply_prefix_filters(pairs_df, candidates_df).collect() == [
        (1, 2)
    ]


def test_rejects_invalid_threshold(table):
    with pytest.raises(ValueError, match="threshold"):
        similar_groups(table(TEXT_SCHEMA, []), threshold=0)


def test_connected_components_on_shuffled_chain_and_star_graphs(table):
    chain = random.Random(4).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(10, 30)), (7, 7)]
    roots = dict(connected_components(table("a bigint, b bigint", edges)).collect())
    assert roots == dict.fromkeys(range(101, 140), 100) | dict.fromkeys(
        [*range(11, 30), 50], 10
    )
