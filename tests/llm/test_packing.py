import os
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortkit.llm.bin_completion import (
    best_fit,
    bins_used,
    complete_bins,
    undominated_patterns,
    waste_bound,
)
from cohortkit.llm.packing import pack_pieces, build_training_sequences
from cohortkit.llm.queries import TOKENIZER_FILE, packed_pieces
from cohortkit.llm.tokens import TokenEncoder, tokenize_pieces
from tests.llm.corpora import TEXT_SCHEMA, make_text, with_conflicting_columns

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"
EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000aÀé1'.😀",
    "'s",
    "  ",
    "<|endoftext|>",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def loaded(name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return tokenizer, TokenEncoder(tokenizer.to_str())


def encode_text(text, name=TOKENIZER_FILE):
    return loaded(name)[0].encode(text or "", add_special_tokens=False).ids


def min_bin_count(items, capacity, loads=()):
    if not items:
        return len(loads)
    item, rest = items[0], items[1:]
    options = {tuple(sorted((*loads, item)))} | {
        tuple(sorted((*loads[:i], load + item, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + item <= capacity
    }
    return min(min_bin_count(rest, capacity, option) for option in options)


def assert_contiguous_offsets(packed_pdf, capacity):
    for _, pieces in packed_pdf.sort_values("offset").groupby("sequence_id"):
        assert list(pieces.offset) == [0, *pieces.length.cumsum()][:-1]
        assert pieces.length.sum() <= capacity


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.none(),
        min_size=1,
        max_size=4,
    )
)
@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name, texts):
    encoder = loaded(name)[1]
    assert (encoder.ranks is not None) == (name == TOKENIZER_FILE)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(t, name) for t in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(4, 13) | st.integers(1, 24), max_size=9),
    st.sampled_from([24, 25]),
)
def test_bin_completion_is_optimal(items, capacity):
    solution = complete_bins(Counter(items), capacity, 100_000)
    assert sorted(
        item for pattern, bin_count in solution for item in pattern * bin_count
    ) == sorted(items)
    assert all(sum(pattern) <= capacity for pattern, _ in solution)
    optimal_bins = min_bin_count(sorted(items, reverse=True), capacity)
    assert (
        waste_bound(np.bincount(items, minlength=capacity + 1))
        <= bins_used(solution)
        == optimal_bins
    )


def test_bin_completion_beats_best_fit_and_falls_back_on_zero_budget():
    histogram = {4: 2 * 10**9, 3: 4 * 10**9}
    counts = np.array([histogram.get(length, 0) for length in range(11)])
    assert (
        bins_used(complete_bins(histogram, 10, 100))
        == 2 * 10**9
        < bins_used(best_fit(counts))
    )
    assert complete_bins(histogram, 10, 0) == best_fit(counts)


def test_bin_completion_reserves_short_pieces_to_reduce_waste():
    lengths = (
        np.random.default_rng(0).lognormal(5.9, 0.5, 50_000).astype(int) % 1024 + 1
    )
    counts = np.bincount(lengths, minlength=1025)
    bin_count = bins_used(complete_bins(Counter(lengths.tolist()), 1024, 5_000))
    lower_bound = waste_bound(counts)
    assert bin_count - lower_bound < (bins_used(best_fit(counts)) - lower_bound) / 3


def test_dominated_patterns_are_pruned():
    counts = np.bincount([60, 35, 20, 19, 15, 4], minlength=101)
    assert list(undominated_patterns(counts, 100)) == [(60, 35, 4), (60, 20, 19)]


def test_query_packs_all_tokens_with_near_optimal_sequence_count(
    spark, data_dir, documents
):
    packed_pdf = packed_pieces(spark, data_dir).toPandas()
    expected = set()
    for doc_id, text in documents.text.items():
        ids = np.array([*encode_text(text), 2], "<u4")
        boundaries = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.add(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    actual_pdf = packed_pdf[["doc_id", "piece", "start", "length", "ids_crc32"]]
    assert sorted(actual_pdf.itertuples(index=False, name=None)) == sorted(expected)
    assert_contiguous_offsets(packed_pdf, 1024)
    counts = np.bincount(packed_pdf.length)
    assert packed_pdf.sequence_id.nunique() <= min(
        bins_used(best_fit(counts)), 1.003 * waste_bound(counts)
    )


def test_edge_case_rows_round_trip_through_sequences(table):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, make_text("long", 9_000)),
    ]
    rows += [(6, "twice"), (6, "twice"), (None, "nameless")]
    docs_df = with_conflicting_columns(
        table(TEXT_SCHEMA, rows), "length piece token_ids"
    )
    pieces_df = tokenize_pieces(docs_df, tokenizer_path(), capacity=16, end_id=2)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset sequence_id shard first"),
        capacity=16,
    )
    packed_pdf = packed_df.select(
        "doc_id", "piece", "length", "sequence_id", "offset"
    ).toPandas()
    assert_contiguous_offsets(packed_pdf, 16)
    assert [sorted(packed_pdf.length[packed_pdf.doc_id == n]) for n in (1, 3, 4)] == [
        [1],
        [16],
        [1, 16],
    ]

    sequences = {
        row[0]: np.frombuffer(row[1], "<u4")
        for row in build_training_sequences(packed_df).collect()
    }
    sorted_pieces = packed_pdf.sort_values(["doc_id", "piece"]).itertuples()
    piece_tokens = [
        sequences[row.sequence_id][row.offset :][: row.length] for row in sorted_pieces
    ]
    assert np.concatenate(piece_tokens).tolist() == [
        i for _, text in rows for i in (*encode_text(text), 2)
    ]


def test_packing_leaves_null_or_zero_lengths_unassigned_and_rejects_oversized_pieces(
    table,
):
    packed_df = pack_pieces(
        table(PIECE_SCHEMA, [(1, 0, None), (2, 0, 0), (3, None, 5)]), capacity=8
    )
    assert [row[3:] for row in sorted(packed_df.collect())] == [
        (None, None),
        (None, None),
        (0, 0),
    ]
    with pytest.raises(ValueError, match="longer than the capacity"):
        pack_pieces(table(PIECE_SCHEMA, [(1, 0, 9)]), capacity=8)


def test_empty_input_returns_no_rows(table):
    pieces_df = tokenize_pieces(
        table(TEXT_SCHEMA, []), tokenizer_path(), capacity=16, end_id=2
    )
    assert pack_pieces(pieces_df, capacity=16).collect() == []
