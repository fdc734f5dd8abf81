"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed, left to right, into the longest phrases found in a language's reference
text. Fewer phrases mean a lower cross-entropy under that language.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.batches import split_batches, concat_ranges, utf8_bytes
from cohortkit.llm.frames import draw, broadcast_model
from cohortkit.runtime import collect_bounded, records_to_dataframe

UNDETERMINED = "und"
CHUNK_BYTES = 8 << 20
MAX_LANGUAGES = 1_000
PASSAGE_CHARS = 256

# Texts are split into lanes of this many bytes for vectorised parsing. Phrases cannot span lanes.
LANE_BYTES = 1_024

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_BYTE_NORMALISATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
_PREDICTION_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, bits_per_byte double"
)


def fit_languages(
    labelled_df: DataFrame,
    *,
    chars_per_language: int = 65_536,
    max_chars: int = 524_288,
) -> "LanguageModel":
    """Fit a model by sampling a reference text per language from ``labelled_df`` (text, lang).

    A reference concatenates short passages, each taken at a random offset in a different text. Each
    reference is capped at about ``chars_per_language`` characters and their total at ``max_chars``,
    which bounds worker memory. Sampling depends only on the text, so duplicate rows count once.
    Rows with a null lang or no letters are ignored.
    """
    train_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    train_df = train_df.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    distinct_count = F.approx_count_distinct("text").alias("texts")
    counts = collect_bounded(
        train_df.groupBy("lang").agg(distinct_count), "languages", MAX_LANGUAGES
    )
    passages_per_lang = max(
        min(chars_per_language, max_chars // max(len(counts), 1)) // PASSAGE_CHARS, 1
    )

    # Downsample to about twice the required number of texts before ranking.
    max_offset = F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0))
    start = (draw("text", F.lit("start")) * max_offset).cast("int") + 1
    passages_df = (
        train_df.join(
            F.broadcast(
                records_to_dataframe(
                    train_df.sparkSession, counts, "lang string, texts long"
                )
            ),
            "lang",
        )
        .withColumn("draw", draw("text"))
        .filter(F.col("draw") * F.col("texts") < 2 * passages_per_lang + 20)
        .select(
            "lang", "draw", F.substring("text", start, PASSAGE_CHARS).alias("passage")
        )
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= passages_per_lang)
    )
    references: dict[str, list[str]] = {}
    for lang, _, passage, _ in sorted(passages_df.collect()):
        references.setdefault(lang, []).append(passage)
    return LanguageModel(
        {lang: " ".join(passages) for lang, passages in references.items()}
    )


@dataclass
class LanguageModel:
    """Language classifier with one reference text per language. Automata are built once per worker."""

    references: dict[str, str]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, lang_pred, score and bits_per_byte for each row of ``docs`` (doc_id, text).

        Each phrase costs log2 of the reference length, the bits needed to encode an offset into it,
        so longer references have no advantage. The lowest-cost language is predicted, with ties broken
        by name. ``score`` is its posterior probability and ``bits_per_byte`` is its cross-entropy.

        The result is "und" with score 0 and null entropy if the text is null or has no letters, or if
        the model has no languages. Only the text is used, so null or duplicate ids have no effect.
        Texts are never truncated, other columns are ignored, and an empty input returns an empty
        result.
        """
        model = broadcast_model(docs.sparkSession, LanguageModel(self.references))

        def predict_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", CHUNK_BYTES):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **model.value.judge(batch["text"])}
                )

        texts_df = docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        )
        return texts_df.mapInArrow(predict_partition, _PREDICTION_SCHEMA)

    def judge(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the prediction columns for one batch of texts."""
        lanes = Lanes(*normalise_texts(texts))
        languages = sorted(self.references)
        bits = np.array(
            [self._automata[lang].cost(lanes) for lang in languages]
            or [lanes.sizes * 0.0]
        )
        has_letters = pc.match_substring_regex(texts, _LETTER).fill_null(False)
        is_scorable = has_letters.to_numpy(zero_copy_only=False) & bool(languages)
        pred_indices = np.where(is_scorable, bits.argmin(axis=0), len(languages))
        min_bits = bits.min(axis=0)
        return {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(pred_indices),
            "score": pa.array(is_scorable / np.exp2(min_bits - bits).sum(axis=0)),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(lanes.sizes, 1), mask=~is_scorable
            ),
        }

    @cached_property
    def _automata(self) -> dict[str, "SuffixAutomaton"]:
        references = self.references.items()
        return {
            lang: SuffixAutomaton(normalise_texts(pa.array([text]))[0])
            for lang, text in references
        }


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased UTF-8 bytes and text offsets, collapsing ASCII non-letter runs to one space."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    data = _BYTE_NORMALISATION_TABLE[data]
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = (data[1:] == _SPACE) & (data[:-1] == _SPACE)
    is_extra_space[offsets] = False
    return data[~is_extra_space[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


class Lanes:
    """Texts split into lanes, sorted longest first, so one vectorised operation advances every lane."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        lane_counts = -(-self.sizes // LANE_BYTES)
        text_indices = np.repeat(np.arange(len(lane_counts)), lane_counts)
        starts = offsets[text_indices] + concat_ranges(0, lane_counts) * LANE_BYTES
        lengths = np.minimum(offsets[text_indices + 1] - starts, LANE_BYTES)
        order = np.argsort(-lengths)
        padded = np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)])
        matrix = np.lib.stride_tricks.sliding_window_view(padded, LANE_BYTES)[
            starts[order]
        ].T.copy()
        active_counts = np.searchsorted(-lengths[order], -np.arange(LANE_BYTES))
        self.texts = text_indices[order]
        self.steps = [
            column[:count]
            for column, count in zip(matrix, active_counts, strict=True)
            if count
        ]


class SuffixAutomaton:
    """The minimal automaton that accepts the substrings of a reference (Blumer et al., 1985).

    The flattened transition table has one row per state and one column per distinct reference byte,
    plus one for unseen bytes. Each entry is twice the next state's row offset. If the match cannot be
    extended, the low bit is set and the entry points to the state for a new phrase starting at this byte.
    """

    def __init__(self, reference: np.ndarray):
        alphabet = np.unique(reference)
        self.columns = np.zeros(256, np.int32)
        self.columns[alphabet] = np.arange(1, len(alphabet) + 1)
        self.phrase_bits = np.log2(len(reference) + 256)

        transitions = _build_suffix_automaton(self.columns[reference].tolist())
        width = len(alphabet) + 1
        fail_state = len(transitions)
        restart_states = np.array(
            [transitions[0].get(column, fail_state) for column in range(width)],
            np.int32,
        )
        self.table = np.tile(2 * width * restart_states + 1, fail_state + 1)
        flat_indices = (
            state * width + column
            for state, row in enumerate(transitions)
            for column in row
        )
        targets = (2 * width * target for row in transitions for target in row.values())
        self.table[np.fromiter(flat_indices, np.int64)] = np.fromiter(targets, np.int32)
        self.start = fail_state * width

    def phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the longest-match phrases in each text. An unseen byte counts as one phrase."""
        row_offsets = np.full(len(lanes.texts), self.start, np.int32)
        phrase_counts = np.zeros(len(row_offsets), np.int32)
        for step in lanes.steps:
            entries = self.table.take(
                row_offsets[: len(step)] + self.columns.take(step)
            )
            phrase_counts[: len(step)] += entries & 1
            row_offsets = entries >> 1
        return np.bincount(lanes.texts, phrase_counts, len(lanes.sizes))

    def cost(self, lanes: Lanes) -> np.ndarray:
        return self.phrases(lanes) * self.phrase_bits


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the automaton incrementally using suffix links and return each state's transitions."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
