"""Detect license notices in documents using MinHash LSH retrieval and containment verification.

A notice is a small fraction of a document, so signatures are computed over overlapping windows not
much longer than the notice. Templates of similar length share a window size and LSH parameters.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.llm.batches import (
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    utf8_bytes,
    window_hashes,
    word_hashes,
)
from cohortkit.llm.frames import broadcast_model
from cohortkit.llm.license_templates import DEFAULT_TEMPLATES, TERMS, LicenseTemplate

CHUNK_BYTES = 4 << 20
MAX_HASHES = 256
MAX_SIGNATURE_CELLS = 1 << 22

# Window length in strides. Every template in a tier fits within STRIDES - 1 strides.
STRIDES = 3

_SCAN_SCHEMA = """
    doc_id bigint,
    notices array<struct<
        license: string, terms: string, start: bigint, end: bigint, containment: double
    >>
"""
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    *,
    width: int = 5,
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Scan ``docs`` (doc_id, text) and return doc_id, licenses, terms and notices for each row.

    A notice is a passage containing at least ``min_containment`` of a template's ``width``-word
    shingles. A template with fewer words is treated as a single shingle. Matching ignores
    punctuation, whitespace and ASCII case. LSH parameters are chosen so that a notice no longer
    than its template is retrieved with probability at least ``recall``, regardless of position.
    Candidates are then verified by computing exact containment.

    Each entry in ``notices`` has the license, terms, start and end offsets in code points, and
    containment. Overlapping notices are resolved by highest containment, then longest match, then
    template order. ``licenses`` holds the sorted distinct license names, and ``terms`` is the most
    restrictive category found, or null if there is none.

    Null or empty text yields no notices. Rows are scanned independently, so null or duplicate IDs
    do not affect matching. Text is never truncated, other columns are ignored, and an empty input
    produces an empty result.
    """
    index = broadcast_model(
        docs.sparkSession, TemplateIndex(templates, width, min_containment, recall)
    )
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            yield pa.record_batch(
                [batch["doc_id"], index.value.notices(batch["text"])], schema
            )

    matched_terms = F.array_intersect(F.lit(list(TERMS)), "notices.terms")
    return (
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .mapInArrow(scan_partition, _SCAN_SCHEMA)
        .select(
            "doc_id",
            F.sort_array(F.array_distinct("notices.license")).alias("licenses"),
            F.try_element_at(matched_terms, F.lit(-1)).alias("terms"),
            "notices",
        )
    )


def choose_lsh_params(similarity: float, recall: float) -> tuple[int, int]:
    """Return the (bands, rows per band) that achieve ``recall`` at the given Jaccard similarity.

    More rows per band reduce false positives, so use as many as ``MAX_HASHES`` allows.
    """

    def compute_num_bands(rows: int) -> int:
        return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows)))

    rows = 1
    while (rows + 1) * compute_num_bands(rows + 1) <= MAX_HASHES:
        rows += 1
    return compute_num_bands(rows), rows


class TemplateMatch(NamedTuple):
    """A verified template match over the word range [first, stop). Better matches sort first."""

    missing: float
    negative_length: int
    template: int
    first: int
    stop: int


class LshTier:
    """MinHash LSH index for templates that share a shingle width and a window size."""

    def __init__(
        self,
        shingles: dict[int, np.ndarray],
        width: int,
        stride: int,
        min_containment: float,
        recall: float,
    ):
        self.width = width
        self.stride = stride
        self.window = STRIDES * stride
        self.sets = {
            template_id: frozenset(hashes.tolist())
            for template_id, hashes in shingles.items()
        }
        self.needed = {
            i: math.ceil(min_containment * len(hashes) - 1e-9)
            for i, hashes in self.sets.items()
        }
        self.vocabulary = np.unique(np.concatenate(list(shingles.values())))

        # Minimum Jaccard similarity between a template and a window that meets min_containment.
        self.similarity = min(
            overlap / (self.window + len(self.sets[i]) - overlap)
            for i, overlap in self.needed.items()
        )
        self.bands, self.rows = choose_lsh_params(self.similarity, recall)
        seeds = np.random.default_rng(stride).integers(
            1 << 63, size=(2, self.bands * self.rows)
        )
        self.offsets, self.multipliers = 2 * seeds.astype(np.uint64) + 1
        self.buckets = defaultdict(list)
        for template_id, hashes in shingles.items():
            for key in self.band_keys(hashes[None])[0].tolist():
                self.buckets[key].append(template_id)

    def band_keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one bucket key per MinHash band for each row of shingle hashes."""
        signatures = ((windows[:, :, None] ^ self.offsets) * self.multipliers).min(
            axis=1
        )
        return signatures.reshape(len(windows), self.bands, self.rows).sum(axis=2)

    def matches(
        self, shingles: np.ndarray, hits: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[TemplateMatch]:
        """Yield verified template matches for a batch of documents.

        ``hits`` holds the positions in ``shingles`` of hashes that occur in any template, and
        ``doc_offsets`` holds the document boundaries as word offsets.
        """
        starts, stops = self._windows(
            hits[np.isin(shingles[hits], self.vocabulary)], doc_offsets
        )
        chunk_size = max(MAX_SIGNATURE_CELLS // (self.window * len(self.offsets)), 1)
        for chunk_start in range(0, len(starts), chunk_size):
            chunk = slice(chunk_start, chunk_start + chunk_size)
            positions = np.minimum(
                starts[chunk, None] + np.arange(self.window), stops[chunk, None] - 1
            )
            keys = self.band_keys(shingles[positions]).tolist()
            for start, stop, window_keys in zip(
                starts[chunk].tolist(), stops[chunk], keys, strict=True
            ):
                candidates = {
                    i
                    for key in self.buckets.keys() & window_keys
                    for i in self.buckets[key]
                }
                yield from self._verified(
                    candidates, shingles[start:stop].tolist(), start
                )

    def _windows(
        self, hits: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop offsets of windows to hash, stride-aligned within each document.

        Windows with no template shingles are skipped because they cannot collide in any band.
        """
        doc_indices = np.searchsorted(doc_offsets, hits, "right") - 1
        stride_indices = (hits - doc_offsets[doc_indices]) // self.stride
        window_indices = np.maximum(stride_indices[:, None] - np.arange(STRIDES), 0)
        in_bounds = hits + self.width <= doc_offsets[doc_indices + 1]
        starts = np.unique(
            (doc_offsets[doc_indices, None] + window_indices * self.stride)[in_bounds]
        )
        doc_ends = (
            doc_offsets[np.searchsorted(doc_offsets, starts, "right")] - self.width + 1
        )
        return starts, np.minimum(starts + self.window, doc_ends)

    def _verified(
        self, candidates: set[int], window: list[int], start: int
    ) -> Iterator[TemplateMatch]:
        for template_id in candidates:
            overlap = self.sets[template_id].intersection(window)
            if len(overlap) >= self.needed[template_id]:
                positions = [start + window.index(shingle) for shingle in overlap]
                first = min(positions)
                stop = max(positions) + self.width
                missing_fraction = 1 - len(overlap) / len(self.sets[template_id])
                yield TemplateMatch(
                    missing_fraction,
                    -len(overlap) - self.width,
                    template_id,
                    first,
                    stop,
                )


class TemplateIndex:
    """Index of license templates, grouped into LSH tiers by shingle width and shingle count."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        width: int,
        min_containment: float,
        recall: float,
    ):
        self.templates = list(templates)
        words, offsets, _, _ = _tokenize_and_hash(
            *utf8_bytes(pa.array([t.text for t in templates], pa.string()))
        )
        groups = defaultdict(dict)
        for template_id, template_words in enumerate(np.split(words, offsets[1:-1])):
            if shingle_width := min(width, len(template_words)):
                shingles = window_hashes(template_words, shingle_width)
                stride = (
                    1 << (math.ceil(len(shingles) / (STRIDES - 1)) - 1).bit_length()
                )
                groups[shingle_width, stride][template_id] = shingles
        self.tiers = [
            LshTier(group, *params, min_containment, recall)
            for params, group in groups.items()
        ]

    def notices(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the non-overlapping notices in each text, ordered by start offset."""
        data, byte_offsets = utf8_bytes(texts)
        words, doc_offsets, starts, ends = _tokenize_and_hash(data, byte_offsets)
        is_covered = np.zeros(len(words), bool)
        selected_matches = []
        for match in sorted(set(self._matches(words, doc_offsets))):
            if not is_covered[match.first : match.stop].any():
                is_covered[match.first : match.stop] = True
                selected_matches.append(match)

        continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
        notices = [[] for _ in range(len(texts))]
        for match in sorted(selected_matches, key=lambda match: match.first):
            doc_index = np.searchsorted(doc_offsets, match.first, "right") - 1
            template = self.templates[match.template]
            byte_bounds = np.array(
                [byte_offsets[doc_index], starts[match.first], ends[match.stop - 1]]
            )
            doc_start, start, end = (
                byte_bounds - np.searchsorted(continuation_offsets, byte_bounds)
            ).tolist()
            span = start - doc_start, end - doc_start
            notices[doc_index].append(
                (template.license, template.terms, *span, 1 - match.missing)
            )
        return notices

    def _matches(
        self, words: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[TemplateMatch]:
        for width in {tier.width for tier in self.tiers}:
            tiers = [tier for tier in self.tiers if tier.width == width]
            shingles = window_hashes(words, width)
            vocabulary = pa.array(np.concatenate([tier.vocabulary for tier in tiers]))
            hits = (
                pc.indices_nonzero(pc.is_in(shingles, vocabulary))
                .to_numpy()
                .astype(np.int64)
            )
            for tier in tiers:
                yield from tier.matches(shingles, hits, doc_offsets)


def _tokenize_and_hash(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return word hashes, document boundaries as word offsets, and word start and end byte offsets."""
    in_word = _IS_WORD_BYTE[data]
    # Treat symbols in U+0080-U+00BF and U+2000-U+2FFF, such as curly quotes, as word delimiters.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        delimiter_starts = np.flatnonzero(data == lead_byte)
        in_word[
            concat_ranges(delimiter_starts, np.full(len(delimiter_starts), num_bytes))
        ] = False
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    hashes = word_hashes(to_binary_array(word_bytes, lengths_to_offsets(ends - starts)))
    return hashes, np.searchsorted(starts, byte_offsets), starts, ends
