"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

Each pattern uses one bit for its start state and one per character it must consume. The patterns
are concatenated and packed into as many 64-bit words as needed (Navarro and Raffinot, 2002).
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cohortkit.llm.batches import lengths_to_offsets

STATE_WORDS = 1 << 20

_SEPARATORS = "/?"
_ELEMENT = re.compile(r"\*+|\\.|.", re.DOTALL)


@dataclass(frozen=True)
class Glob:
    r"""A glob pattern matched against an entire string.

    ``?`` matches one character and ``*`` matches zero or more, both excluding "/" and "?". ``**``
    matches any sequence of characters, and ``\`` escapes the next character.
    """

    pattern: str
    ignore_case: bool = False


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class WildcardAutomaton:
    """Finds the first matching glob for each text in a single pass."""

    def __init__(self, globs: Sequence[Glob]):
        pattern_chars = "".join(glob.pattern for glob in globs)
        alphabet = sorted(
            {
                *pattern_chars,
                *pattern_chars.lower(),
                *pattern_chars.upper(),
                *_SEPARATORS,
            }
        )
        classes = {char: class_id for class_id, char in enumerate(alphabet, 1)}
        all_classes = range(len(alphabet) + 1)
        non_separators = set(all_classes) - {
            classes[separator] for separator in _SEPARATORS
        }

        # Bitmasks per character class: the states it can advance into and the states it self-loops on.
        enter_masks = [0] * len(all_classes)
        loop_masks = [0] * len(all_classes)
        start_states, final_states, state = [], [], -1
        for glob in globs:
            start_states.append(state := state + 1)
            for token in _ELEMENT.findall(glob.pattern):
                if token[0] == "*":
                    masks = loop_masks
                    matching_classes = non_separators if token == "*" else all_classes
                else:
                    char, state = token[-1], state + 1
                    variants = (
                        {char, char.lower(), char.upper()}
                        if glob.ignore_case
                        else {char}
                    )
                    literal_classes = [
                        classes[variant] for variant in variants if len(variant) == 1
                    ]
                    masks = enter_masks
                    matching_classes = (
                        non_separators if token == "?" else literal_classes
                    )
                for class_id in matching_classes:
                    masks[class_id] |= 1 << state
            final_states.append(state)

        self.words = max(state, 0) // 64 + 1
        self.finals = np.array(final_states, np.int64)
        self.enter, self.stay = self._in_words(enter_masks), self._in_words(loop_masks)
        self.start, self.accept = self._in_words(
            [sum(1 << b for b in bits) for bits in (start_states, final_states)]
        )
        self.classes = np.zeros(ord(alphabet[-1]) + 2, np.int32)
        self.classes[list(map(ord, alphabet))] = list(classes.values())

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of each text's first matching glob, or the number of globs if none match."""
        lengths = np.fromiter(map(len, texts), np.int64)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        classes = self.classes.take(code_points, mode="clip")
        offsets = lengths_to_offsets(lengths)
        order = np.argsort(-lengths)
        batch_size = max(STATE_WORDS // self.words, 1)
        matches = np.empty(len(texts), np.int64)
        for batch in np.split(order, range(batch_size, len(order), batch_size)):
            matches[batch] = self._first_accepted(
                self._run(classes, offsets[batch], lengths[batch])
            )
        return matches

    def _run(
        self, classes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Scan texts in lockstep and return their end states. Texts must be sorted longest first."""
        states = np.tile(self.start, (len(offsets), 1))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for position, count in enumerate(active_counts):
            active = states[:count]
            class_ids = classes[offsets[:count] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self.stay[class_ids]
            active |= shifted & self.enter[class_ids]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.accept
        word_idx = np.argmax(accepted != 0, axis=1)
        bits = accepted[np.arange(len(states)), word_idx]
        lowest_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0, np.searchsorted(self.finals, lowest_bit), len(self.finals)
        )

    def _in_words(self, masks: Sequence[int]) -> np.ndarray:
        data = b"".join(mask.to_bytes(8 * self.words, "little") for mask in masks)
        return np.frombuffer(data, "<u8").reshape(len(masks), self.words)
