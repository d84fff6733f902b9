"""Text deobfuscation ("1d10t", "i d i o t", "idiooot") with a noisy-channel model.

Each run of identical characters is one lattice position, and its arcs are the candidate decodings.
An arc's cost is the negative log-probability of the obfuscation plus that of its letters under a
character 4-gram model of words. Viterbi decoding finds the lowest-cost path. Costs are in nats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoopline.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    to_code_points,
    letter_lookup_table,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_starts,
    split_on_whitespace,
)

# Maps digits and punctuation to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Symbols are encoded in five bits: the word boundary, a to z, and five buckets for other letters.
_BITS, _ORDER = 5, 4
NUM_NGRAMS = 1 << _BITS * _ORDER
_STATE_BITS = _BITS * (_ORDER - 1)
_SMOOTHING = 2.0

_COST_UNITS, _COST_BITS = 16, 21
# Longer lattices are decoded in chunks so that one very long word cannot stall the whole batch.
_MAX_POSITIONS = 512
_ITSELF, _BREAK, _END = "\0", " ", "\n"
_OTHER_LETTER, _OTHER_SIGN = "é", "·"


def _candidate_decodings(
    character: str, run_length: int
) -> list[tuple[str, int, float]]:
    """Return ``(character, repeats, cost)`` candidates for a run of length 1, 2 or 3 (3+)."""
    if character == _END:
        return [(_BREAK, 1, 0)]
    if character.isalpha():
        costs = {1: {1: 0}, 2: {2: 0, 1: 8}, 3: {1: 1, 2: 1}}[run_length]
        return [(_ITSELF, repeats, cost) for repeats, cost in costs.items()]
    if character == " ":
        return [(_BREAK, 1, 1.5), (_BREAK, 0, 0.25)]
    substitutions = [
        (letter, repeats, 2.0 * run_length)
        for letter in LEETSPEAK.get(character, "")
        for repeats in range(1, min(run_length, 2) + 1)
    ]
    if character.isdigit():
        return [(_BREAK, 1, 3.0 * run_length), *substitutions]
    return [(_BREAK, 1, 0), (_BREAK, 0, 3), *substitutions]


def _encode_symbols(code_points: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    code_points = code_points.astype(np.int32)
    return (
        np.where(code_points < 128, code_points & 31, 27 + code_points % 5) * is_letter
    )


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the character 4-grams within the words of ``texts``."""
    words = TokenizedTexts.of(texts)
    terminated_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), _END, ""
    )
    code_points, offsets = to_code_points(pc.utf8_lower(terminated_words))
    weights = np.repeat(np.bincount(words.codes), np.diff(offsets))
    symbols = _encode_symbols(code_points, letter_lookup_table()[code_points])
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols > 0
        ngrams |= (prev_symbols * in_word) << _BITS * lag
    return np.bincount(ngrams, weights * (ngrams > 0), NUM_NGRAMS)


@dataclass(frozen=True)
class _Lattice:
    """The code point, symbol and arcs at each position. ``offsets`` groups positions by span."""

    points: np.ndarray
    symbols: np.ndarray
    first_arc: np.ndarray
    arc_count: np.ndarray
    offsets: np.ndarray


class Deobfuscator:
    """Deobfuscates text using a character n-gram model built from ``count_ngrams`` output."""

    def __init__(self, counts: np.ndarray) -> None:
        alphabet_size = 1 << _BITS
        probs = np.full(alphabet_size, 1 / alphabet_size)
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.reshape(-1, *[alphabet_size] * order).sum(axis=0)
            context_counts = ngram_counts.sum(axis=-1, keepdims=True)
            probs = (ngram_counts + _SMOOTHING * probs) / (context_counts + _SMOOTHING)
        self._gram_cost = np.rint(-_COST_UNITS * np.log(probs.ravel())).astype(np.int16)
        self._is_letter = letter_lookup_table()

        characters = [*map(chr, range(128)), _OTHER_SIGN, _OTHER_LETTER]
        arcs = [
            _candidate_decodings(character, run_length)
            for character in characters
            for run_length in (1, 2, 3)
        ]
        self._arc_offsets = lengths_to_offsets([len(candidates) for candidates in arcs])
        output_chars, repeats, costs = zip(
            *(arc for candidates in arcs for arc in candidates)
        )
        self._arc_point = np.array(
            [ord(character) for character in output_chars], np.uint32
        )
        self._arc_symbol = _encode_symbols(
            self._arc_point, self._is_letter[self._arc_point]
        )
        self._arc_times = np.array(repeats, np.int8)
        self._arc_cost = np.rint(_COST_UNITS * np.array(costs)).astype(np.int32)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely decoding of each text as lowercase, single-spaced words."""
        spans, offsets = _split_into_spans(texts.cast(pa.string()))
        spans = pc.dictionary_encode(spans)
        lattice = self._lattice(spans.dictionary)
        decoded = self._spell(lattice, self._best_arcs(lattice)).take(spans.indices)
        return pc.ascii_rtrim_whitespace(
            pc.binary_join(to_list_array(decoded, offsets), "")
        )

    def _lattice(self, spans: pa.Array) -> _Lattice:
        code_points, offsets = to_code_points(
            pc.utf8_lower(pc.binary_join_element_wise(spans, _END, ""))
        )
        starts = run_starts(code_points)
        run_lengths = np.diff(starts, append=len(code_points))
        code_points = code_points[starts]
        is_letter = self._is_letter[code_points]
        arc_groups = (
            3 * np.where(code_points < 128, code_points, 128 + is_letter)
            + np.minimum(run_lengths, 3)
            - 1
        )
        return _Lattice(
            code_points,
            _encode_symbols(code_points, is_letter),
            self._arc_offsets[arc_groups],
            np.diff(self._arc_offsets)[arc_groups],
            np.searchsorted(starts, offsets),
        )

    def _best_arcs(self, lattice: _Lattice) -> np.ndarray:
        """Return the arc on the Viterbi path at each position, vectorized across all spans."""
        num_positions = len(lattice.points)
        index_in_span = (
            np.arange(num_positions)
            - lattice.offsets[offsets_to_row_indices(lattice.offsets)]
        )
        is_first = index_in_span % _MAX_POSITIONS == 0
        is_last = np.append(is_first[1:], True)

        # A hypothesis consists of the next position, the last three symbols and a cumulative cost.
        position = np.flatnonzero(is_first)
        state = np.zeros(len(position), np.int32)
        cost = np.zeros(len(position), np.int32)
        active, trellis = np.arange(len(position)), []
        while len(active):
            fan_out = lattice.arc_count[position[active]]
            arc = concat_ranges(lattice.first_arc[position[active]], fan_out)
            parent = np.repeat(active, fan_out)
            position = position[parent]
            state = state[parent]
            cost = cost[parent]
            state, cost = self._follow(arc, lattice.symbols[position], state, cost)

            # Keep the lowest-cost path per position and state. All states merge at a final position.
            is_final = is_last[position]
            merge_key = position << _STATE_BITS | state * ~is_final
            order = np.argsort(merge_key << _COST_BITS | cost, kind="stable")
            best = order[run_starts(merge_key[order])]
            trellis.append(
                (
                    position[best],
                    arc[best],
                    parent[best],
                    np.flatnonzero(is_final[best]),
                )
            )
            position = position[best] + 1
            state = state[best]
            cost = cost[best]
            active = np.flatnonzero(~is_final[best])

        best_arcs = np.zeros(num_positions, np.intp)
        on_path = active
        for position, arc, parent, finished in reversed(trellis):
            on_path = np.concatenate([on_path, finished])
            best_arcs[position[on_path]] = arc[on_path]
            on_path = parent[on_path]
        return best_arcs

    def _follow(
        self, arc: np.ndarray, observed: np.ndarray, state: np.ndarray, cost: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        symbol = np.where(
            self._arc_point[arc] == ord(_ITSELF), observed, self._arc_symbol[arc]
        )
        repeats = self._arc_times[arc]
        cost = cost + self._arc_cost[arc]
        for repetition in (1, 2):
            # Consecutive word boundaries add no n-gram cost.
            emitting = np.flatnonzero((repeats >= repetition) & ((state | symbol) > 0))
            ngram = state[emitting] << _BITS | symbol[emitting]
            cost[emitting] += self._gram_cost[ngram]
            state[emitting] = (ngram & (1 << _STATE_BITS) - 1) * (symbol[emitting] > 0)
        return state, cost

    def _spell(self, lattice: _Lattice, arcs: np.ndarray) -> pa.Array:
        """Return the decoded text of each span, with a space after every word."""
        output_points = self._arc_point[arcs]
        repeats = self._arc_times[arcs]
        code_points = np.repeat(
            np.where(output_points == ord(_ITSELF), lattice.points, output_points),
            repeats,
        )
        is_break = code_points == ord(_BREAK)
        keep_mask = ~(is_break & np.roll(is_break, 1))
        span_ends = lengths_to_offsets(keep_mask)[
            lengths_to_offsets(repeats)[lattice.offsets[1:]]
        ]
        lines = (
            np.insert(code_points[keep_mask], span_ends, ord(_END))
            .tobytes()
            .decode("utf-32-le")
        )
        return pc.split_pattern(pa.array([lines]), _END).flatten()[:-1]


def _split_into_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into spans to decode: one per word or run of space-separated characters."""
    words, offsets = split_on_whitespace(texts)
    is_single_char = pc.utf8_length(pc.ascii_trim(words, "\"'(),.:;!?")).to_numpy() <= 1
    is_span_start = np.ones(len(words) + 1, bool)
    is_span_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_span_start[offsets] = True
    span_offsets = np.flatnonzero(is_span_start)
    return pc.binary_join(to_list_array(words, span_offsets), " "), np.searchsorted(
        span_offsets, offsets
    )
