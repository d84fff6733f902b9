"""An adaptive context-mixing range coder for token ids.

Ids are encoded in blocks. Each block starts from an empty model and has its own checksum, so it can
be verified and decoded independently. The next id's probability is a weighted sum of

* order 0: the frequency of each id in the block,
* order 1: the id that most recently followed the previous id,
* order 2: the id that most recently followed the previous two ids,

plus an escape that encodes an unseen id as a literal. The weights track how often each of the four
was the highest-order correct predictor. They are conditioned on the *prediction state*: whether
order 2 has a prediction and whether order 1 agrees. The model is updated after every stride of ids.
It uses only integer arithmetic, so decoding is deterministic across machines.

A previously seen id is represented by its *symbol*: 1 plus the counts of all ids that first
appeared before it. A symbol therefore doubles as its id's cumulative count, which saves a lookup.
A new id starts with a count of 1. Counts are recomputed a few times per block, which renumbers the
symbols; the context tables are then rebuilt from the most recent ids.

Coding is sequential within a block, so it is vectorized across blocks, one per array *lane*.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from hoopline.llm.arrays import lengths_to_offsets

BLOCK_IDS = 4096
MAX_VOCABULARY = 1 << 24

_STRIDE = 64
# The decoder must use the same values, so changing them requires a new token file format version.
_RECOUNT_AT = (64, 256, 1024, 2048)
_RECALLED_IDS = 384
_ROW_WIDTH = BLOCK_IDS + 2
# Order-2 contexts (symbol pairs) are hashed into this many buckets.
_CONTEXTS, _CONTEXT_MULTIPLIER = 4096, 2531
_NUM_PREDICTION_STATES = 4
# Whole-block operations process this many lanes at a time so the data stays in the CPU cache.
_LANES_IN_CACHE = 16
# The encoder uses about 100 kB per lane, and more lanes than this give little speedup.
_MAX_ENCODER_LANES = 2048

# Probabilities are scaled to 2 ** 28. Renormalizing by 32-bit shifts keeps the range between
# 2 ** 30 and 2 ** 62.
_TOTAL_BITS = 28
_NARROW, _FULL = 1 << 30, 1 << 62


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextPredictions(NamedTuple):
    """Table indices and predicted symbols of both contexts, and the resulting prediction state."""

    context_1: np.ndarray
    context_2: np.ndarray
    guess_1: np.ndarray
    guess_2: np.ndarray
    situation: np.ndarray


class _MixtureWeights(NamedTuple):
    """Probability mass assigned to each escaped id, each order-0 count and the two predictions."""

    per_id: np.ndarray
    per_count: np.ndarray
    guess_1: np.ndarray
    guess_2: np.ndarray


def _at(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` using NumPy's fastest indexing method."""
    return table.take(indices, mode="wrap")


class _ContextMixer:
    """Probability model for all lanes. Arguments have shape ``(lanes,)`` or ``(steps, lanes)``."""

    def __init__(self, lanes: int, vocab_size: int) -> None:
        self._vocabulary = vocab_size
        self._rows_1 = np.arange(lanes) * _ROW_WIDTH
        self._rows_2 = np.arange(lanes) * _CONTEXTS
        self._first_situation = np.arange(lanes) * _NUM_PREDICTION_STATES
        self._after_one = np.zeros(lanes * _ROW_WIDTH, np.int16)
        self._after_two = np.zeros(lanes * _CONTEXTS, np.int16)
        # Hit counts, with one row each for the escape and orders 0, 1 and 2. All start out equal.
        self._tallies = np.ones((4, lanes * _NUM_PREDICTION_STATES), np.int32)

    def recall(self, symbols: np.ndarray) -> None:
        """Reset the context tables and rebuild them from consecutive symbols."""
        self._after_one.fill(0)
        self._after_two.fill(0)
        self._note(*self._contexts(symbols[:-2], symbols[1:-1]), symbols[2:])

    def _contexts(
        self, second_last: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bucket = (second_last * _CONTEXT_MULTIPLIER + last) & _CONTEXTS - 1
        return self._rows_1 + last, self._rows_2 + bucket

    def _note(
        self, context_1: np.ndarray, context_2: np.ndarray, symbols: np.ndarray
    ) -> None:
        self._after_one[context_1.ravel()] = symbols.ravel()
        self._after_two[context_2.ravel()] = symbols.ravel()

    def weigh(self) -> None:
        """Recompute the mixture weights for the next stride."""
        mass = (1 << _TOTAL_BITS) - self._vocabulary
        escape, *orders = self._tallies * (
            mass // self._tallies.sum(axis=0, dtype=np.int32)
        )
        self._weights = (1 + escape // self._vocabulary, *orders)

    def predict(
        self, second_last: np.ndarray, last: np.ndarray, next_symbol: np.ndarray
    ) -> tuple[_ContextPredictions, _MixtureWeights]:
        """Return the predictions and mixture weights given the previous two symbols.

        ``next_symbol`` is the symbol that an unseen id would be assigned.
        """
        context_1, context_2 = self._contexts(second_last, last)
        pred_1 = _at(self._after_one, context_1)
        pred_2 = _at(self._after_two, context_2)
        agree = (pred_1 == pred_2).view(np.int8)
        state = self._first_situation + (
            agree + agree + pred_2.astype(bool).view(np.int8)
        )
        per_id, order_0, order_1, order_2 = [
            _at(weight, state) for weight in self._weights
        ]
        weights = _MixtureWeights(per_id, order_0 // next_symbol, order_1, order_2)
        return _ContextPredictions(context_1, context_2, pred_1, pred_2, state), weights

    def interval(
        self,
        preds: _ContextPredictions,
        weights: _MixtureWeights,
        symbols: np.ndarray,
        counts: np.ndarray,
        is_new: np.ndarray,
        ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's interval. Escapes precede all symbols."""
        start = weights.per_id * self._vocabulary + weights.per_count * symbols
        width = weights.per_count * counts
        for pred, weight in zip(preds[2:4], weights[2:]):
            start += weight * (pred < symbols)
            width += weight * (pred == symbols)
        is_new = is_new.astype(np.int32)
        start += is_new * (weights.per_id * ids - start)
        return start, width + is_new * (weights.per_id - width)

    def locate(
        self, preds: _ContextPredictions, weights: _MixtureWeights, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative count for each target value, and whether it is an escape."""
        target = target - weights.per_id * self._vocabulary
        # A prediction's weight sits at the start of its symbol's interval. Subtracting both
        # weights leaves only the order-0 counts.
        order_2_first = preds.guess_2 < preds.guess_1
        order_0_mass = np.maximum(target, np.zeros_like(target))
        for pred, weight, preceding_weight in (
            (preds.guess_1, weights.guess_1, weights.guess_2 * order_2_first),
            (preds.guess_2, weights.guess_2, weights.guess_1 * ~order_2_first),
        ):
            start = weights.per_count * pred + preceding_weight
            order_0_mass -= np.minimum(np.maximum(target, start) - start, weight)
        return order_0_mass // weights.per_count, target < 0

    def learn(
        self, preds: _ContextPredictions, symbols: np.ndarray, is_new: np.ndarray
    ) -> None:
        """Update the hit counts and context tables from a stride of symbols and predictions."""
        best = np.maximum(
            (~is_new).view(np.int8), (preds.guess_1 == symbols).view(np.int8) * 2
        )
        best = np.maximum(best, (preds.guess_2 == symbols).view(np.int8) * 3)
        bins = best * np.int32(self._tallies.shape[1]) + preds.situation
        self._tallies += np.bincount(
            bins.ravel(), minlength=self._tallies.size
        ).reshape(4, -1)
        self._note(preds.context_1, preds.context_2, symbols)


class _RangeEncoder:
    """Range encoder with one range per lane.

    Each row of the word buffer holds what was added to ``low`` between two renormalizations.
    """

    def __init__(self, lanes: int, steps: int) -> None:
        self._lanes = lanes
        self._words = np.zeros((steps + 2) * lanes, np.int64)
        self._cursor = np.arange(lanes) + lanes
        self._low = np.zeros(lanes, np.int64)
        self._size = np.full(lanes, _FULL)

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._size >>= _TOTAL_BITS
        self._low += self._size * start
        self._size *= width
        to_shift = (self._size < _NARROW).nonzero()[0]
        cursor = _at(self._cursor, to_shift)
        self._words[cursor], self._cursor[to_shift] = (
            _at(self._low, to_shift),
            cursor + self._lanes,
        )
        self._low[to_shift], self._size[to_shift] = 0, _at(self._size, to_shift) << 32

    def finish(self) -> list[bytes]:
        """Flush the encoder, propagate carries and return each lane's encoded bytes."""
        self._words[self._cursor] = self._low
        lengths = self._cursor // self._lanes + 1
        words = self._words.reshape(-1, self._lanes)[: lengths.max()]
        for row in range(len(words) - 1, 0, -1):
            words[row - 1] += words[row] >> 32
        by_lane = words.T.astype("<u4", "C")
        return [
            lane_words[:length].tobytes()
            for lane_words, length in zip(by_lane, lengths)
        ]


class _RangeDecoder:
    """Decodes ``_RangeEncoder`` output from blocks that each start with a 32-bit checksum."""

    def __init__(self, blocks: Sequence[bytes]) -> None:
        self._words = np.frombuffer(b"".join(blocks), "<u4")
        starts = lengths_to_offsets([len(block) // 4 for block in blocks])[:-1] + 1
        self._code = (
            self._words[starts].astype(np.int64) << 32 | self._words[starts + 1]
        )
        self._cursor = starts + 2
        self._size = np.full(len(blocks), _FULL)

    def point(self) -> np.ndarray:
        """Return each lane's code scaled to a cumulative probability. Call ``narrow`` next."""
        self._size >>= _TOTAL_BITS
        return (self._code.view(np.uint64) // self._size.view(np.uint64)).astype(
            np.int32
        )

    def narrow(self, start: np.ndarray, width: np.ndarray) -> None:
        self._code -= self._size * start
        self._size *= width
        to_shift = (self._size < _NARROW).nonzero()[0]
        cursor = _at(self._cursor, to_shift)
        self._code[to_shift] = _at(self._code, to_shift) << 32 | _at(
            self._words, cursor
        )
        self._cursor[to_shift], self._size[to_shift] = (
            cursor + 1,
            _at(self._size, to_shift) << 32,
        )


def _epoch_ranges(num_ids: int) -> list[tuple[int, int]]:
    """Return the step ranges between recounts for the longest block, padded to whole strides."""
    steps = -(-min(num_ids, BLOCK_IDS) // _STRIDE) * _STRIDE
    return list(pairwise([0, *(step for step in _RECOUNT_AT if step < steps), steps]))


def _lane_groups(lanes: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield cache-sized slices of lanes, with each lane's row offset in a per-group table."""
    for start in range(0, lanes, _LANES_IN_CACHE):
        group = slice(start, min(start + _LANES_IN_CACHE, lanes))
        yield group, np.arange(group.stop - start)[:, None] * _ROW_WIDTH


def _recount_symbols(indices: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return lookup tables of the count and new symbol for each flat table index.

    Each lane's indices must fall within the first ``width`` entries of its row.
    """
    counts = np.bincount(indices.ravel(), minlength=len(indices) * _ROW_WIDTH).astype(
        np.int16
    )
    symbols = np.ones((len(indices), _ROW_WIDTH), np.int16)
    symbols[:, 1 : width + 1] += np.cumsum(
        counts.reshape(-1, _ROW_WIDTH)[:, :width], 1, np.int16
    )
    return counts, symbols.ravel()


def _number_by_first_appearance(blocks: np.ndarray, vocab_size: int) -> np.ndarray:
    ranks = np.empty(blocks.shape, np.int16)
    positions = np.arange(blocks.shape[1])
    first_pos_by_id = np.empty(vocab_size, np.intp)
    for lane, block in enumerate(blocks):
        block = block.astype(np.intp)
        first_pos_by_id[block[::-1]] = positions[::-1]
        first_positions = _at(first_pos_by_id, block)
        ranks[lane] = _at(
            np.cumsum(first_positions == positions, dtype=np.int16), first_positions
        )
    return ranks


def _get_epoch_symbols(
    ranks: np.ndarray, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an epoch's symbols and counts, one row per step.

    Both arrays are prefixed with two rows of zeros and the steps used to rebuild the contexts.
    """
    steps = slice(max(start - _RECALLED_IDS, 0), stop)
    symbols, counts = np.zeros((2, stop - steps.start + 2, len(ranks)), np.int16)
    for group, row_offsets in _lane_groups(len(ranks)):
        group_ranks = ranks[group, steps]
        num_seen = ranks[group, :start].max(axis=1, initial=0, keepdims=True)
        count_table, symbol_table = _recount_symbols(
            row_offsets + ranks[group, :start], start + 1
        )
        # Ids first seen after the recount get consecutive symbols following the counted ids.
        clamped = np.minimum(group_ranks, num_seen + 1)
        indices = row_offsets + clamped
        symbols[2:, group] = (_at(symbol_table, indices) + (group_ranks - clamped)).T
        counts[2:, group] = (_at(count_table, indices) + (group_ranks > num_seen)).T
    return symbols, counts


def encode_blocks(ids: np.ndarray, vocab_size: int) -> list[bytes]:
    """Encode ids in ``[0, vocab_size)`` as blocks of up to ``BLOCK_IDS`` ids.

    Each block is a CRC-32 followed by 32-bit words.
    """
    if len(ids) == 0:
        return []
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"ids must lie below the vocabulary size, at most {MAX_VOCABULARY}"
        )
    starts = range(0, len(ids), BLOCK_IDS)
    epochs = _epoch_ranges(len(ids))
    batches = np.array_split(starts, -(-len(starts) // _MAX_ENCODER_LANES))
    encoded = (
        _encode(ids[batch[0] : batch[-1] + BLOCK_IDS], epochs, vocab_size)
        for batch in batches
    )
    return [
        zlib.crc32(data).to_bytes(4, "little") + data
        for data in chain.from_iterable(encoded)
    ]


def _encode(
    ids: np.ndarray, epochs: list[tuple[int, int]], vocab_size: int
) -> list[bytes]:
    lanes = -(-len(ids) // BLOCK_IDS)
    blocks = np.pad(ids, (0, lanes * epochs[-1][1] - len(ids))).reshape(lanes, -1)
    ranks = _number_by_first_appearance(blocks, vocab_size)
    mixer = _ContextMixer(lanes, vocab_size)
    encoder = _RangeEncoder(*blocks.shape)
    for start, stop in epochs:
        symbols, counts = _get_epoch_symbols(ranks, start, stop)
        mixer.recall(symbols[: start - stop])
        symbols = symbols[start - stop - 2 :]
        counts = counts[start - stop :]
        next_symbol = np.full(lanes, start + 1, np.int16)
        for step in range(0, stop - start, _STRIDE):
            stride = slice(step, step + _STRIDE)
            stride_symbols = symbols[2:][stride]
            next_symbols = np.empty((_STRIDE, lanes), np.int16)
            mixer.weigh()
            for row, symbol in enumerate(stride_symbols):
                next_symbols[row] = next_symbol
                next_symbol += symbol == next_symbol
            is_new = stride_symbols == next_symbols
            preds, weights = mixer.predict(
                symbols[stride], symbols[1:][stride], next_symbols
            )
            literals = blocks[:, start:][:, stride].copy().T.astype(np.int32, "C")
            intervals = mixer.interval(
                preds, weights, stride_symbols, counts[stride], is_new, literals
            )
            mixer.learn(preds, stride_symbols, is_new)
            for interval_start, width in zip(*intervals):
                encoder.narrow(interval_start, width)
    return encoder.finish()


class _SymbolTable:
    """The decoder's per-lane symbol lookup tables and the ``ids`` decoded so far."""

    def __init__(
        self, lanes: int, history_len: int, steps: int, vocab_size: int
    ) -> None:
        self.ids = np.empty((lanes, steps), np.min_scalar_type(vocab_size))
        self._id_of = np.zeros((lanes, _ROW_WIDTH), self.ids.dtype)
        self._history = np.empty((lanes, history_len), np.int16)
        # Maps each cumulative count to the symbol whose range contains it and that symbol's count.
        self._owners = np.ones((lanes, history_len + 2, 2), np.int16)
        self._owner_pairs = self._owners.view(np.int32)
        self._owner_rows = np.arange(lanes) * (history_len + 2)
        self._id_rows = np.arange(lanes) * _ROW_WIDTH

    def recount(self, steps: int) -> np.ndarray:
        """Recount and renumber the symbols of the first ``steps`` steps; return the most recent."""
        for group, row_offsets in _lane_groups(len(self.ids) if steps else 0):
            history = self._history[group, :steps]
            count_table, symbol_table = _recount_symbols(
                row_offsets + history, steps + 1
            )
            history[:] = _at(symbol_table, row_offsets + history)
            self._id_of[group].ravel()[row_offsets + history] = self.ids[group, :steps]
            present = np.flatnonzero(count_table > 0)
            indices = np.repeat(present, count_table[present]).reshape(-1, steps)
            self._owners[group, 1 : steps + 1, 0] = _at(symbol_table, indices)
            self._owners[group, 1 : steps + 1, 1] = _at(count_table, indices)
        self._first_uncounted = np.full(len(self.ids), steps + 1, np.int16)
        self._owners[:, steps + 1, 0] = self._first_uncounted
        return self._history[:, :steps].T[-_RECALLED_IDS:]

    def owner(self, cum_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the symbol and its count for each cumulative count.

        Symbols added since the last recount have a count of 1.
        """
        clamped = np.minimum(cum_counts, self._first_uncounted)
        pairs = _at(self._owner_pairs, self._owner_rows + clamped).view(np.int16)
        return pairs[::2] + (cum_counts - clamped), pairs[1::2]

    def introduce(
        self, symbols: np.ndarray, is_new: np.ndarray, ids: np.ndarray
    ) -> None:
        """Record the token id of each new symbol in a stride."""
        new_indices = np.flatnonzero(is_new)
        self._id_of.ravel()[_at(self._id_rows + symbols, new_indices)] = _at(
            ids, new_indices
        )

    def spell(self, symbols: np.ndarray, start: int) -> None:
        """Map symbols from step ``start`` onward to ids. Call before a recount renumbers them."""
        steps = slice(start, start + len(symbols))
        for group, row_offsets in _lane_groups(len(self.ids)):
            group_symbols = symbols.T[group].copy()
            self.ids[group, steps] = _at(
                self._id_of[group], row_offsets + group_symbols
            )
            if steps.stop <= self._history.shape[1]:
                self._history[group, steps] = group_symbols


def decode_blocks(blocks: Sequence[bytes], num_ids: int, vocab_size: int) -> np.ndarray:
    """Decode ``num_ids`` ids from consecutive blocks.

    Raises ``CorruptBlockError`` if a block fails checksum validation.
    """
    for block_idx, block in enumerate(blocks):
        if len(block) < 12 or zlib.crc32(block[4:]).to_bytes(4, "little") != block[:4]:
            raise CorruptBlockError(f"Block {block_idx} does not match its checksum")
    lanes = len(blocks)
    epochs = _epoch_ranges(num_ids)
    mixer = _ContextMixer(lanes, vocab_size)
    decoder = _RangeDecoder(blocks)
    symbol_table = _SymbolTable(lanes, *epochs[-1], vocab_size)
    for start, stop in epochs:
        symbols = np.pad(
            symbol_table.recount(start).copy(), [(2, stop - start), (0, 0)]
        )
        mixer.recall(symbols[: start - stop])
        symbols = symbols[start - stop - 2 :]
        next_symbol = np.full(lanes, start + 1, np.int16)
        for stride_start in range(0, stop - start, _STRIDE):
            mixer.weigh()
            step_results = []
            for step in range(stride_start, stride_start + _STRIDE):
                preds, weights = mixer.predict(
                    symbols[step], symbols[step + 1], next_symbol
                )
                target = decoder.point()
                cum_count, is_new = mixer.locate(preds, weights, target)
                symbol, counts = symbol_table.owner(
                    cum_count.astype(np.int16) + is_new * next_symbol
                )
                next_symbol += is_new
                symbols[step + 2], literals = symbol, target // weights.per_id
                decoder.narrow(
                    *mixer.interval(preds, weights, symbol, counts, is_new, literals)
                )
                step_results.append((*preds, is_new, literals))
            *preds, is_new, literals = map(np.array, zip(*step_results))
            stride_symbols = symbols[stride_start + 2 : stride_start + 2 + _STRIDE]
            mixer.learn(_ContextPredictions(*preds), stride_symbols, is_new)
            symbol_table.introduce(stride_symbols, is_new, literals)
        symbol_table.spell(symbols[2:], start)
    return symbol_table.ids.ravel()[:num_ids]
