"""Batch tokenization with a ``tokenizers`` vocabulary, encoding each distinct word only once."""

from __future__ import annotations

import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from hoopline.llm.arrays import to_list_array, lengths_to_offsets

_TEXTS_PER_CALL = 8
_WORDS_PER_TEXT = 256
# Latin-1 letters, which remain letters after normalisation, and supported trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_PROBE_TEXT = f" The  quick,\tBROWN fox.\r\n\nÜber café?! It's 3.5;\vdone:\f{_LETTERS}{_PUNCTUATION} "


class TextEncoder:
    """Batch encoder equivalent to ``tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that uses an end-of-word suffix, ignores case and drops whitespace encodes each word
    independently. In that case token ids are cached per word and only cache misses are tokenized.
    The cache is cleared once it exceeds ``cache_words`` entries. Other tokenizers encode full texts.
    """

    def __init__(self, definition: str, cache_words: int = 2_000_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_words = cache_words
        self._forget()
        vocab = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocab.values()) + 1
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        self.is_wordwise = False
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if suffix and all(re.fullmatch(r"<\S+>", content) for content in added_tokens):
            self._ends_word[
                [id_ for token, id_ in vocab.items() if token.endswith(suffix)]
            ] = True
            # Words of only a-z can skip normalisation and splitting, which take a third of the time.
            self._merges_only = Tokenizer(self._tokenizer.model)
            self._merges_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            probe = pa.array([_PROBE_TEXT])
            self.is_wordwise = self._word_by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        texts = texts.cast(pa.string())
        return self._word_by_word(texts) if self.is_wordwise else self._whole(texts)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([""]), pa.array(
            [[]], pa.list_(pa.int32())
        )

    def _whole(
        self, texts: pa.Array, tokenizer: Tokenizer | None = None
    ) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        id_chunks = []
        lengths = []
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            encodings = (tokenizer or self._tokenizer).encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            id_chunks.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            lengths += map(len, id_lists)
        return to_list_array(
            np.concatenate([np.empty(0, np.int32), *id_chunks]),
            lengths_to_offsets(lengths),
        )

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.values)
        # Lowercase and split off punctuation so "Word", "word," and "word." share a cache entry.
        unique_words = words.dictionary
        suffixes = pc.utf8_ltrim(unique_words, _LETTERS)
        is_simple = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        stems = pc.if_else(
            is_simple,
            pc.ascii_lower(pc.ascii_rtrim(unique_words, _PUNCTUATION)),
            unique_words,
        )
        segments = pc.dictionary_encode(
            pa.concat_arrays([stems, pc.if_else(is_simple, suffixes, "")])
        )
        pair_indices = pa.array(segments.indices.to_numpy().reshape(2, -1).T.ravel())
        pair_offsets = np.arange(0, len(pair_indices) + 1, 2)
        word_ids = _gather_and_concat(
            self._look_up(segments.dictionary), pair_indices, pair_offsets
        )
        return _gather_and_concat(
            word_ids, words.indices, word_lists.offsets.to_numpy()
        )

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct text segments, encoding and caching any misses."""
        if len(self._known) > self._cache_words:
            self._forget()
        # Hashing the segments and probing with the cache is cheaper than the reverse.
        matches = pc.index_in(self._known, value_set=segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        for alphabet, tokenizer in (
            (string.ascii_lowercase, self._merges_only),
            (_LETTERS, self._tokenizer),
            (None, None),
        ):
            missing = np.flatnonzero(cache_indices < 0)
            if alphabet:
                remainders = pc.utf8_ltrim(segments.take(missing), alphabet)
                missing = missing[pc.binary_length(remainders).to_numpy() == 0]
            uncached = segments.take(missing)
            ids = (
                self._in_rows(uncached, tokenizer)
                if alphabet
                else self._whole(uncached)
            )
            cache_indices[missing] = len(self._known) + np.arange(len(uncached))
            self._known = pa.concat_arrays([self._known, uncached])
            self._known_ids = pa.concat_arrays([self._known_ids, ids])
        return self._known_ids.take(cache_indices)

    def _in_rows(self, words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
        """Encode alphabetic words in space-joined batches, then split the ids at word boundaries."""
        starts = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        joined_texts = pc.binary_join(to_list_array(words, starts), " ")
        ids = self._whole(joined_texts, tokenizer).flatten().to_numpy()
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_list_array(ids, np.append(0, ends))
            if len(ends) == len(words)
            else self._whole(words)
        )


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each row of the ragged array ``indices``."""
    # Arrow gathers byte strings several times faster than lists.
    bounds = 4 * lists.offsets.to_numpy()
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(lists.values.to_numpy())]
    gathered = pa.Array.from_buffers(pa.binary(), len(lists), buffers).take(indices)
    _, bounds, data = gathered.buffers()
    bounds = np.frombuffer(bounds, np.int32, len(indices) + 1)[offsets] // 4
    return to_list_array(np.frombuffer(data or b"", np.int32, bounds[-1]), bounds)
