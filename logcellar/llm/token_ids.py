"""Token id encoding with a `tokenizers` vocabulary file, for use inside Spark tasks."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logcellar.llm.arrays import lengths_to_offsets, split_words

REMEMBERED_WORDS = 2_000_000
"""Maximum number of words in a worker's token id cache, at about 40 bytes each."""

_WORDS_PER_CALL = 256
_MARK = "~"
_ID_LISTS = pa.list_(pa.uint32())
_SPACING_PROBE = " Two  words,\n\tit's 42 (or\r\nmore) .\x0b\x0cEnd "


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids. Each
    distinct word is then encoded once and cached, which saves most of the work.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._mark_ids = self._encode_text(_MARK)
        per_word_ids = self._encode_words(_SPACING_PROBE.split()).flatten().to_pylist()
        self._drops_spacing = per_word_ids == self._encode_text(_SPACING_PROBE)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, and each text's start offset plus a final end offset."""
        if not self._drops_spacing:
            id_lists = pa.array(
                map(self._encode_text, texts.fill_null("").to_pylist()), _ID_LISTS
            )
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
        words = split_words(texts)
        id_lists = self._ids_of(words.vocabulary).take(words.codes)
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[lengths_to_offsets(words.lengths)],
        )

    def _forget(self) -> None:
        self._known: list[tuple[pa.Array, pa.Array]] = []

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word. `words` must be distinct."""
        if sum(len(cached_words) for cached_words, _ in self._known) > REMEMBERED_WORDS:
            self._forget()
        hit_indices, hit_ids = [], []
        is_new = np.ones(len(words), bool)
        for cached_words, cached_ids in self._known:
            indices = pc.index_in(cached_words, value_set=words)
            hit_indices.append(indices.drop_null().to_numpy())
            hit_ids.append(cached_ids.filter(indices.is_valid()))
            is_new[hit_indices[-1]] = False
        new_words = words.filter(is_new)
        new_ids = self._encode_words(new_words.to_pylist())
        self._remember(new_words, new_ids)
        order = np.argsort(np.concatenate([*hit_indices, np.flatnonzero(is_new)]))
        return pa.concat_arrays([*hit_ids, new_ids]).take(order)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache token ids, merging only similar-sized segments to limit their count and copying."""
        while self._known and len(self._known[-1][0]) <= 4 * len(words):
            older_words, older_ids = self._known.pop()
            words = pa.concat_arrays([older_words, words])
            ids = pa.concat_arrays([older_ids, ids])
        self._known.append((words, ids))

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> pa.Array:
        starts = range(0, len(words), _WORDS_PER_CALL)
        batches = [
            self._encode_together(words[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        return pa.concat_arrays([pa.array([], _ID_LISTS), *batches])

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode words as one delimited string, or individually if any contains the delimiter."""
        ids = np.array(self._encode_text(f" {_MARK} ".join([*words, ""])), np.uint32)
        is_delimiter = np.isin(ids, self._mark_ids)
        delimiter_indices = np.flatnonzero(is_delimiter)
        if len(delimiter_indices) != len(words):
            return pa.array(map(self._encode_text, words), _ID_LISTS)
        ends = delimiter_indices - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), ids[~is_delimiter]
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the cached encoder that is reused across tasks in a Python worker."""
    # Disable tokenizer parallelism by default: Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
