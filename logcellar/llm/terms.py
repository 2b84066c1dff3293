"""Sparse counts of the terms in texts, for use inside tasks.

A term is a lower-cased run of letters and digits, or its beginning followed by `-`. Beginnings let
a model carry over what it knows of a word to forms of it that it has never seen.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logcellar.llm.arrays import lengths_to_offsets, concat_ranges, split_words

STEM_LENGTHS = range(3, 8)


class TermCounts(NamedTuple):
    """Text `rows[i]` holds `terms[columns[i]]` `counts[i]` times; text r has `n_words[r]` words."""

    terms: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


def count_terms(texts: pa.Array, terms: pa.Array | None = None) -> TermCounts:
    """Count the given terms, by default all, in rising order of text and term."""
    words = split_words(texts)
    found, word_of_term = _extract_terms(words.vocabulary)
    terms = found.unique() if terms is None else terms
    columns = pc.index_in(found, value_set=terms)
    word_of_term = word_of_term[columns.is_valid().to_numpy(False)]
    columns = columns.drop_null().to_numpy()[np.argsort(word_of_term, kind="stable")]
    terms_per_word = np.bincount(word_of_term, minlength=len(words.vocabulary))

    hits = np.flatnonzero(terms_per_word[words.codes])
    hit_words = words.codes[hits]
    hit_rows = (
        np.searchsorted(lengths_to_offsets(words.lengths), hits, side="right") - 1
    )
    n_terms = terms_per_word[hit_words]
    hit_columns = columns[
        concat_ranges(lengths_to_offsets(terms_per_word)[hit_words], n_terms)
    ]
    cells = np.repeat(hit_rows, n_terms) * len(terms) + hit_columns
    cells, counts = np.unique(cells, return_counts=True)
    return TermCounts(
        terms, *np.divmod(cells, max(len(terms), 1)), counts, words.lengths
    )


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """List the terms of some words, and the word that each came from."""
    pieces = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    runs = pieces.flatten()
    origins = pc.list_parent_indices(pieces).to_numpy()
    lengths = pc.utf8_length(runs).to_numpy()
    terms = [runs.filter(lengths > 0)]
    term_origins = [origins[lengths > 0]]
    for length in STEM_LENGTHS:
        longer = lengths > length
        terms.append(pc.utf8_replace_slice(runs.filter(longer), length, 2**31 - 1, "-"))
        term_origins.append(origins[longer])
    return pa.concat_arrays(terms), np.concatenate(term_origins)
