"""Term features for text classifiers: words, word stems and runs of punctuation.

Stems are fixed-length word prefixes, which let a model generalize from a word to its inflections
in any language. Words are lowercased, and terms are represented as 64-bit hashes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from casecast.llm.words import (
    ALPHANUMERIC,
    WordBatch,
    make_byte_class_table,
    hash_strings,
)

_STEM_LENGTHS = range(3, 8)
_PUNCTUATION = make_byte_class_table(string.punctuation.encode())
# Term frequency saturation: a term that occurs once per this many words has strength 0.5.
_HALF_SATURATION_WORDS = 400


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the list of distinct terms in each text."""
    terms_by_type = list(_iter_terms_by_type(texts))
    vocabulary = pd.Index(
        pd.unique(np.concatenate([terms for _, _, terms in terms_by_type]))
    )
    rows, vocab_indices, _ = _count_terms(terms_by_type, vocabulary)
    return to_list_array(len(texts), rows, vocabulary.to_numpy()[vocab_indices])


def compute_term_strengths(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, ``vocabulary`` index and strength of each known term in each text.

    Strength is a saturating function of term frequency, from 0 to 1, so a single occurrence in a
    long text has little weight.
    """
    terms_by_type = list(_iter_terms_by_type(texts))
    rows, vocab_indices, counts = _count_terms(terms_by_type, pd.Index(vocabulary))
    n_words = np.bincount(terms_by_type[0][0], minlength=len(texts))
    return (
        rows,
        vocab_indices,
        counts / (counts + n_words[rows] / _HALF_SATURATION_WORDS),
    )


def to_list_array(n_rows: int, rows: np.ndarray, values: np.ndarray) -> pa.Array:
    """Group ``values`` into one list per row. The indices in ``rows`` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)), values
    )


def _iter_terms_by_type(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows, token_indices, terms)`` for each term type, starting with words.

    ``rows`` and ``token_indices`` have one entry per token. The latter indexes into ``terms``,
    which holds the term hash of each distinct token.
    """
    words = WordBatch.of(texts, ALPHANUMERIC)
    punctuation = WordBatch.of(texts, _PUNCTUATION)
    distinct_tokens, token_indices = words.vocabulary()
    lowercased = pc.utf8_lower(distinct_tokens)
    rows = words.rows()
    yield rows, token_indices, hash_strings(lowercased).view(np.int64)
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(lowercased, 0, stem_length).dictionary_encode()
        terms = hash_strings(stems.dictionary).view(np.int64) ^ stem_length
        yield rows, token_indices, terms[stems.indices.to_numpy()]
    distinct_tokens, token_indices = punctuation.vocabulary()
    yield punctuation.rows(), token_indices, hash_strings(distinct_tokens).view(
        np.int64
    )


def _count_terms(
    terms_by_type: list[tuple], vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed_keys = []
    for rows, token_indices, terms in terms_by_type:
        vocab_indices = vocabulary.get_indexer(terms)[token_indices]
        packed_keys.append(
            rows[vocab_indices >= 0] << 32 | vocab_indices[vocab_indices >= 0]
        )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts
