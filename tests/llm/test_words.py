"""Test batch tokenization against a regex-based reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from casecast.llm.words import WordBatch, iter_chunk_slices, hash_ngrams
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("ab é\u00a0\t\n\x0b\x0c\r\x1c", max_size=30), min_size=1
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenizes_on_whitespace(texts):
    batch = WordBatch.of(pa.array(["skipped", *texts], pa.string())[1:])
    vocabulary, indices = batch.vocabulary()
    assert batch.counts().tolist() == [len(words_of(text)) for text in texts]
    assert vocabulary.take(indices).to_pylist() == [
        word for text in texts for word in words_of(text)
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    batch = WordBatch.of(pa.array(texts, pa.string()))
    _, hashes = hash_ngrams(batch.hashes(), batch.rows(), ngram_size)
    tokenized = map(words_of, texts)
    expected = [
        tuple(words[start : start + ngram_size])
        for words in tokenized
        for start in range(len(words) - ngram_size + 1)
    ]
    assert len(hashes) == len(expected)
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_chunk_slices_cover_each_row_once():
    texts = pa.array(
        ["x" * size for size in (10, 5_000_000, 0, 1_500_000, 1_500_000, 3)]
    )
    chunks = list(iter_chunk_slices(texts))
    assert len(chunks) > 2
    assert np.concatenate([np.arange(6)[chunk] for chunk in chunks]).tolist() == list(
        range(6)
    )
