"""Words and windows of words, found for a whole batch of texts at once inside a task.

A word is a run of anything but ASCII white space, unless the caller names other bytes. A null text
has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# The arrays made from a text take some tens of times its size, so tasks take this much at a time.
_CHUNK_BYTES = 2**21
_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def make_byte_class_table(members: Iterable[int]) -> bytes:
    """A table for ``bytes.translate`` that turns these bytes into 1 and all others into 0."""
    chosen = set(members)
    return bytes(value in chosen for value in range(256))


NOT_SPACE = make_byte_class_table(
    value for value in range(256) if value not in WHITE_SPACE
)
ALPHANUMERIC = make_byte_class_table(
    value for value in range(256) if value > 127 or chr(value).isalnum()
)


@dataclass(frozen=True)
class WordBatch:
    """The words of several texts, in reading order."""

    data: bytes  # the texts in UTF-8, each followed by one space
    bounds: (
        np.ndarray
    )  # where each text starts in ``data``, and where the last one ends
    starts: np.ndarray  # per word: where it starts in ``data``
    ends: np.ndarray  # per word: where it ends
    first: (
        np.ndarray
    )  # the number of each text's first word, and the number of all words

    @classmethod
    def of(cls, texts: pa.Array, inside: bytes = NOT_SPACE) -> WordBatch:
        """Find the runs of the bytes in the class ``inside``."""
        empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
        spaced = pc.binary_join_element_wise(
            texts.cast(empty.type).fill_null(""), empty, space
        )
        bounds = np.append(0, np.cumsum(pc.binary_length(spaced).to_numpy()))
        data = spaced.buffers()[2][: bounds[-1]].to_pybytes()
        edges = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(inside), bool), prepend=False)
        )
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def count_bytes(self, members: bytes) -> np.ndarray:
        """How many bytes of a class each text has. The class must not hold the space."""
        flags = np.frombuffer(self.data.translate(members), np.uint8)
        return np.add.reduceat(flags, self.bounds[:-1], dtype=np.int64)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and each word's place among them."""
        if not len(self.starts):
            return pa.array([], pa.large_string()), self.starts
        edges = np.column_stack([self.starts, self.ends]).ravel()
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(self.data)
        )
        encoded = words_and_gaps[::2].dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        distinct, places = self.vocabulary()
        return hash_strings(distinct)[places]

    def names(self) -> np.ndarray:
        """A cheaper 64-bit hash of each word, which reads up to 16 bytes as two numbers."""
        lengths = self.ends - self.starts
        eights = np.ndarray(len(self.data) + 9, "<u8", self.data + bytes(16), strides=1)
        head = eights[self.starts] & _BYTE_MASKS.take(lengths, mode="clip")
        tail = eights[self.starts + 8] & _BYTE_MASKS.take(lengths - 8, mode="clip")
        long = np.flatnonzero(lengths > 16)
        places = map(slice, self.starts[long].tolist(), self.ends[long].tolist())
        digests = (xxhash.xxh3_64_intdigest(self.data[place]) for place in places)
        tail[long] = np.fromiter(digests, np.uint64, len(long))
        return splitmix64(hash_pairs(head, tail) + lengths.astype(np.uint64))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one onto well-mixed ones (the SplitMix64 step)."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair, of which ``right`` is a hash already."""
    return splitmix64(splitmix64(left) + right)


def hash_ngrams(
    hashes: np.ndarray, rows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``length`` words within one text: its first word's number, and its hash."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        covered += step
    starts = np.flatnonzero(rows[: len(hashes)] == rows[length - 1 :])
    return starts, hashes[starts]


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of bounded size. A longer text ends its run."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    piece = (np.cumsum(sizes) - sizes) // _CHUNK_BYTES
    cuts = [*np.flatnonzero(np.diff(piece, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(cuts))


def apply_text_udf(
    work: Callable[[pa.Array], pa.Array], returns: str, text: Column | str = "text"
) -> Column:
    """A column with one value per text, which ``work`` computes for many texts at a time."""

    def in_pieces(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [work(texts[piece]) for piece in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(in_pieces, returns)(F.make_valid_utf8(text))


def flat_map_texts(
    rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Any number of rows per ``text``, which ``work`` makes from many input rows at a time."""

    def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in iter_chunk_slices(batch["text"]):
                yield work(batch[piece])

    return rows.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        in_pieces, schema
    )


def word_count(text: Column | str = "text") -> Column:
    """The number of words in a text."""
    return apply_text_udf(
        lambda texts: pa.array(WordBatch.of(texts).counts()), "long", text
    )
