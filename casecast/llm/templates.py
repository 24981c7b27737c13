"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

"Ann drove 12.5 miles" and "Jo Lee drove three km" both become ``NAME drove NUMBER UNIT``. Case and
punctuation are dropped. Any capitalized word that is not a function word counts as a name, so the
first word of a sentence often does; this applies equally to a question and its duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casecast.llm.words import (
    ALPHANUMERIC,
    WordBatch,
    hash_pairs,
    hash_strings,
    splitmix64,
)

FIXED, NUMBER, NAME, UNIT = range(4)

NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen""".split()
)

# Units of length, mass, volume, time, currency, etc. A trailing "s" is ignored.
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre km cm mm
inch inches foot feet yard mile acre hectare milligram gram kilogram kg mg ounce pound ton tonne
milliliter millilitre liter litre ml cup pint quart gallon second minute hour day week month year
cent dollar euro yen rupee percent degree mph kph watt volt joule calorie byte""".split()

# Abbreviations that are units only when they follow a number.
UNIT_SYMBOLS = (
    "m ft yd mi g oz lb lbs l gal s sec min h hr hrs usd eur gbp kb mb gb".split()
)

_NON_ASCII_PUNCTUATION_PATTERN = (
    r"[\x{A0}-\x{BF}\x{D7}\x{F7}\x{2000}-\x{20CF}\x{3000}-\x{303F}\x{FEFF}]"
)


@dataclass(frozen=True)
class Tokens:
    """Token arrays for a batch of texts. A placeholder (slot) may span several words."""

    rows: np.ndarray  # row index of the text containing each token
    hashes: np.ndarray
    first_word: np.ndarray  # zero-based word index within the text
    last_word: np.ndarray
    fillers: np.ndarray  # hash of the slot's value; 0 for other tokens
    back: (
        np.ndarray
    )  # distance in tokens to the previous occurrence of the slot's value, or 0


def tokenize_texts(texts: pa.Array, function_words: list[str]) -> tuple[Tokens, Tokens]:
    """Return template tokens (with placeholders) and literal tokens (one per word)."""
    normalized = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    normalized = pc.replace_substring_regex(normalized, "([0-9])([A-Za-z])", r"\1 \2")
    words = WordBatch.of(normalized, ALPHANUMERIC)
    vocabulary, vocab_indices = words.vocabulary()
    lowercased = pc.utf8_lower(vocabulary)
    rows = words.rows()
    word_hashes = hash_strings(lowercased)[vocab_indices]
    word_positions = np.arange(len(rows)) - words.first[rows]
    no_slots = np.zeros_like(rows)
    literal_tokens = Tokens(
        rows, word_hashes, word_positions, word_positions, no_slots, no_slots
    )

    token_types = _classify_tokens(vocabulary, lowercased, function_words)[
        vocab_indices
    ]
    has_previous = word_positions > 0
    token_types[
        _is_in(lowercased, UNIT_SYMBOLS)[vocab_indices]
        & (np.roll(token_types, 1) == NUMBER)
        & has_previous
    ] = UNIT
    hashes = word_hashes.copy()
    is_unit = token_types == UNIT
    hashes[is_unit] = hash_strings(
        pc.utf8_rtrim(lowercased.take(vocab_indices[is_unit]), "s")
    )

    # "1,250.5" is one number and "Mary Ann" is one name, but "Question: Mary" is two names.
    adjacent_same_type = (
        has_previous
        & (words.starts - np.roll(words.ends, 1) == 1)
        & (token_types == np.roll(token_types, 1))
    )
    after_space = np.frombuffer(words.data, np.uint8)[words.starts - 1] == ord(" ")
    is_token_start = ~(
        adjacent_same_type
        & ((token_types == NUMBER) | (token_types == NAME) & after_space)
    )
    token_starts = np.flatnonzero(is_token_start)
    token_types = token_types[token_starts]
    hashes = np.add.reduceat(hashes, token_starts)

    slots = np.flatnonzero(token_types)
    fillers = np.zeros_like(token_starts)
    repeat_distances = np.zeros_like(token_starts)
    fillers[slots] = hashes[slots].view(np.int64)
    repeat_distances[slots] = _distances_to_previous_occurrence(
        slots, hash_pairs(rows[token_starts[slots]], hashes[slots])
    )
    hashes[slots] = splitmix64(token_types[slots])
    last_word = word_positions[np.roll(is_token_start, -1)]
    return (
        Tokens(
            rows[token_starts],
            hashes,
            word_positions[token_starts],
            last_word,
            fillers,
            repeat_distances,
        ),
        literal_tokens,
    )


def _classify_tokens(
    vocabulary: pa.Array, lowercased: pa.Array, function_words: list[str]
) -> np.ndarray:
    is_number = _to_numpy_mask(pc.utf8_is_digit(vocabulary)) | _is_in(
        lowercased, NUMBER_WORDS
    )
    is_unit = _is_in(
        lowercased, [word + suffix for word in UNIT_WORDS for suffix in ("", "s")]
    )
    is_name = _to_numpy_mask(pc.utf8_is_title(vocabulary)) & ~_is_in(
        lowercased, function_words
    )
    return np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME], FIXED).astype(
        np.int8
    )


def _distances_to_previous_occurrence(
    positions: np.ndarray, values: np.ndarray
) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    repeats = np.flatnonzero(np.diff(values[order]) == 0)
    distances = np.zeros_like(positions)
    distances[order[repeats + 1]] = (
        positions[order[repeats + 1]] - positions[order[repeats]]
    )
    return distances


def _is_in(words: pa.Array, word_list: list[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(words, pa.array(word_list, words.type)))


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
