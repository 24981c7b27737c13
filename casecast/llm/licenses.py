"""Licence detection by matching digests of canonicalised text.

Copies of a licence are rarely byte-identical. Canonicalisation removes differences with no legal
meaning: case, whitespace, punctuation, comment markers, list numbers, copyright lines and spelling
variants. The digest of the canonical form is the join key against a catalogue of known texts.

A known text must match in full, either a whole document or a segment of consecutive whole lines,
such as a source file header. A licence with one word changed therefore does not match the original,
and a sentence that merely mentions a licence is not a notice. Hashing every segment would be too
expensive, so a fixed-size broadcast prefilter selects those with a known text's prefix and length.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.llm.known_licenses import ALL_RIGHTS_RESERVED, iter_license_texts
from casecast.llm.words import apply_text_udf
from casecast.operators.skew import lookup_join
from casecast.workspace import materialize

# Equivalent spellings, based on the SPDX matching guidelines. Variants that differ only in spaces
# or hyphens, such as "sub-license", need no entry.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
    "&": "and",
}

_PREFILTER_CELLS = 2**22
_PREFIX_BYTES = 24

_RIGHTS_RESERVED_TEXT = "allrightsreserved"
_COPYRIGHT_OWNER_PATTERN = re.compile(r"copyright(\n*)owner")
_WORD_PATTERN = re.compile(r"[^\W_]+|&")
_LIST_NUMBER_PATTERN = re.compile(r"\W*(?:\d\d?|[a-z]|[ivx]{1,4})[.)]\s+(?![\s\d])")
# Require a year or symbol so that wrapped lines such as "copyright notice and ..." are not dropped.
_COPYRIGHT_LINE_PATTERN = re.compile(
    r"[^\w©]*(?:©|c\)\s*\d{4}|copyright[\s:]*(?:©|\(c\)|\d{4}|[<\[{]))"
)
_SEGMENT_TYPE = pa.struct(
    {"line": pa.int32(), "n_lines": pa.int32(), "digest": pa.binary()}
)


def canonical_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 digest of the text's canonical form, or null if that form is empty."""

    def digest_batch(texts: pa.Array) -> pa.Array:
        canonical_texts = (
            _join_lines(_canonicalize_lines(raw_text)) for raw_text in texts.to_pylist()
        )
        return pa.array(map(_compute_digest, canonical_texts), pa.binary())

    return apply_text_udf(digest_batch, "binary", text)


def load_default_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in licence texts and notices as ``license_id`` and ``text`` columns."""
    license_ids, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license_id": license_ids, "text": texts}))


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one ``<license_id>.txt`` file per licence."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(directory, wholetext=True).select(
        license_id, F.col("value").alias("text")
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return the sorted ``licenses``, their ``matches`` and the text ``digest`` per ``doc_id``.

    Each match has a 1-based start ``line``, ``n_lines`` and ``licenses``, which has several entries
    if ``catalog`` maps one text to several identifiers. Matches are nested when one known text
    contains another. Only the outer match contributes to the document's ``licenses``, because, for
    example, the sample header in the GPL is not a grant. ``is_license`` is true if the whole
    document is a known text. "All rights reserved" is listed only if no licence is granted.

    Null and empty texts have no digest and no licences. Long texts are not truncated. Rows with a
    duplicate or null ``doc_id`` are merged into one row with all their matches and their minimum
    digest. Catalogue rows are deduplicated, and those with null or empty text are ignored.
    """
    catalog = load_default_catalog(docs.sparkSession) if catalog is None else catalog
    known_digests = catalog.select(
        "license_id", canonical_digest().alias("digest")
    ).dropna()
    known_digests = known_digests.groupBy("digest").agg(
        F.array_sort(F.collect_set("license_id")).alias("licenses")
    )

    prefilter = docs.sparkSession.sparkContext.broadcast(_PrefixFilter.of(catalog))

    def extract_segments(texts: pa.Array) -> pa.Array:
        candidates = [
            list(_iter_candidate_segments(text, prefilter.value))
            for text in texts.to_pylist()
        ]
        return pa.array(candidates, pa.list_(_SEGMENT_TYPE))

    segments = apply_text_udf(
        extract_segments, "array<struct<line: int, n_lines: int, digest: binary>>"
    )
    segments = docs.select("doc_id", F.posexplode(segments).alias("number", "unit"))
    segments = segments.select(
        "doc_id", (F.col("number") == 0).alias("whole"), "unit.*"
    )
    joined = lookup_join(
        segments, materialize(known_digests, "catalog"), ["digest"], ["doc_id", "line"]
    )

    is_full_text = F.col("whole")
    is_match = F.col("licenses").isNotNull()
    doc_matches = (
        joined.filter(is_full_text | is_match)
        .groupBy("doc_id")
        .agg(
            F.array_sort(
                F.collect_set(F.when(is_match, F.struct("line", "n_lines", "licenses")))
            ).alias("matches"),
            F.bool_or(is_full_text & is_match).alias("is_license"),
            F.lower(F.hex(F.min(F.when(is_full_text, F.col("digest"))))).alias(
                "digest"
            ),
        )
    )
    matched_ids = F.array_sort(
        F.array_distinct(F.flatten(_drop_nested_matches("matches")["licenses"]))
    )
    granted_ids = F.array_remove(matched_ids, ALL_RIGHTS_RESERVED)
    licenses = F.when(F.size(granted_ids) > 0, granted_ids).otherwise(matched_ids)
    return doc_matches.select(
        "doc_id", licenses.alias("licenses"), "is_license", "matches", "digest"
    )


def _drop_nested_matches(matches: str) -> Column:
    """Return the matches that are not contained in a longer match."""

    def contains(outer: Column, inner: Column) -> Column:
        extra_lines = outer["n_lines"] - inner["n_lines"]
        return (extra_lines > 0) & (inner["line"] - outer["line"]).between(
            0, extra_lines
        )

    return F.filter(
        matches, lambda inner: ~F.exists(matches, lambda outer: contains(outer, inner))
    )


@dataclass(frozen=True)
class _PrefixFilter:
    """Bloom-style filter with two cells set per known text: its prefix, and prefix plus length."""

    cells: bytes
    longest: int

    @classmethod
    def of(cls, catalog: DataFrame) -> _PrefixFilter:
        def compute_signatures(texts: pa.Array) -> pa.Array:
            canonical_texts = [
                _join_lines(_canonicalize_lines(text)) for text in texts.to_pylist()
            ]
            cells = [
                [_hash_to_cell(text[:_PREFIX_BYTES], n) for n in (0, len(text))]
                for text in canonical_texts
            ]
            return pa.StructArray.from_arrays(
                [cells, list(map(len, canonical_texts))], ["cells", "length"]
            )

        signatures = catalog.select(
            apply_text_udf(compute_signatures, "cells array<long>, length long")
        )
        cell_lengths = signatures.toDF("text").select(
            F.explode("text.cells").alias("cell"), "text.length"
        )
        occupied_cells = (
            cell_lengths.groupBy("cell").agg(F.max("length").alias("length")).toArrow()
        )
        cells = np.zeros(_PREFILTER_CELLS, bool)
        cells[occupied_cells["cell"].to_numpy()] = True
        return cls(
            cells.tobytes(), int(occupied_cells["length"].to_numpy().max(initial=0))
        )

    def runs(self, lines: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
        """Yield ``(first_line, last_line, text)`` per candidate segment, with no false negatives."""
        text = b"".join(lines)
        offsets = list(accumulate(map(len, lines), initial=0))
        for first_line, start in enumerate(offsets[:-1]):
            prefix = text[start : start + _PREFIX_BYTES]
            max_length = (
                self.longest if self.cells[_hash_to_cell(prefix, 0)] else _PREFIX_BYTES
            )
            for last_line in range(first_line, len(lines)):
                length = offsets[last_line + 1] - start
                if length > max_length:
                    break
                if self.cells[_hash_to_cell(prefix[:length], length)]:
                    yield first_line, last_line, text[start : start + length]


def _hash_to_cell(prefix: bytes, length: int) -> int:
    return zlib.crc32(prefix, length) % _PREFILTER_CELLS


def _iter_candidate_segments(
    text: str | None, prefilter: _PrefixFilter
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield ``(line, n_lines, digest)`` for the full text, then for each candidate segment."""
    lines = _canonicalize_lines(text)
    full_text = _join_lines(lines)
    yield 1, len(lines), _compute_digest(full_text)

    line_numbers, content_lines = [], []
    for line_number, line in enumerate(lines, 1):
        if line == _RIGHTS_RESERVED_TEXT:
            yield line_number, 1, _compute_digest(line.encode())
        elif line:
            line_numbers.append(line_number)
            content_lines.append(line.encode())
    for first, last, segment in prefilter.runs(content_lines):
        if len(segment) < len(full_text):
            yield line_numbers[first], line_numbers[last] - line_numbers[
                first
            ] + 1, _compute_digest(segment)


def _canonicalize_lines(text: str | None) -> list[str]:
    normalized = unicodedata.normalize("NFKC", text or "").casefold()
    canonical = "\n".join(map(_canonicalize_line, normalized.split("\n")))
    return _COPYRIGHT_OWNER_PATTERN.sub(r"copyright\1holder", canonical).split("\n")


def _canonicalize_line(line: str) -> str:
    if _COPYRIGHT_LINE_PATTERN.match(line):
        return _RIGHTS_RESERVED_TEXT if "all rights reserved" in line else ""
    list_marker = _LIST_NUMBER_PATTERN.match(line)
    words = _WORD_PATTERN.findall(line, list_marker.end() if list_marker else 0)
    return "".join(map(EQUIVALENT_WORDS.get, words, words))


def _join_lines(lines: list[str]) -> bytes:
    """Concatenate canonical lines into bytes.

    "All rights reserved" is part of the copyright line, so it is dropped unless it is the only text.
    """
    return (
        "".join(line for line in lines if line != _RIGHTS_RESERVED_TEXT) or max(lines)
    ).encode()


def _compute_digest(canonical: bytes) -> bytes | None:
    return hashlib.sha256(canonical).digest() if canonical else None
