"""Test the separator scan on token files with known document lengths."""

import random

import numpy as np
import pytest

from casecast.llm.token_files import read_document_lengths, summarize_token_files

# In little-endian this is 01 02, which also occurs unaligned across adjacent 0x0100 and 0x0002.
END_TOKEN_ID = 0x0201


def make_tokens(lengths):
    return [
        token
        for length in lengths
        for token in [*([0x0100, 0x0002] * length)[:length], END_TOKEN_ID]
    ]


@pytest.mark.parametrize(("token_type", "block_tokens"), [("<u2", 7), (">u4", 1_000)])
def test_documents_are_merged_across_block_boundaries(
    spark, tmp_path, either_limits, token_type, block_tokens
):
    rng = random.Random(0)
    lengths_by_file = {
        "a.bin": [0, 0, 6, 7, 13, 5_000, *(rng.randrange(30) for _ in range(100))],
        "sub folder/100%.bin": [6, 6, 6],
    }
    (tmp_path / "sub folder").mkdir()
    for name, lengths in lengths_by_file.items():
        np.array(make_tokens(lengths), token_type).tofile(tmp_path / name)
    lengths_df = read_document_lengths(
        spark, str(tmp_path), [END_TOKEN_ID], token_type, block_tokens=block_tokens
    )
    assert sorted(map(tuple, lengths_df.collect())) == [
        (name, ordinal, sum(lengths[:ordinal]) + ordinal, length, True, 0)
        for name, lengths in lengths_by_file.items()
        for ordinal, length in enumerate(lengths)
    ]


def test_handles_empty_and_truncated_files(spark, tmp_path):
    token_bytes = np.array(make_tokens([3, 4]), "<u2").tobytes()
    contents = {
        "empty.bin": b"",
        "open.bin": token_bytes[:-2],
        "torn.bin": token_bytes[:9],
        "notes.txt": token_bytes,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    lengths_df = read_document_lengths(
        spark, tmp_path.as_uri(), [END_TOKEN_ID], block_tokens=4
    )
    assert sorted(map(tuple, lengths_df.filter("NOT terminated").collect())) == [
        ("open.bin", 1, 4, 4, False, 0),
        ("torn.bin", 1, 4, 0, False, 1),
    ]
    assert sorted(map(tuple, summarize_token_files(lengths_df).collect())) == [
        ("open.bin", 2, 7, 4, False),
        ("torn.bin", 2, 3, 3, False),
    ]


@pytest.mark.parametrize("name", ["", "missing"])
def test_empty_or_missing_directory_returns_no_rows(spark, tmp_path, name):
    assert read_document_lengths(spark, str(tmp_path / name), [END_TOKEN_ID]).isEmpty()
