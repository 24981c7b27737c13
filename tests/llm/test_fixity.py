"""Test fixity audits on synthetic WARC archives with injected corruption."""

import gzip
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casecast.llm.fixity import (
    audit_replicas,
    find_mismatched_nodes,
    find_corrupt_records,
    build_merkle_trees,
)
from casecast.llm.warc import WarcReader
from tests.llm.corpus import generate_text


def record(number, body=None):
    body = generate_text(number, 5 + number % 40).encode() if body is None else body
    header = f"WARC/1.0\r\nWARC-Record-ID: <id:{number}>\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


RECORDS = [
    record(0, b""),
    record(1, b"x" * 40_000),
    *map(record, range(2, 30)),
    record(2),
]
OFFSETS = [0, *accumulate(map(len, RECORDS))]
UNCOMPRESSED_ARCHIVE = b"".join(RECORDS)
GZIP_MEMBERS = [gzip.compress(raw_record, mtime=0) for raw_record in RECORDS]


def read_leaves(content, compressed, range_bytes):
    reader = WarcReader(pa.BufferReader(content), len(content), compressed)
    starts = range(0, len(content), range_bytes)
    return [
        leaf for start in starts for leaf in reader.records(start, start + range_bytes)
    ]


def write_replicas(base_dir, **replicas):
    for replica, files in replicas.items():
        for name, content in files.items():
            (base_dir / replica / name).parent.mkdir(parents=True, exist_ok=True)
            (base_dir / replica / name).write_bytes(content)
    return {replica: str(base_dir / replica) for replica in replicas}


@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("range_bytes", [61, 1_000, 10**6])
def test_range_reads_return_each_record_once(compressed, range_bytes):
    parts = GZIP_MEMBERS if compressed else RECORDS
    leaves = read_leaves(b"".join(parts), compressed, range_bytes)
    assert [leaf["length"] for leaf in leaves] == list(map(len, parts))
    assert [leaf["record_id"] for leaf in leaves] == [
        f"<id:{number}>" for number in (*range(30), 2)
    ]


@settings(deadline=None)
@given(st.booleans(), st.floats(0, 1, exclude_max=True), st.integers(100, 3_000))
def test_every_byte_of_corrupt_file_is_hashed(compressed, relative_offset, range_bytes):
    parts = [*RECORDS[2:9], record(99, RECORDS[3] + RECORDS[4]), *RECORDS[9:12]]
    content = b"".join(
        gzip.compress(part, mtime=0) if compressed else part for part in parts
    )
    leaves = read_leaves(
        flip_bit(content, int(relative_offset * len(content))), compressed, range_bytes
    )
    covered = {
        offset
        for leaf in leaves
        for offset in range(leaf["position"], leaf["position"] + leaf["length"])
    }
    assert covered == set(range(len(content)))


def test_majority_vote_locates_each_fault_type(spark, tmp_path):
    gzip_archive = b"".join(GZIP_MEMBERS)
    member_offset = sum(map(len, GZIP_MEMBERS[:5]))
    intact_files = {
        "x.warc": UNCOMPRESSED_ARCHIVE,
        "deep/y.warc.gz": gzip_archive,
        "z.warc": RECORDS[3] + RECORDS[4],
        "w.warc": RECORDS[5],
    }
    replica_dirs = write_replicas(
        tmp_path,
        a=intact_files
        | {
            "x.warc": flip_bit(
                flip_bit(UNCOMPRESSED_ARCHIVE, OFFSETS[7]), OFFSETS[2] - 50
            ),
            "v.warc": RECORDS[6],
        },
        b=intact_files
        | {
            "x.warc": UNCOMPRESSED_ARCHIVE[: OFFSETS[30]],
            "deep/y.warc.gz": flip_bit(gzip_archive, member_offset + 70),
        },
        c=intact_files | {"z.warc": RECORDS[4], "w.warc": b""},
    )
    faults = (
        audit_replicas(spark, replica_dirs, range_bytes=1_000)
        .drop("length", "target_uri")
        .collect()
    )
    assert sorted(map(tuple, faults)) == [
        ("a", "v.warc", 0, "extra", "<id:6>", None, None),
        ("a", "x.warc", OFFSETS[1], "altered", "<id:1>", None, "b"),
        ("a", "x.warc", OFFSETS[7], "altered", "<id:7>", None, "b"),
        ("b", "deep/y.warc.gz", member_offset, "altered", "<id:5>", None, "a"),
        ("b", "x.warc", OFFSETS[30], "missing", "<id:2>", None, "a"),
        ("c", "w.warc", 0, "missing", "<id:5>", None, "a"),
        ("c", "z.warc", 0, "altered", "<id:3>", None, "a"),
        ("c", "z.warc", len(RECORDS[3]), "shifted", "<id:4>", 0, "a"),
    ]


def test_traverses_only_mismatched_subtrees(spark, tmp_path):
    files = {f"{number}.warc": UNCOMPRESSED_ARCHIVE for number in range(4)}
    replica_dirs = write_replicas(
        tmp_path,
        a=files,
        b=files,
        c=files | {"2.warc": flip_bit(UNCOMPRESSED_ARCHIVE, OFFSETS[10] - 9)},
    )
    trees = build_merkle_trees(spark, replica_dirs, range_bytes=2_000).withColumn(
        "copies", F.lit("extra")
    )
    assert [level.count() for level in find_mismatched_nodes(trees, ["a", "b"])] == [0]
    assert [level.count() for level in find_mismatched_nodes(trees, ["a", "c"])] == [
        1
    ] * 7

    def collect_faults(trusted_replica):
        return sorted(
            find_corrupt_records(trees, ["a", "c"], trusted_replica)
            .select("replica", "fault")
            .collect()
        )

    assert collect_faults(None) == [("a", "undecided"), ("c", "undecided")]
    assert collect_faults("a") == [("c", "altered")]


def test_empty_replicas_have_no_faults(spark, tmp_path):
    assert audit_replicas(
        spark, {"a": str(tmp_path), "b": str(tmp_path / "missing")}
    ).isEmpty()
