"""Audit the integrity of WARC collection replicas with Merkle trees.

Each replica is read once and hashed into a tree. Records are grouped by offset into byte ranges,
ranges into range groups (``stretch``), and those into files. Files are bucketed by a hash of their
name into two further levels (``shelf``, then ``aisle``) under a single root. Fan-out is at most a
few hundred, except for a range, which has one child per record. Equal root digests mean identical
replicas. Otherwise the audit descends only into mismatched subtrees, down to the records.

A tree is an ordinary table, so it can be saved and used as an additional replica in a later audit.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecast.llm.files import list_byte_ranges, open_file
from casecast.llm.warc import RECORD_SCHEMA, WarcReader
from casecast.operators.skew import lookup_join
from casecast.workspace import materialize, materialize_and_release

TREE_LEVELS = ("root", "aisle", "shelf", "file", "stretch", "range", "record")
RANGE_BYTES = 2**23

_ARCHIVE_GLOB = "*.{warc,warc.gz}"
_FAN_OUT = 256
_NODE_KEYS = ["file", "position"]
_PARENT_KEYS = ["parent_file", "parent_position"]
_REPLICA_RECORD_SCHEMA = (
    "position long, length long, record_id string, target_uri string, digest binary, "
    "replica string, file string"
)


def audit_replicas(
    spark: SparkSession,
    replica_dirs: Mapping[str, str],
    trusted_replica: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Audit the named replica directories and return their faults; see ``find_corrupt_records``."""
    return materialize_and_release(
        spark,
        lambda: find_corrupt_records(
            build_merkle_trees(spark, replica_dirs, range_bytes),
            list(replica_dirs),
            trusted_replica,
        ),
        "faults",
    )


def build_merkle_trees(
    spark: SparkSession, replica_dirs: Mapping[str, str], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Build a Merkle tree over each replica's ``.warc`` and ``.warc.gz`` files, one row per node.

    A node has a ``replica``, a ``level``, a key of ``file`` and ``position`` within that level, its
    parent's key, and a SHA-256 ``digest``. A record's position is its byte offset. Records also
    have a ``length``, plus a ``record_id`` and ``target_uri`` when these can be parsed.

    Records may be empty, longer than a range, or duplicated. An empty file is treated as missing,
    and an empty or missing directory produces no nodes.
    """

    def hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            with open_file(byte_range["uri"]) as file:
                reader = WarcReader(
                    file, byte_range["file_bytes"], byte_range["file"].endswith(".gz")
                )
                start = byte_range["number"] * range_bytes
                records = list(reader.records(start, start + range_bytes))
            record_batch = pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
            for name in ("replica", "file"):
                record_batch = record_batch.append_column(
                    name, pa.repeat(byte_range[name], len(record_batch))
                )
            yield record_batch

    if not replica_dirs:
        raise ValueError("name at least one replica")
    range_dfs = [
        list_byte_ranges(spark, directory, _ARCHIVE_GLOB, range_bytes).withColumn(
            "replica", F.lit(name)
        )
        for name, directory in replica_dirs.items()
    ]
    nodes = reduce(DataFrame.union, range_dfs).mapInArrow(
        hash_records, _REPLICA_RECORD_SCHEMA
    )
    level_dfs = []
    for level in reversed(TREE_LEVELS):
        nodes = materialize(
            nodes.withColumns(
                dict(zip(_PARENT_KEYS, _get_parent_keys(level, range_bytes)))
            ),
            level,
        )
        level_dfs.append(nodes.withColumn("level", F.lit(level)))
        children_json = F.to_json(
            F.array_sort(F.collect_list(F.struct(*_NODE_KEYS, "digest")))
        )
        parents = nodes.groupBy("replica", *_PARENT_KEYS).agg(
            F.unhex(F.sha2(children_json, 256))
        )
        nodes = parents.toDF("replica", *_NODE_KEYS, "digest")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), level_dfs)


def find_mismatched_nodes(
    trees: DataFrame, replicas: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the nodes that differ across replicas, with their ``copies``, level by level.

    Traversal starts at the root, compares only the children of mismatched nodes, and stops after
    the first level with no mismatches.
    """
    replica_copy = F.struct("replica", "digest", "length", "record_id", "target_uri")
    n_versions = F.size(F.array_distinct("copies.digest"))
    mismatched = None
    for level in TREE_LEVELS:
        nodes = trees.filter(
            (F.col("level") == level) & F.col("replica").isin(*replicas)
        )
        if mismatched is not None:
            nodes = lookup_join(
                nodes,
                mismatched.select(*_NODE_KEYS).toDF(*_PARENT_KEYS),
                _PARENT_KEYS,
                _NODE_KEYS,
                "left_semi",
            )
        copies_df = nodes.groupBy(*_NODE_KEYS).agg(
            F.collect_list(replica_copy).alias("copies")
        )
        mismatched = materialize(
            copies_df.filter((n_versions > 1) | (F.size("copies") < len(replicas))),
            level,
        )
        yield mismatched
        if mismatched.isEmpty():
            return


def find_corrupt_records(
    trees: DataFrame, replicas: Sequence[str], trusted_replica: str | None = None
) -> DataFrame:
    """Return one row per ``replica``, ``file`` and ``offset`` with a faulty record.

    The version held by the most replicas is taken as correct, and ``trusted_replica`` breaks ties.
    The ``fault`` is ``altered``, ``missing`` or ``extra``; ``shifted`` if the record is intact but
    has moved to ``found_at``; or ``undecided``, for every replica, after an unresolved tie.
    ``length``, ``record_id`` and ``target_uri`` come from the correct version, and ``repair_from``
    names a replica that has it.
    """
    *_, mismatched_records = find_mismatched_nodes(trees, replicas)
    replica_copy = F.get(
        F.filter("copies", lambda copy: copy["replica"] == F.col("replica")), 0
    )
    votes_df = mismatched_records.withColumn(
        "replica", F.explode(F.lit(list(replicas)))
    ).withColumn("own", replica_copy)

    node_window = Window.partitionBy(*_NODE_KEYS)
    vote_weight = F.when(F.col("replica") == F.lit(trusted_replica), 1.5).otherwise(1.0)
    votes_df = votes_df.withColumn(
        "votes", F.sum(vote_weight).over(Window.partitionBy(*_NODE_KEYS, "own.digest"))
    )
    votes_df = votes_df.withColumn(
        "leads", F.col("votes") == F.max("votes").over(node_window)
    )
    has_winner = F.count_if("leads").over(node_window) == F.floor(
        F.max("votes").over(node_window)
    )
    winning_copy = F.min(F.when(F.col("leads"), F.col("own"))).over(node_window)
    votes_df = votes_df.withColumns(
        {"decided": has_winner, "right": F.when(has_winner, winning_copy)}
    )
    faults = _match_shifted_records(
        materialize(votes_df.filter("NOT (decided AND leads)").drop("copies"), "votes")
    )

    fault_type = (
        F.when(~F.col("decided"), "undecided")
        .when(F.col("found_at").isNotNull(), "shifted")
        .when(F.col("own").isNull(), "missing")
        .when(F.col("right").isNull(), "extra")
        .otherwise("altered")
    )
    record_metadata = F.coalesce("right", "own")
    return faults.select(
        "replica",
        "file",
        F.col("position").alias("offset"),
        fault_type.alias("fault"),
        *(
            record_metadata[name].alias(name)
            for name in ("length", "record_id", "target_uri")
        ),
        "found_at",
        F.col("right.replica").alias("repair_from"),
    )


def _get_parent_keys(level: str, range_bytes: int) -> tuple[Column, Column]:
    """Return the parent's file and position expressions for a node at ``level``."""
    file = F.col("file")
    no_file = F.lit("")
    zero = F.lit(0).cast("long")
    return {
        "record": (file, F.expr(f"position div {range_bytes}")),
        "range": (file, F.expr(f"position div {_FAN_OUT}")),
        "stretch": (file, zero),
        "file": (no_file, F.pmod(F.xxhash64(file), F.lit(_FAN_OUT**2))),
        "shelf": (no_file, F.expr(f"position div {_FAN_OUT}")),
    }.get(level, (no_file, zero))


def _match_shifted_records(faults: DataFrame) -> DataFrame:
    """Match records not at their expected offset to the same digest elsewhere in the file."""
    join_keys = ["replica", "file", "digest"]
    expected_df = faults.withColumn("digest", F.col("right.digest")).filter(
        "digest IS NOT NULL"
    )
    actual_df = faults.withColumn("digest", F.col("own.digest")).filter(
        "decided AND digest IS NOT NULL"
    )
    actual_offsets_df = actual_df.groupBy(*join_keys).agg(
        F.min("position").alias("found_at")
    )
    extra_df = actual_df.filter(F.col("right").isNull()).join(
        expected_df.select(*join_keys), join_keys, "left_anti"
    )
    fault_dfs = (
        expected_df.join(actual_offsets_df, join_keys, "left"),
        extra_df,
        faults.filter("NOT decided"),
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), fault_dfs)
