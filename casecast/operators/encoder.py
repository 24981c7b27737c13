"""Vocabularies that encode activities and attribute labels as integer codes.

All vocabularies share one table of ``field``, ``label``, ``code`` and ``frequency``. It can grow as
large as the number of accounts, so lookups use joins and only small fields are broadcast.
Codes start at 1 within each field: 0 is padding, and -1 marks an unknown label or no successor.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.functions.labels import to_label, unpivot_labels
from casecast.operators.scan import with_row_number
from casecast.operators.skew import fits_broadcast, lookup_join, total_bytes
from casecast.sources.event_log import get_attribute_columns
from casecast.sources.records import read_record, write_record
from casecast.sources.store import VersionedFolder
from casecast.workspace import materialize

ACTIVITY = "activity"
UNKNOWN = -1

_MAX_INLINE_LABELS = 100


class _FieldSize(NamedTuple):
    last_code: int = 0
    n_bytes: int = 0
    n_events: int | None = None
    n_labels: int = 0


@dataclass(frozen=True)
class Encoder:
    """Fitted vocabularies, the attributes in model order, and the maximum sequence length."""

    vocabulary: DataFrame
    attributes: tuple[str, ...]
    max_length: int

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        attributes: Sequence[str] | None = None,
        max_length: int | None = None,
    ) -> Encoder:
        """Fit vocabularies on an event log, defaulting to all attributes and the longest case."""
        attributes = tuple(
            get_attribute_columns(events) if attributes is None else attributes
        )
        if max_length is None:
            max_length = (
                events.groupBy("trace_id").count().agg(F.max("count")).first()[0] or 0
            )
        return cls(fit_vocabulary(events, attributes), attributes, max_length)

    @classmethod
    def from_tables(
        cls,
        activities: DataFrame,
        labels: DataFrame | None,
        attributes: Sequence[str],
        max_length: int,
    ) -> Encoder:
        """Build an encoder from externally fitted lookup tables.

        ``activities`` has ``activity`` and ``code`` columns. ``labels``, needed only if there are
        attributes, has ``attr_name``, ``attr_label`` and ``code``.
        """
        entries = activities.select(F.lit(ACTIVITY), "activity", "code")
        if labels is not None:
            selected_labels = labels.filter(F.col("attr_name").isin(*attributes))
            entries = entries.union(
                selected_labels.select("attr_name", "attr_label", "code")
            )
        vocabulary = entries.toDF("field", "label", "code").withColumns(
            {"code": F.col("code").cast("int"), "frequency": F.lit(None).cast("long")}
        )
        return cls(vocabulary, tuple(attributes), max_length)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> Encoder:
        """Load the latest encoder saved at ``path``, or an earlier ``version`` of it."""
        version_path = _versioned_folder(spark, path).latest(version).path
        metadata = read_record(spark, f"{version_path}/shape")
        vocabulary = spark.read.parquet(f"{version_path}/vocabulary")
        return cls(vocabulary, tuple(metadata["attributes"]), metadata["max_length"])

    def save(self, path: str) -> int:
        """Save the encoder as a new version, keeping earlier ones, and return the version number."""
        spark = self.vocabulary.sparkSession
        version = _versioned_folder(spark, path).begin()
        self.vocabulary.write.parquet(f"{version.path}/vocabulary")
        metadata = {
            "attributes": self.attributes,
            "n_classes": self.n_classes,
            "max_length": self.max_length,
        }
        write_record(spark, metadata, f"{version.path}/shape")
        return version.number

    def extend(self, events: DataFrame) -> Encoder:
        """Append the log's new labels after each field's highest code, preserving existing codes.

        Frequencies are recomputed from this log, and ``is_new`` flags the added labels.
        """
        existing = self.vocabulary.select("field", "label", "code")
        counts = _count_labels(events, self.attributes)
        merged = materialize(
            counts.join(existing, ["field", "label"], "full"), "labels"
        )

        last_code = F.lit(0)
        for field, size in self._sizes.items():
            last_code = F.when(F.col("field") == field, size.last_code).otherwise(
                last_code
            )
        new_entries = _assign_codes(
            merged.filter(F.col("code").isNull()).withColumn("last_code", last_code)
        )
        existing_entries = (
            merged.filter(F.col("code").isNotNull())
            .select(*new_entries.columns)
            .fillna(0, "frequency")
        )
        vocabulary = existing_entries.withColumn("is_new", F.lit(False)).unionByName(
            new_entries.withColumn("is_new", F.lit(True))
        )
        return replace(self, vocabulary=materialize(vocabulary, "vocabulary"))

    @property
    def n_classes(self) -> int:
        """The number of activity codes, including padding."""
        return self._sizes[ACTIVITY].last_code + 1

    @property
    def n_events(self) -> int:
        """The number of events counted during fitting; 0 for an externally fitted encoder."""
        return self._sizes[ACTIVITY].n_events or 0

    @cached_property
    def activity_names(self) -> list[str | None]:
        """The output class names of a fixed-width network, indexed by code; ``None`` for padding.

        The network's output size bounds how many are collected. Use ``decode_activities`` for
        other codes.
        """
        names = dict(self.entries(ACTIVITY).select("code", "label").collect())
        return [names.get(code) for code in range(self.n_classes)]

    def entries(self, field: str) -> DataFrame:
        """Return the ``label`` and ``code`` pairs of one field."""
        return self._rows_of(field).select("label", "code")

    def encode_activities(
        self, events: DataFrame, output_col: str = "code"
    ) -> DataFrame:
        """Add each event's activity code; null if the activity is unknown."""
        return self._with_code(events, ACTIVITY, output_col, ["event_order"])

    def decode_activities(
        self, df: DataFrame, code_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Add the ``activity`` name for ``code_col``; null if the code is unknown."""
        lookup_df = self.entries(ACTIVITY).toDF(ACTIVITY, code_col)
        n_bytes = self._sizes[ACTIVITY].n_bytes
        return lookup_join(df, lookup_df, [code_col], spread_by, table_bytes=n_bytes)

    def encode_attributes(
        self, df: DataFrame, spread_by: Sequence[str] = ("trace_id",)
    ) -> DataFrame:
        """Replace each attribute with its code, or -1 if its label is unknown."""
        encoded = df.withColumns({name: to_label(df, name) for name in self.attributes})
        for name in self.attributes:
            if name in self._inline_codes:
                code = F.try_element_at(self._inline_codes[name], F.col(name))
                encoded = encoded.withColumn(f"_{name}_code", code)
            else:
                encoded = self._with_code(encoded, name, f"_{name}_code", spread_by)
        codes = {
            name: F.coalesce(f"_{name}_code", F.lit(UNKNOWN))
            for name in self.attributes
        }
        return encoded.withColumns(codes).select(*df.columns)

    def attribute_vector(
        self, cases: DataFrame, output_col: str = "features"
    ) -> DataFrame:
        """Replace the attribute columns with a single array of their codes, in model order."""
        codes = F.array(*self.attributes).cast("array<int>")
        return (
            self.encode_attributes(cases)
            .withColumn(output_col, codes)
            .drop(*self.attributes)
        )

    def decode_attributes(
        self, df: DataFrame, input_col: str, output_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        """Decode an array of attribute codes into an array of labels; null for unknown codes."""
        decoded = df
        for index, name in enumerate(self.attributes):
            code_col = f"_{name}_code"
            lookup_df = self.entries(name).toDF(f"_{name}_label", code_col)
            with_code = decoded.withColumn(code_col, F.get(input_col, index))
            decoded = lookup_join(
                with_code,
                lookup_df,
                [code_col],
                spread_by,
                table_bytes=self._sizes[name].n_bytes,
            )
        labels = F.array(*[f"_{name}_label" for name in self.attributes])
        return decoded.select(
            *df.columns, labels.cast("array<string>").alias(output_col)
        )

    def _with_code(
        self, df: DataFrame, field: str, output_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        size = self._sizes[field]
        counts = self._rows_of(field).select("label", "frequency").toDF(field, "count")
        return lookup_join(
            df,
            self.entries(field).toDF(field, output_col),
            [field],
            spread_by,
            table_bytes=size.n_bytes,
            key_counts=counts if size.n_events else None,
        )

    def _rows_of(self, field: str) -> DataFrame:
        return self.vocabulary.filter(F.col("field") == field)

    @cached_property
    def _sizes(self) -> Mapping[str, _FieldSize]:
        n_bytes = total_bytes(self.vocabulary.select("label", "code").schema)
        sizes = self.vocabulary.groupBy("field").agg(
            F.max("code"), n_bytes, F.sum("frequency"), F.count("*")
        )
        sizes_by_field = {field: _FieldSize(*size) for field, *size in sizes.collect()}
        return defaultdict(_FieldSize, sizes_by_field)

    @cached_property
    def _inline_codes(self) -> Mapping[str, Column]:
        """A literal label-to-code map for each low-cardinality attribute without duplicate labels.

        This avoids a join, whose hash table takes a full memory page of up to 64 MB regardless of
        its row count.
        """
        spark = self.vocabulary.sparkSession
        sizes = self._sizes
        small_fields = [
            name
            for name in self.attributes
            if sizes[name].n_labels <= _MAX_INLINE_LABELS
            and fits_broadcast(spark, sizes[name].n_bytes)
        ]
        entries = self.vocabulary.filter(F.col("field").isin(small_fields)).dropna(
            subset=["label", "code"]
        )
        # Collect labels as binary so that invalid UTF-8 round-trips unchanged.
        entries = entries.select("field", "code", F.col("label").cast("binary"))
        codes_by_field = defaultdict(dict)
        for field, code, label in sorted(entries.collect()):
            codes_by_field[field][bytes(label)] = code
        return {
            field: F.map_from_arrays(
                F.lit(list(codes)).cast("array<string>"), F.lit(list(codes.values()))
            )
            for field, codes in codes_by_field.items()
            if len(codes) == sizes[field].n_labels
        }


def fit_vocabulary(events: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Index activities by first appearance and attribute labels by descending event frequency."""
    counts = materialize(_count_labels(events, attributes), "labels")
    return materialize(
        _assign_codes(counts.withColumn("last_code", F.lit(0))), "vocabulary"
    )


def _versioned_folder(spark: SparkSession, path: str) -> VersionedFolder:
    return VersionedFolder(spark, path, marker="shape/_SUCCESS")


def _count_labels(events: DataFrame, attributes: Sequence[str]) -> DataFrame:
    labels = unpivot_labels(events, [ACTIVITY, *attributes], "event_order")
    return labels.groupBy("field", "label").agg(
        F.count("*").alias("frequency"), F.min("event_order").alias("first_seen")
    )


def _assign_codes(counts: DataFrame) -> DataFrame:
    """Assign consecutive codes to the labels of each field, starting after ``last_code``."""
    sort_key = F.when(F.col("field") == ACTIVITY, 0).otherwise(-F.col("frequency"))
    ranked = with_row_number(counts, ["field"], [sort_key, "first_seen"], "rank")
    code = (F.col("last_code") + F.col("rank")).cast("int")
    return ranked.select("field", "label", code.alias("code"), "frequency")
