"""Skew-aware lookup of each case's context keys in a table of any size.

A few hot keys are shared by most cases, and a join would copy their rows once per case. Those rows
are broadcast, up to the broadcast size limit. The remaining keys match few cases each and are
joined. Results are the same whether a row is broadcast or joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from casecast.models.inputs import explode_contexts
from casecast.operators.skew import fits_broadcast, salted_join, get_shuffle_partitions
from casecast.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

RARE_ROWS_COL = "_rare_rows"

_CASE_COL = "_case"
_CASES_PER_TASK = 150_000


@dataclass(frozen=True)
class ContextLookup:
    """A ``key``/``value`` table split into broadcast ``common`` rows and any ``rare`` rows."""

    common: DataFrame
    rare: DataFrame | None
    broadcast: Broadcast[pa.Table]

    @classmethod
    def of(cls, table: DataFrame, value_col: str, row_bytes: Column) -> ContextLookup:
        """Split a materialized table by each key's ``cases`` count, given each row's byte size."""
        spark = table.sparkSession
        frequency_bucket = F.floor(F.log2("cases"))
        columns = [F.col("key"), F.col(value_col).alias("value")]
        common = table.select(columns)
        rare = None
        total_bytes = 0
        for bucket, bucket_bytes in sorted(
            table.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect()
        )[::-1]:
            total_bytes += bucket_bytes
            if not fits_broadcast(spark, total_bytes):
                common = table.filter(frequency_bucket > bucket).select(columns)
                rare = table.filter(frequency_bucket <= bucket).select(columns)
                break
        return cls(
            common,
            rare,
            spark.sparkContext.broadcast(common.toArrow().combine_chunks()),
        )

    def with_rare_rows(self, cases: DataFrame, keys: Column) -> DataFrame:
        """Add ``RARE_ROWS_COL``, holding the non-broadcast rows that match each case's ``keys``."""
        if self.rare is None:
            return cases.withColumn(
                RARE_ROWS_COL, F.lit(None).cast(ArrayType(self.common.schema))
            )
        cases = materialize(
            cases.withColumn(_CASE_COL, F.monotonically_increasing_id()), "cases"
        )
        rare_keys = (
            explode_contexts(cases, keys, _CASE_COL)
            .drop("place")
            .join(F.broadcast(self.common.select("key")), "key", "left_anti")
        )
        matched = salted_join(
            materialize(rare_keys, "wanted"), self.rare, ["key"], [_CASE_COL], "inner"
        )

        n_tasks = math.ceil(cases.count() / _CASES_PER_TASK)
        n_tasks = max(n_tasks, get_shuffle_partitions(cases.sparkSession))
        rows_by_case = (
            matched.repartition(n_tasks, _CASE_COL)
            .groupBy(_CASE_COL)
            .agg(F.collect_list(F.struct("key", "value")).alias(RARE_ROWS_COL))
        )
        joined = cases.repartition(n_tasks, _CASE_COL).join(
            rows_by_case.hint("merge"), _CASE_COL, "left"
        )
        return joined.drop(_CASE_COL)


def lookup_batch_values(
    keys: pa.Array, common: pa.Table, rare_rows: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the values of a batch's distinct keys, and each flattened key's index into them.

    Runs on executors. Keys missing from the table get a null value.
    """
    encoded = keys.flatten().dictionary_encode()
    rare = pa.Table.from_struct_array(rare_rows.flatten()).cast(common.schema)
    lookup_table = pa.concat_tables(
        [common.filter(pc.is_in(common["key"], encoded.dictionary)), rare]
    )
    values = lookup_table["value"].combine_chunks()
    row_indices = pc.index_in(encoded.dictionary, lookup_table["key"].combine_chunks())
    return values.take(row_indices), encoded.indices.to_numpy()
