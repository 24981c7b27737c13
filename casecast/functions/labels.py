"""Convert attribute values to vocabulary labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# Labels for null and boolean values, shared by every vocabulary.
MISSING_LABEL = "nan"
TRUE_LABEL = "True"
FALSE_LABEL = "False"


def to_label(df: DataFrame, column_name: str) -> Column:
    """Convert a string or boolean column to a non-null label, keeping strings verbatim."""
    value = F.col(column_name)
    if isinstance(df.schema[column_name].dataType, BooleanType):
        value = F.when(value, TRUE_LABEL).when(~value, FALSE_LABEL)
    return F.coalesce(value.cast("string"), F.lit(MISSING_LABEL))


def unpivot_labels(
    df: DataFrame, fields: Sequence[str], *id_columns: str | Column
) -> DataFrame:
    """Unpivot ``fields`` into ``field`` and ``label`` rows, keeping ``id_columns``."""
    labels = [to_label(df, name).alias(name) for name in fields]
    return df.unpivot(list(id_columns), labels, "field", "label")
