"""Column expressions for arrays of activity codes and per-position class probabilities."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING_CODE = 0

_FIRST_SUPPLEMENTARY_CHARACTER = 0x10000


def collect_ordered_list(
    value: str, order_by: str = "position", where: Column | None = None
) -> Column:
    """Collect a group's values into an array sorted by ``order_by``, filtered by any ``where``."""
    item = F.struct(F.col(order_by).alias("rank"), F.col(value).alias("value"))
    return F.sort_array(F.collect_list(item if where is None else F.when(where, item)))[
        "value"
    ]


def take_first(items: Column, count: Column | int) -> Column:
    """Return the first ``count`` elements of an array."""
    return F.slice(items, 1, F.lit(count).cast("int"))


def take_last(items: Column, count: int) -> Column:
    """Return the last ``count`` elements of an array."""
    return F.slice(items, F.greatest(F.size(items) - count, F.lit(0)) + 1, count)


def drop_first(items: Column, count: Column | int) -> Column:
    """Drop the first ``count`` elements of an array."""
    return F.slice(items, F.lit(count).cast("int") + 1, F.size(items))


def pad_sequence(codes: Column, width: int) -> Column:
    """Right-pad with zeros to ``width``. Longer arrays are left-truncated; null counts as empty."""
    codes = F.coalesce(codes, F.array().cast("array<int>"))
    start = F.greatest(F.size(codes) - width, F.lit(0)) + 1
    return F.slice(
        F.concat(codes, F.array_repeat(F.lit(PADDING_CODE), width)), start, width
    )


def one_hot_encode(codes: Column, n_classes: int) -> Column:
    """One-hot encode each code as an array of ``n_classes`` floats. Padding is class 0."""
    zero = F.lit(0.0).cast("float")
    one = F.array(F.lit(1.0).cast("float"))
    return F.transform(
        codes,
        lambda code: F.concat(
            F.array_repeat(zero, code), one, F.array_repeat(zero, n_classes - 1 - code)
        ),
    )


def argmax(probabilities: Column) -> Column:
    """Return the 0-based index of an array's maximum, taking the lowest index on ties."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def is_finite_matrix(matrix: Column, n_rows: int, n_columns: int) -> Column:
    """Check that a nested array has the given shape and contains only finite numbers."""
    has_valid_shape = (F.size(matrix) == n_rows) & F.forall(
        matrix, lambda row: F.size(row) == n_columns
    )
    # NaN sorts above infinity, so array_max catches it. Nulls are caught by array_contains, which
    # returns null if there is no match and the array contains a null.
    values = F.flatten(matrix)
    infinity = F.lit(float("inf")).cast("float")
    all_finite = (F.array_max(values) < infinity) & ~F.array_contains(values, -infinity)
    return F.coalesce(has_valid_shape & all_finite, F.lit(False))


def lookup_name(code: Column, names: Sequence[str | None]) -> Column:
    """Return ``names[code]``, or null if the code has no name."""
    return F.get(F.from_json(F.lit(json.dumps(list(names))), "array<string>"), code)


def decode(codes: Column, names: Sequence[str | None]) -> Column:
    """Map codes to names, dropping padding and unknown codes at any position."""
    return F.array_compact(F.transform(codes, lambda code: lookup_name(code, names)))


def edit_distance(left: Column, right: Column) -> Column:
    """Compute the Levenshtein distance between two arrays of non-negative codes.

    Each code is encoded as one character so that Spark's built-in ``levenshtein`` can be used.
    """

    def encode_as_string(codes: Column) -> Column:
        hex_code_points = F.transform(
            codes,
            lambda code: F.lpad(F.hex(code + _FIRST_SUPPLEMENTARY_CHARACTER), 8, "0"),
        )
        return F.decode(F.unhex(F.array_join(hex_code_points, "")), "UTF-32")

    return F.levenshtein(encode_as_string(left), encode_as_string(right))
