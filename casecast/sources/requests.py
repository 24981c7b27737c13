"""Build and parse JSON request bodies for the prediction service.

A body is ``{"instances": [{"input_1": [...], "input_2": [...]}, ...]}``, with activity codes in
``input_1`` and attribute codes in ``input_2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.sources.service import SERVICE_SHAPE, ServiceShape

_INSTANCES_SCHEMA = "instances: array<struct<input_1: array<int>, input_2: array<int>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_request_body(activity_codes_col: str, attribute_codes_col: str) -> Column:
    """Build the JSON body of a single-instance request."""
    instance = F.struct(
        F.col(activity_codes_col).alias("input_1"),
        F.col(attribute_codes_col).alias("input_2"),
    )
    parameters = F.create_map().cast("map<string,string>")
    return F.to_json(
        F.struct(F.array(instance).alias("instances"), parameters.alias("parameters"))
    )


def parse_requests(
    requests_df: DataFrame, shape: ServiceShape = SERVICE_SHAPE
) -> DataFrame:
    """Parse ``payload`` into ``instances``; invalid requests get null and a ``reason`` instead.

    One invalid instance invalidates the whole request. JSON keys outside the schema are ignored.
    """
    # Spark stops parsing after the first JSON value. Wrap the payload in an array that must end
    # with a sentinel, so truncated payloads and trailing text fail validation. The sentinel is
    # the payload's own hash, so a payload cannot forge it.
    sentinel = F.sha2("payload", 256)
    wrapped = F.concat(
        F.lit("["), "payload", F.lit(',{"is_end":"'), sentinel, F.lit('"}]')
    )
    schema = f"array<struct<{_INSTANCES_SCHEMA}, is_end: string>>"
    # Use a generator (explode) so the payload is parsed once, not again by every downstream filter.
    parsed_df = requests_df.withColumn(
        "parts", F.explode(F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)))
    )

    def is_valid_instance(instance: Column) -> Column:
        return (
            (F.size(instance.input_1) == shape.width)
            & F.forall(
                instance.input_1, lambda code: code.between(0, shape.n_classes - 1)
            )
            & (F.size(instance.input_2) == len(shape.attributes))
            & F.forall(instance.input_2, lambda code: code.isNotNull())
        )

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    instances = F.get("parts", 0)["instances"]
    is_well_formed = (F.size("parts") == 2) & (F.get("parts", 1)["is_end"] == sentinel)
    reason = (
        F.when(F.col("payload").isNull(), "no_payload")
        .when(is_false_or_null(is_well_formed), "unreadable")
        .when(is_false_or_null(F.size(instances) > 0), "no_instances")
        .when(is_false_or_null(F.forall(instances, is_valid_instance)), "bad_instance")
    )
    validated_df = parsed_df.withColumn("reason", reason)
    return validated_df.withColumn("instances", F.when(is_valid(), instances)).drop(
        "parts"
    )


def is_valid() -> Column:
    """Return a predicate that is true for parsed requests that passed validation."""
    return F.col("reason").isNull()


def explode_instances(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode valid requests to one row per instance, with its 1-based position ``instance_no``."""
    exploded_df = parsed_df.select(
        *keep_cols, F.posexplode("instances").alias("index", "instance")
    )
    return exploded_df.select(
        *keep_cols, (F.col("index") + 1).alias("instance_no"), "instance.*"
    )


def select_invalid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid requests with their payloads and rejection reasons."""
    return parsed_df.filter(~is_valid()).drop("instances")
