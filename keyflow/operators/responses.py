"""Saved API responses: validate, unwrap, flatten and encode profiles.

Every function takes and returns a DataFrame and uses built-in expressions
only, so the same code serves batch and streaming plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions import json as J
from keyflow.functions.ids import stable_id
from keyflow.functions.text import is_blank
from keyflow.schemas import ADDRESS_PATHS, PROFILE_PATHS, REQUIRED_LEAVES, WIRE_FIELDS

# Reasons a response is set aside, in the order they are tested.
REJECT_REASONS = ["no_body", "not_json", "no_results", "missing_field"]

# Text printed for a null address part.
NULL_PART_TEXT = "None"


def distinct_requests(responses: DataFrame) -> DataFrame:
    """One row per request_id; rows equal in request_id are exact copies."""
    return responses.dropDuplicates(["request_id"])


def with_document(df: DataFrame, body: str = "body", out: str = "doc") -> DataFrame:
    """Add the exactly-parsed body as a variant column; each body is parsed once per plan."""
    return J.with_parsed(df, F.col(body), out)


def with_first_result(df: DataFrame, doc: str = "doc", out: str = "profile") -> DataFrame:
    """Add ``results[0]`` when it is a JSON object, else NULL.

    Computed once per row inside a one-row generator: as a plain column it
    would be inlined into, and re-extracted by, every field read from it.
    """
    first = J.get(F.col(doc), "results[0]")
    return df.select("*", F.inline(F.array(F.struct(F.when(J.is_object(first), first).alias(out)))))


def reject_reason(body: Column, doc: Column, profile: Column) -> Column:
    """The first reason that applies, NULL for an acceptable response."""
    missing = reduce(lambda a, b: a | b, [J.get(profile, p).isNull() for p in REQUIRED_LEAVES])
    return (
        F.when(body.isNull() | is_blank(body), "no_body")
        .when(doc.isNull(), "not_json")
        .when(profile.isNull(), "no_results")
        .when(missing, "missing_field")
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add ``doc``, ``profile``, ``reject_reason`` and ``accepted``."""
    df = with_first_result(with_document(responses))
    return df.withColumn(
        "reject_reason", reject_reason(F.col("body"), F.col("doc"), F.col("profile"))
    ).withColumn("accepted", F.col("reject_reason").isNull())


def address_line(profile: Column, null_text: str = NULL_PART_TEXT) -> Column:
    """``number street, city, state, country``; a null part prints as None."""
    parts = [F.coalesce(J.as_text(J.get(profile, p)), F.lit(null_text)) for p in ADDRESS_PATHS]
    number, street, city, state, country = parts
    return F.concat(number, F.lit(" "), street, F.lit(", "), city, F.lit(", "),
                    state, F.lit(", "), country)


def flat_columns(profile: Column, source: Column, seq: Column) -> dict[str, Column]:
    """The twelve wire fields as text columns, keyed by name."""
    cols = {name: J.as_text(J.get(profile, path)) for name, path in PROFILE_PATHS.items()}
    cols["id"] = stable_id(source, seq)
    cols["address"] = address_line(profile)
    return cols


def flatten(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted responses as flat profiles (request_id plus the 12 fields)."""
    keep = keep or ["request_id"]
    cols = flat_columns(F.col("profile"), F.col("source"), F.col("seq"))
    return classified.filter("accepted").select(
        *keep, *[cols[f].alias(f) for f in WIRE_FIELDS]
    )


def wire_message(profile: Column, source: Column, seq: Column) -> Column:
    """The UTF-8 JSON message of the wire record: 12 keys in order, nulls
    written, and the postcode kept as the JSON type it arrived with."""
    cols = flat_columns(profile, source, seq)
    cols["post_code"] = J.get(profile, PROFILE_PATHS["post_code"])
    record = F.struct(*[cols[f].alias(f) for f in WIRE_FIELDS])
    return F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8")


def encode_messages(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted responses with their wire message bytes."""
    keep = keep or ["request_id"]
    return classified.filter("accepted").select(
        *keep, wire_message(F.col("profile"), F.col("source"), F.col("seq")).alias("message")
    )


def response_position(df: DataFrame) -> Column:
    return F.concat_ws(":", F.col("source"), F.col("seq").cast("string"),
                       F.col("request_id").cast("string"))


def rejects(classified: DataFrame, stage: str = "produce") -> DataFrame:
    """Rejected responses as reject rows: stage, position, reason, raw body."""
    return classified.filter(~F.col("accepted")).select(
        F.lit(stage).alias("stage"),
        response_position(classified).alias("source_position"),
        "reject_reason",
        F.encode(F.col("body"), "UTF-8").alias("raw"),
    )
