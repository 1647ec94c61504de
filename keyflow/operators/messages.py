"""Topic messages: bytes to text, JSON decode, key check and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions import json as J
from keyflow.functions.ids import is_uuid_key, normalize_key
from keyflow.functions.text import raw_text, valid_utf8
from keyflow.schemas import STORED_FIELDS, VALUE_FIELDS

POSITION = ["topic", "partition", "offset"]

# An id anywhere in a text; the lookahead finds overlapping ones as well.
ID_ANYWHERE = r"(?=([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}))"

# Reasons the consumer sets a message aside, in the order they are tested.
MESSAGE_REJECT_REASONS = ["null_value", "invalid_utf8", "corrupt_json", "bad_id"]


def distinct_messages(topic: DataFrame) -> DataFrame:
    """One row per topic position; rows equal in position are landed copies."""
    return topic.dropDuplicates(POSITION)


def parse(messages: DataFrame, repair: bool = False) -> DataFrame:
    """Parse each message value and tell whether the message can be stored.

    Adds ``valid_utf8``, ``corrupt``, the parsed object ``_doc`` (NULL when
    corrupt), ``id_norm``, ``valid_id`` and ``reject_reason``. A value is
    corrupt when it is NULL, not UTF-8, not exactly one JSON value or not a
    JSON object.

    With ``repair`` an array of exactly one object is read as that object, and
    blanks, tabs and line breaks around an id are ignored in ``id_norm``.
    """
    ok = valid_utf8(F.col("value"))
    text = F.when(ok, raw_text(F.col("value")))
    df = J.with_parsed(messages.withColumn("valid_utf8", ok), text, "_doc")
    if repair:
        doc = F.coalesce(J.only_object(F.col("_doc")), F.col("_doc"))
        df = df.select(*messages.columns, "valid_utf8", F.inline(F.array(F.struct(doc.alias("_doc")))))
    # The id is read once per row (inside a one-row generator); only an object has this struct.
    key = F.struct(J.field_texts(F.col("_doc"), ["id"]).alias("_key"))
    df = df.select(*messages.columns, "valid_utf8", "_doc", F.inline(F.array(key)))
    is_obj = F.col("_key").isNotNull()
    id_norm = normalize_key(F.col("_key.id"))
    if repair:
        id_norm = F.regexp_replace(id_norm, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    df = df.select(*messages.columns, "valid_utf8", (~is_obj).alias("corrupt"),
                   F.when(is_obj, F.col("_doc")).alias("_doc"), id_norm.alias("id_norm"))
    df = df.withColumn("valid_id", is_uuid_key(F.col("id_norm")))
    return df.withColumn(
        "reject_reason",
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("valid_utf8"), "invalid_utf8")
        .when(F.col("corrupt"), "corrupt_json")
        .when(~F.col("valid_id"), "bad_id"),
    )


def read_fields(parsed: DataFrame, fields: list[str]) -> DataFrame:
    """Add the text of each of ``fields`` of the parsed messages, NULL when corrupt.

    Keys are matched exactly. This takes as long as the parse, so it is best done on
    the rows that are kept.
    """
    return parsed.select("*", F.inline(F.array(J.field_texts(F.col("_doc"), fields))))


def decode(messages: DataFrame, fields: list[str] = STORED_FIELDS, repair: bool = False) -> DataFrame:
    """Decode each message value into text fields.

    Adds the columns of ``parse`` but for the parsed object, and the decoded
    ``fields`` (NULL when corrupt); dob and unknown keys are dropped.
    """
    df = read_fields(parse(messages, repair), fields)
    present = [F.col(f).isNotNull() | J.get(F.col("_doc"), f).isNotNull() for f in fields]
    return df.select(
        *messages.columns, "valid_utf8", "corrupt", *fields,
        *[F.when(~F.col("corrupt"), has).alias(f"_has_{f}") for f, has in zip(fields, present)],
        "id_norm", "valid_id", "reject_reason",
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Messages the consumer stores, with ``id`` replaced by its lower-case form."""
    return decoded.filter(F.col("reject_reason").isNull()).withColumn("id", F.col("id_norm"))


def named_ids(decoded: DataFrame) -> Column:
    """Every id that stands anywhere in a message's bytes, or that it decodes to, in lower case."""
    text = F.lower(F.decode("value", "ISO-8859-1"))
    written = F.coalesce(F.regexp_extract_all(text, F.lit(ID_ANYWHERE), F.lit(1)), F.array().cast("array<string>"))
    return F.array_union(written, F.when(F.col("valid_id"), F.array("id_norm")).otherwise(F.array().cast("array<string>")))


def message_position(topic: Column, partition: Column, offset: Column) -> Column:
    return F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))


def quarantine(decoded: DataFrame, stage: str = "decode") -> DataFrame:
    """Every message the consumer cannot store, with one reason and raw bytes."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        F.lit(stage).alias("stage"),
        message_position(F.col("topic"), F.col("partition"), F.col("offset")).alias("source_position"),
        "topic", "partition", "offset", "reject_reason", F.col("value").alias("raw"),
    )


def conform(decoded: DataFrame, fields: list[str] = STORED_FIELDS) -> DataFrame:
    """Non-corrupt messages in table column order plus a count of absent keys."""
    missing = sum(F.when(~F.col(f"_has_{f}"), 1).otherwise(0) for f in fields)
    return decoded.filter(~F.col("corrupt")).select(
        "partition", "offset", *fields, missing.cast("int").alias("missing_columns")
    )


def differing_fields(left: str, right: str, fields: list[str] = VALUE_FIELDS) -> Column:
    """Names of the fields whose values differ between two struct columns."""
    return F.filter(
        F.array(*[F.when(~F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}")), F.lit(f))
                  for f in fields]),
        lambda x: x.isNotNull(),
    )
