"""Field lists and schemas, all derived from one list of profile fields."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The flat wire record, in the order the producer writes it.
WIRE_FIELDS = [
    "id", "first_name", "last_name", "gender", "address", "post_code",
    "email", "username", "dob", "registered_date", "phone", "picture",
]

# The stored user row: the wire record without dob.
STORED_FIELDS = [f for f in WIRE_FIELDS if f != "dob"]

# The fields compared between versions of one id (every stored field but id).
VALUE_FIELDS = [f for f in STORED_FIELDS if f != "id"]

# Where each flat field comes from inside results[0]. id and address are
# computed (stable id and the formatted address line).
PROFILE_PATHS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "post_code": "location.postcode",
    "email": "email",
    "username": "login.username",
    "dob": "dob.date",
    "registered_date": "registered.date",
    "phone": "phone",
    "picture": "picture.medium",
}

# The address line parts, in print order.
ADDRESS_PATHS = [
    "location.street.number", "location.street.name", "location.city",
    "location.state", "location.country",
]

# Leaves a response must carry to be accepted, in the order they are checked.
REQUIRED_LEAVES = [
    "gender", "name.first", "name.last", "location.street.number",
    "location.street.name", "location.city", "location.state",
    "location.country", "location.postcode", "email", "login.username",
    "dob.date", "registered.date", "phone", "picture.medium",
]

TOPIC = "users_created"

ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

API_RESPONSE = StructType([
    StructField("request_id", LongType()),
    StructField("source", StringType()),
    StructField("seq", LongType()),
    StructField("attempt", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("elapsed_ms", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
])

USER_TABLE = StructType([StructField(f, StringType()) for f in STORED_FIELDS])

# Version columns stored next to each user row; NULL for rows of the
# table's initial snapshot, which are older than every message.
VERSION_FIELDS = [
    StructField("version_timestamp", TimestampType()),
    StructField("version_partition", IntegerType()),
    StructField("version_offset", LongType()),
]

VERSIONED_USER_TABLE = StructType(USER_TABLE.fields + VERSION_FIELDS)

REJECT = StructType([
    StructField("stage", StringType()),
    StructField("source_position", StringType()),
    StructField("reject_reason", StringType()),
    StructField("raw", BinaryType()),
])

OBJECT_EVENT = StructType([
    StructField("event_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("payload", StringType()),
])

ITEM = StructType([
    StructField("pk", LongType()),
    StructField("name", StringType()),
    StructField("updated_at", TimestampType()),
])

KEY_REQUEST = StructType([
    StructField("request_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("pk", LongType()),
])
