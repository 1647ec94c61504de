"""Surrogate ids and the UUID key check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 32 hex digits in groups of 8-4-4-4-12; \z so a trailing newline fails.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def stable_id(source: Column, seq: Column) -> Column:
    """Replay-safe id from the source name and request number.

    The MD5 of ``source:seq`` laid out as a UUID with version digit 3 and
    variant digit 8. It depends on nothing but the request's position, so a
    replayed or retried request keeps its id.
    """
    h = F.md5(F.concat(source, F.lit(":"), seq.cast("string")))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-8"),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def random_id() -> Column:
    """A fresh random version-4 UUID text per row."""
    return F.expr("uuid()")


def normalize_key(raw_id: Column) -> Column:
    return F.lower(raw_id)


def is_uuid_key(id_norm: Column) -> Column:
    """True when the (lower-cased) id is a 36-character UUID text."""
    return F.coalesce(id_norm.rlike(UUID_PATTERN), F.lit(False))
