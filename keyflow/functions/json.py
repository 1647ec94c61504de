"""Exact JSON parsing and typed access to parsed values.

Spark's ``try_parse_json`` stops after the first complete value and ignores
what follows. A text is exactly one JSON value when ``[text,"<seal>"]``
parses into a two-element array whose second element is the seal, the MD5
of the text itself: the seal can only come from the appended suffix (a text
cannot hold its own digest), so the parser must have consumed the whole text
as one value before it. Trailing or truncated text breaks the parse or moves
the seal. One parse per body.

Duplicate keys keep their last occurrence when
``spark.sql.variant.allowDuplicateKeys`` is on (see ``keyflow.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _get(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def parse_exact(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else NULL.

    A body of ``null`` gives a variant null, which is not a SQL NULL.
    """
    seal = F.md5(text)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')))
    whole = (_get(sealed, "$[1]", "string") == seal) & _get(sealed, "$[2]").isNull()
    return F.when(whole, _get(sealed, "$[0]"))


def with_parsed(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``parse_exact(text)`` as the column ``out``, parsed once per row.

    The parse has a projection of its own, in which Spark shares its repeated parts.
    The one-row generator above it keeps filters and later columns from parsing again.
    """
    parsed = df.select("*", parse_exact(text).alias("_parsed"))
    return parsed.select(*df.columns, F.inline(F.array(F.struct(F.col("_parsed").alias(out)))))


def get(v: Column, path: str) -> Column:
    """The value at a dotted path (``a.b.c``) as a variant; NULL when absent.

    A parent that is absent, null or not an object makes the path absent. A
    leaf present with JSON null gives a variant null.
    """
    return _get(v, "$." + path if path else "$")


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object; NULL for SQL NULL."""
    return F.when(v.isNotNull(), _get(v, "$", "struct<_probe_: variant>").isNotNull())


def is_array(v: Column) -> Column:
    """True when the variant is a JSON array; NULL for SQL NULL."""
    return F.when(v.isNotNull(), _get(v, "$", "array<variant>").isNotNull())


def is_json_null(v: Column) -> Column:
    """True for a variant null; NULL for SQL NULL."""
    return F.is_variant_null(v)


def array_size(v: Column) -> Column:
    """Element count of a JSON array, NULL for anything else."""
    return F.size(_get(v, "$", "array<variant>"))


def only_object(v: Column) -> Column:
    """The object in an array that holds nothing else; NULL for any other value."""
    first = _get(v, "$[0]")
    return F.when((array_size(v) == 1) & is_object(first), first)


def as_text(v: Column) -> Column:
    """Text of a JSON value.

    A string gives its content unchanged, a number its JSON digits, a boolean
    ``true``/``false``, an object or array its compact JSON text, and a JSON
    null (or a missing value) NULL.
    """
    return _get(v, "$", "string")


def field_texts(v: Column, fields: list[str]) -> Column:
    """``as_text`` of an object's ``fields`` as a struct, read in one pass; NULL for any other value."""
    return _get(v, "$", f"struct<{', '.join(f'`{f}`: string' for f in fields)}>")


def kind(v: Column) -> Column:
    """JSON kind: object, array, string, number, boolean or null."""
    scalar = F.upper(F.schema_of_variant(v))
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(is_object(v), "object")
        .when(is_array(v), "array")
        .when(F.is_variant_null(v), "null")
        .when(scalar == "STRING", "string")
        .when(scalar == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def nonempty_object(v: Column) -> Column:
    """True when the variant is an object holding at least one key."""
    return F.coalesce(
        is_object(v) & (F.size(_get(v, "$", "map<string,variant>")) > 0), F.lit(False)
    )
