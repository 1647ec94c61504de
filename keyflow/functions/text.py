"""Bytes, UTF-8 and storage-key text functions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, StringType

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
_BLANK = r"^\s*\z"


def is_blank(text: Column) -> Column:
    """True for an empty text or one made only of white space."""
    return text.rlike(_BLANK)


def raw_text(value: Column) -> Column:
    """The bytes reinterpreted as text, without validation."""
    return value.cast("string")


def valid_utf8(value: Column) -> Column:
    """True when the bytes are well-formed UTF-8; NULL for NULL."""
    return F.is_valid_utf8(raw_text(value))


def utf8_text(value: Column) -> Column:
    """The bytes decoded as UTF-8, each maximal ill-formed part as U+FFFD."""
    return F.make_valid_utf8(raw_text(value))


def n_bytes(value: Column) -> Column:
    return F.octet_length(value)


@pandas_udf(IntegerType())
def _first_bad_byte(values: pd.Series) -> pd.Series:
    def position(b):
        if b is None:
            return None
        try:
            bytes(b).decode("utf-8")
        except UnicodeDecodeError as err:
            return err.start
        return None

    return values.map(position).astype("Int32")


def first_bad_byte(value: Column) -> Column:
    """Zero-based byte position where the first ill-formed UTF-8 part starts.

    Only meaningful on values already known to be invalid; callers filter with
    ``valid_utf8`` first so the Python step sees just those rows.
    """
    return _first_bad_byte(value)


def decode_storage_key(key: Column) -> Column:
    """Decode a URL-encoded object key: ``+`` is a blank, ``%XX`` a byte.

    A percent sign that starts no such group stays as it is.
    """
    return F.try_url_decode(F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))


# Letters that Unicode does not decompose into a base letter and marks,
# written as their plain Latin spelling.
PLAIN_LETTERS = {"ø": "o", "ł": "l", "đ": "d", "ð": "d", "þ": "th", "æ": "ae",
                 "œ": "oe", "ß": "ss", "ı": "i"}


@pandas_udf(StringType())
def _fold_name(values: pd.Series) -> pd.Series:
    def fold(text):
        if text is None:
            return None
        lowered = text.casefold()
        plain = "".join(PLAIN_LETTERS.get(ch, ch) for ch in lowered)
        bare = "".join(ch for ch in unicodedata.normalize("NFKD", plain)
                       if not unicodedata.combining(ch))
        letters = "".join(ch for ch in bare if ch.isalpha())
        return letters or None

    return values.map(fold)


def fold_name(name: Column) -> Column:
    """A name reduced to its lower-case letters without accents, so that
    case, accents, apostrophes, blanks and symbols do not tell names apart."""
    return _fold_name(name)
