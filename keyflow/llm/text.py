"""Column expressions and byte tables shared by the text operators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters A-Z to lower case, every other ASCII character but digits and a-z to a blank.
# Bytes above 127 (parts of non-ASCII characters) stay.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if chr(b) in string.ascii_letters
    else b if b > 127 or chr(b) in string.digits else 32
    for b in range(256))


# Tables of up to this many short rows (some 50 MB) are sent to every task.
SHORT_TABLE = 500_000


def short_table(df: DataFrame, most: int = SHORT_TABLE) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``most`` rows, else as it is.

    The rows are counted, so ``df`` should be cheap to compute.
    """
    return F.broadcast(df) if df.count() <= most else df


def whole_text(text: str | Column) -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, between: str = r"[ \x09-\x0D]+") -> Column:
    """The non-empty parts of ``text`` between matches of a pattern (default: ASCII blanks)."""
    return F.array_remove(F.split(text, between), "")


def id_remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of an id's text modulo ``divisor``: a fixed way to set documents apart."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


PIECE = 1 << 22  # characters of a text that are taken apart at once


def lowered_pieces(text: str | None, run: re.Pattern) -> Iterator[str]:
    """The text with A-Z in lower case, in pieces that never cut a match of ``run`` in two.

    ``run`` matches any longest run of characters of one kind. NULL is an empty text.
    """
    text, at = text or "", 0
    while at < len(text):
        end = at + PIECE
        if match := run.match(text, end - 1):
            end = match.end()
        yield text[at:end].encode("utf-8", "replace").lower().decode()
        at = end
