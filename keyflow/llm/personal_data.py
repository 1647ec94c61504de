"""Personal data in text, found by expanding from anchors.

An Aho-Corasick automaton reads each text once and stops at anchors: at-signs,
URL schemes, digits, plus-signs before a digit, and words that announce an
identifier. At each anchor a small deterministic parser finds how far the
address or number reaches and checks it. No parser reads a stretch of text
twice, so a long run of digits or letters costs no more than other text.
"""

from __future__ import annotations

import re
import string
from functools import cache

import ahocorasick
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans are listed. The first four are matched by
# fixed patterns, the others depend on their surroundings.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "profile_url", "handle", "iban", "account")

CUES = ("iban", "account", "acct", "passport", "ssn", "social security", "tax id")

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE_REST = re.compile(r"[ ().0-9-]*+")
HANDLE = re.compile(r"[A-Za-z_][A-Za-z0-9_]{2,29}(?![A-Za-z0-9_@]|\.[A-Za-z0-9])")
# An address that names a person: a login before the host, or a personal path.
PERSONAL_URL = re.compile(
    r"(?:[^\s/?#@]{1,256}@[^\s/?#@]{1,256}|[^\s/?#@]{1,256}/(?:~|users?/|profiles?/|people/)[\w.-]{2,64})")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
ACCOUNT = re.compile(
    r"(?: {0,3}(?i:number|no\.?|id|#))? {0,3}[:=#]? {0,3}([A-Z]{0,4}[0-9](?:[ -]?[A-Z0-9]){4,33})(?![A-Za-z0-9])")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", "at")
    found.add_word("://", "scheme")
    for digit in string.digits:
        found.add_word(digit, "digit")
        found.add_word("+" + digit, "plus")
    for cue in CUES:
        found.add_word(cue, "cue")
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Whether an account number's check digits fit (remainder 1 modulo 97)."""
    packed = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1


def find_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every span, by kind as in ``KINDS``, then start.

    Positions count code points, the end is exclusive. NULL has no spans.
    """
    found = []
    email_from = number_from = dotted_from = phone_from = 0
    for last, anchor in _anchors().iter((text or "").translate(LOWER)):  # cues count in any case
        if anchor == "digit":
            if last >= number_from:
                number_from = NUMBER.match(text, last).end()
                if number_from - last >= 13:
                    digits = text[last:number_from].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and passes_luhn(digits):
                        found.append(("card", last, number_from))
            if last >= dotted_from:
                dotted_from = DOTTED.match(text, last).end()
                found += _ip_addresses(text, last, dotted_from)
        elif anchor == "at" and last >= email_from:
            start = last
            while start > email_from and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last:
                if domain := DOMAIN.match(text, last + 1):
                    email_from = domain.end()
                    found.append(("email", start, email_from))
            elif handle := HANDLE.match(text, last + 1):
                if last == 0 or not text[last - 1].isalnum():
                    found.append(("handle", last, handle.end()))
        elif anchor == "plus" and last > phone_from:
            rest = PHONE_REST.match(text, last + 1).group().rstrip(" ().-")
            if len(rest) >= 2:
                phone_from = last + 1 + len(rest)
                if 9 <= 1 + sum(map(str.isdigit, rest)) <= 15:
                    found.append(("phone", last - 1, phone_from))
        elif anchor == "scheme":
            if address := PERSONAL_URL.match(text, last + 1):
                start = last - 2
                while start > last - 12 and start > 0 and text[start - 1].isalpha():
                    start -= 1
                found.append(("profile_url", start, address.end()))
        elif anchor == "cue":
            if account := ACCOUNT.match(text, last + 1):
                if sum(map(str.isdigit, account[1])) >= 5:
                    kind = "iban" if IBAN.fullmatch(account[1]) and is_iban(account[1]) else "account"
                    found.append((kind, *account.span(1)))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def _ip_addresses(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Addresses in one run of numbers joined by dots: four numbers each, from the left."""
    parts = text[start:end].split(".")
    found = []
    for i in range(0, len(parts) - 3, 4):
        stop = start + len(".".join(parts[i:i + 4]))
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[i:i + 4]):
            found.append(("ip", start, stop))
        start = stop + 1
    return found


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column: an array of (kind, start, end)."""
    find = F.udf(find_personal_data, "array<struct<kind:string,start:int,end:int>>", useArrow=True)
    return find(text)
