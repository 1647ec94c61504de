"""Personal data against plain patterns, on made-up texts dense with near misses."""

import random
import re

from keyflow.llm.personal_data import BASE_KINDS, find_personal_data, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def plain(text):
    return [(k, m.start(), m.end()) for k in BASE_KINDS for m in re.finditer(PATTERNS[k], text or "") if valid(k, m[0])]


def base(text):
    return [s for s in find_personal_data(text) if s[0] in BASE_KINDS]


def test_random_texts_give_the_spans_of_the_patterns():
    pick = random.Random(5)
    parts = ["a", "b.c", "@", ".", "-", "+", "1", "25", "256", " ", "(", ")", "é", "😀", "\n", "4111 1111 1111 1111",
             "4111111111111111", "10.0.0.1", "+44 20 7946 0958", "x@y.example", "://", "user", "iban ", "٣", "%"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 14)))
        assert base(text) == plain(text), text


def test_numbers_pass_only_with_their_check_digit():
    assert base("card 4111-1111-1111-1111.") == [("card", 5, 24)]
    assert base("card 4111-1111-1111-1112.") == []


def test_identifiers_announced_by_a_cue():
    text = "IBAN: GB82 WEST 1234 5698 7654 32, account number 12345678"  # a published example number
    found = {k: text[a:b] for k, a, b in find_personal_data(text)}
    assert found["iban"] == "GB82 WEST 1234 5698 7654 32"
    assert found["account"] == "12345678"


def test_cues_and_handles_in_their_usual_spellings():
    for text, kind, want in [  # made-up numbers and names
            ("Tax ID 12-3456789", "account", "12-3456789"), ("Social Security Number: 078-05-1120", "account", "078-05-1120"),
            ("Account Number: 12345678", "account", "12345678"), ("ACCOUNT NUMBER 12345678", "account", "12345678"),
            ("Passport No. X1234567", "account", "X1234567"), ("ask @some_one.", "handle", "@some_one")]:
        assert [t for t in find_personal_data(text) if t[0] == kind] == [(kind, text.index(want), text.index(want) + len(want))], text
    assert find_personal_data("at @host.example") == []


def test_handles_and_personal_addresses():
    text = "see @some_one or https://example.org/~someone/x"
    assert [(k, text[a:b]) for k, a, b in find_personal_data(text)] == [
        ("profile_url", "https://example.org/~someone"), ("handle", "@some_one")]


def test_long_texts_take_time_in_proportion():
    for part in ("1", "a@", "1.", "+1", "a.", "://", "- "):
        find_personal_data(part * 1_000_000)


def test_column_of_texts(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "a@b.example 😀 c@d.example")]
    found = spark.createDataFrame(rows, "kind int, text string").select("kind", personal_data("text").alias("s"))
    assert sorted((r.kind, [tuple(s) for s in r.s]) for r in found.collect()) == [
        (1, []), (1, []), (2, []), (3, [("email", 0, 11), ("email", 14, 25)])]
