"""Secrets against plain patterns, and through layers of encoding. All credentials are made up."""

import base64
import gzip
import random
import re
import time
import tracemalloc
from urllib.parse import quote

from keyflow.llm.hidden_secrets import find_secrets, mask_secrets, masked

PATTERNS = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
SECRET = "password = hunter2hunter2"


def plain(text):
    spans = [(m.start(), i, m.end(), k) for i, (k, (p, group, least)) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text) if len(m[group]) >= least]
    return [(k, start, end) for start, _, end, k in sorted(spans)]


def test_random_texts_give_the_spans_of_the_patterns():
    pick = random.Random(6)
    parts = ["password", "Token", "API_KEY", "ſecret", "toKen", "apikey", "=", ":", " ", '"', "'", "abc", "012345", "-", "é",
             "AKIA", "ABCDEFGH12345678", "deadbeef" * 3, "A", "f" * 23, "\n", "=="]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert [s[:3] for s in find_secrets(text) if s[3] == 0] == plain(text), text


def test_every_encoding_is_unwrapped_also_nested():
    b64 = lambda data: base64.b64encode(data).decode()
    layers = [quote(SECRET.replace("w", "%77")), "".join(f"\\u{ord(c):04x}" for c in SECRET), b64(SECRET.encode()),
              b64(gzip.compress(SECRET.encode())), b64(b64(quote(SECRET).encode()).encode())]
    for hidden in layers:
        text = f"é some words {hidden} and more"
        found = [s for s in find_secrets(text) if s[3] > 0]
        assert found and "hunter2" not in mask_secrets(text)
        assert all(text[a:b] in hidden for _, a, b, _ in found)
        assert mask_secrets(text).startswith("é some words ") and mask_secrets(text).endswith(" and more")


def test_every_copy_of_an_encoded_secret_is_found():
    hidden = base64.b64encode(SECRET.encode()).decode()
    text = f"first {hidden} then {hidden}\n{hidden}"
    assert [text[a:b] for _, a, b, _ in find_secrets(text)] == [hidden] * 3
    assert mask_secrets(text) == "first [secret] then [secret]\n[secret]"


def test_unprintable_characters_hide_no_secret():
    for odd in "\ufeff", "\xa0", "\u3000", "\u200d", "\f", "\0":
        for pack in bytes, gzip.compress:
            hidden = base64.b64encode(pack(f"{odd} {SECRET}".encode())).decode()
            assert mask_secrets(f"a {hidden} b") == "a [secret] b", repr(odd)


def test_base64_is_found_after_other_characters_and_over_line_ends():
    long = " ".join(str(i * i) for i in range(60))
    for data in SECRET.encode(), gzip.compress(SECRET.encode()):
        hidden = base64.b64encode(data).decode()
        for before in "https://example.com/d/", "https://example.com/abc/", "name_", "a-b-", "abc/":
            assert mask_secrets(f"see {before}{hidden} now") == f"see {before}[secret] now"
    for data in f"{long[:50]} {SECRET} {long}".encode(), gzip.compress(f"{long} {SECRET}".encode()):
        for end in "\n", "\r\n", "\n  ":
            wrapped = base64.encodebytes(data).decode().strip().replace("\n", end)
            text = f"é {wrapped} z"
            assert any(wrapped[:76] in text[a:b] and end in text[a:b] for _, a, b, _ in find_secrets(text))
    hidden = base64.b64encode(SECRET.encode()).decode().rstrip("=")
    assert mask_secrets(f"{hidden}\nThe next line") == "[secret]\nThe next line"


def test_secrets_in_parts_that_unpack_to_much_are_found():
    for before in (40 << 20, (16 << 20) - 10):  # the second one lies across two pieces
        bomb = base64.b64encode(gzip.compress(b" " * before + SECRET.encode() + b" " * 1000)).decode()
        assert [s[:3] for s in find_secrets(f"x {bomb} y")] == [("assign", 2, 2 + len(bomb))]


def peak_of(text):
    tracemalloc.start()
    found = find_secrets(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return found, peak


def test_memory_and_time_stay_low():
    found, peak = peak_of("some words, " * 850_000 + "pass%77ord=hunter2hunter2")
    assert len(found) == 1 and peak < 100 << 20
    start = time.monotonic()
    nested = "a b " * 25_000 + "pass%" + "25" * 800 + "77ord=hunter2hunter2"
    assert ("assign", 100_000, len(nested), 1) in find_secrets(nested)
    assert time.monotonic() - start < 1


def test_null_and_clean_texts_stay(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "plain text"), (4, f"a {SECRET} b")], "id int, text string")
    assert {r.id: r.text for r in df.select("id", masked("text").alias("text")).collect()} == {
        1: None, 2: "", 3: "plain text", 4: "a [secret] b"}


def test_long_texts_take_time_in_proportion():
    for part in ("a", "token", "token ", "%41", "=", "\\u0041", "f", "ab/x", "%2541 ", "eHh4eHh4eHh4/"):
        find_secrets(part * 300_000)
