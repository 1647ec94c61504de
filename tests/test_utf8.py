"""UTF-8 text and first-bad-byte reports against Python's own UTF-8 decoder.

Python's decoder follows the Unicode recommendation of one U+FFFD per
maximal ill-formed subsequence, so it states the expected text, validity and
first bad position directly.
"""

import os
from datetime import datetime

from keyflow.operators import reports as R
from keyflow.operators.messages import distinct_messages
from keyflow.schemas import ENVELOPE

# Byte strings made up for the test: well-formed text and each kind of
# ill-formed sequence.
SAMPLES = [
    b'{"id": "a"}',
    "café 日本 \U0001f600\n".encode("utf-8"),
    b"",
    b"\xc0\xaf",               # overlong slash
    b"ab\xed\xa0\x80cd",       # encoded surrogate
    b"\x80abc",                # stray continuation byte
    b"abc\xe2\x82",            # truncated three-byte sequence
    b"x\xf5\xff\xfey",         # bytes that never occur in UTF-8
    b"\xf0\x9f\x98",           # truncated four-byte sequence
    b"ok\xc3\xa9\xe0\x80\x80", # overlong three-byte form after valid text
    None,
]


def expected(value):
    if value is None:
        return None, None, None, None
    text = value.decode("utf-8", errors="replace")
    try:
        value.decode("utf-8")
        return text, True, len(value), None
    except UnicodeDecodeError as err:
        return text, False, len(value), err.start


def messages(spark, values):
    rows = [(None, v, "t", 0, i, datetime(2024, 3, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_text_validity_and_first_bad_byte_match_python(spark):
    df = messages(spark, SAMPLES)
    texts = {r.offset: r for r in R.bytes_report(df).collect()}
    bad = {r.offset: r for r in R.invalid_utf8(df).collect()}
    for i, value in enumerate(SAMPLES):
        text, ok, n, first_bad = expected(value)
        assert texts[i].text == text, i
        assert texts[i].valid_utf8 == ok, i
        assert texts[i].n_bytes == n, i
        if ok is False:
            assert bad[i].first_bad_byte == first_bad, i
            assert bad[i].n_bytes == n, i
        else:
            assert i not in bad, i


def test_reports_match_python_on_topic_tables(spark, data_dir):
    for name in ["sf0.001", "odd"]:
        path = os.path.join(data_dir, name, "topic_messages.parquet")
        df = distinct_messages(spark.read.parquet(path))
        values = {(r.partition, r.offset): r.value for r in df.select("partition", "offset", "value").collect()}
        texts = R.bytes_report(df).collect()
        assert len(texts) == len(values)
        for r in texts:
            value = values[(r.partition, r.offset)]
            text, ok, n, _ = expected(None if value is None else bytes(value))
            assert (r.text, r.valid_utf8, r.n_bytes) == (text, ok, n)
        for r in R.invalid_utf8(df).collect():
            _, ok, n, first_bad = expected(bytes(values[(r.partition, r.offset)]))
            assert ok is False and (r.n_bytes, r.first_bad_byte) == (n, first_bad)
        n_bad = sum(1 for v in values.values() if v is not None and expected(bytes(v))[1] is False)
        assert R.invalid_utf8(df).count() == n_bad
