"""Packing against the tokenizer itself, a plain best-fit search and an exact round trip."""

import os
import random
from zlib import crc32

import numpy as np
import pytest

from keyflow.llm import packing


def plain_best_fit(lengths, window):
    rooms, placed = [], [None] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = min((r for r in rooms if r >= lengths[i]), default=None)
        at = rooms.index(room) if room is not None else len(rooms)
        if room is None:
            rooms.append(window)
        placed[i] = at, window - rooms[at]
        rooms[at] -= lengths[i]
    return placed, sorted(rooms)


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_rooms_left_equal_those_of_a_plain_search(window):
    pick = random.Random(window)
    for _ in range(200):
        lengths = [pick.randint(1, window) for _ in range(pick.randint(0, 60))]
        placed = packing.best_fit_decreasing(lengths, window)
        used = {}
        for (at, offset), n in sorted(zip(placed, lengths)):
            assert offset == used.get(at, 0)  # gapless
            used[at] = offset + n
        assert sorted(window - u for u in used.values()) == plain_best_fit(lengths, window)[1]


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_equal_those_of_the_tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    plain = Tokenizer.from_file(tokenizer_file)
    pick = random.Random(1)
    parts = ["a", "Word", "ÀÉ", "ß", "İ", "don't", "we'll", "'s", "'", "12", "3", ".", ",", "!", "(", " ", "\n", "\t", "\xa0", " ", "\x1c",
             "\x85", "é", "😀", "中文", "ﬁ", "<|endoftext|>", "<|startoftext|>", "<|", "ſ", "µ", "ª", "_", "&amp;", "\x00", "​", "ÿ", "Ÿ"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 10)))
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_hold_each_document_whole(spark, tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    pick = random.Random(2)
    texts = [None, "", "one", "one", "long " * 9000, "x " * 2047, "x " * 2048] + [
        " ".join(pick.choices(["some", "words", "here,"], k=pick.randint(1, 900))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    pieces = packing.pack(docs, tokenizer_file, with_ids=True).collect()
    by_doc, windows = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        got = by_doc.setdefault(p.doc_id, [])
        assert p.start == len(got) and p.length == len(p.ids) > 0
        assert p.ids_crc32 == crc32(np.array(p.ids, "<u4").tobytes())
        got += p.ids
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, t in enumerate(texts):
        assert by_doc[i] == plain.encode(t or "", add_special_tokens=False).ids + [1]
    assert all(p.doc_tokens == len(by_doc[p.doc_id]) for p in pieces)
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    assert packing.pack(docs.limit(0), tokenizer_file).count() == 0
