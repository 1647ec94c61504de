"""Packing tokenized documents into training windows by best-fit decreasing.

A document's tokens are first cut into full windows. What remains of each
document is shorter than a window; these remainders are placed longest first,
each in the open window with the least room that still holds it. A segment
tree over the possible amounts of room finds that window in a few steps.

Each task packs the documents of its own partition, so nothing is shuffled and
a lost task is simply run again. Remainders are packed in groups of about
``GROUP_TOKENS`` tokens, which bounds a task's memory at the price of one
partly filled window or so for each group.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text import whole_text

WINDOW = 2048
END_ID = 1
GROUP_TOKENS = 24 << 20
CACHED_WORDS = 1_000_000

LETTERS_THEN_MARKS = re.compile(r"([a-zA-Z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-&(-/:-@]*)")

# These separate words for Python's split, but not for tokenizers.
SEPARATORS = "\x1c\x1d\x1e\x1f"
BLANKS = re.compile(rf"[^\S{SEPARATORS}]+")

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class RoomTree:
    """Open windows by the room they have left, in a segment tree over 0..size-1.

    A node is true if a window below it is open.
    """

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.any = bytearray(2 * self.size)
        self.open: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, window: int) -> None:
        self.open[room].append(window)
        node = room + self.size
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (room, window) with the least room of at least ``length``."""
        node = length + self.size
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.any[2 * node])
        room = node - self.size
        window = self.open[room].pop()
        if not self.open[room]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return room, window


def best_fit_decreasing(lengths: list[int], window: int = WINDOW) -> list[tuple[int, int]]:
    """(window number, offset in it) of each length; equal lengths keep their order."""
    tree, placed, windows = RoomTree(window), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, at = tree.take(lengths[i]) or (window, windows)
        windows += at == windows
        placed[i] = at, window - room
        if room > lengths[i]:
            tree.add(room - lengths[i], at)
    return placed


class WordEncoder:
    """Token ids of whole texts, through a cache of the ids of blank-separated words.

    It suits byte-level tokenizers that lower-case text, drop white space and
    split letters from punctuation before they look for tokens.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.ids: dict[str, bytes] = {}
        # How the tokenizer writes the bytes of each letter beyond ASCII.
        to_bytes = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelled = {ord(c): to_bytes(c)[0][0] for c in map(chr, range(128, 256)) if c.isalpha()}

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        words = text.split()
        if any(map(text.__contains__, SEPARATORS)):
            words = [w for w in BLANKS.split(text) if w]
        try:
            return b"".join(map(self.ids.__getitem__, words))
        except KeyError:
            if len(self.ids) > CACHED_WORDS:
                self.ids.clear()
            for word in set(words):
                if word not in self.ids:
                    self.ids[word] = self._encode_word(word)
            return b"".join(map(self.ids.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        """Plain Latin letters go straight to the tokenizer's model, which is faster."""
        parts = LETTERS_THEN_MARKS.fullmatch(word)
        if not parts:
            return self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        letters, marks = parts[1].lower(), parts[2]
        ids = self.ids.get(letters)
        if ids is None:
            ids = self._packed(t.id for t in self.tokenizer.model.tokenize(letters.translate(self.spelled)))
            self.ids[letters] = ids
        if marks and marks not in self.ids:
            self.ids[marks] = self._packed(self.tokenizer.encode(marks, add_special_tokens=False).ids)
        return ids + self.ids[marks] if marks else ids

    @staticmethod
    def _packed(ids) -> bytes:
        return array("I", ids).tobytes()


_encoders: dict[int, WordEncoder] = {}


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text): one row for each piece of a document.

    ``start`` counts the document's tokens before the piece, ``sequence_id`` and
    ``offset`` say where it lies, ``ids_crc32`` is a checksum of its ids and
    ``doc_tokens`` the document's length with its end id. ``with_ids`` adds the
    ids themselves. NULL or empty texts give one piece with the end id alone;
    rows that share a doc_id are packed as documents of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_ID], "<u4").tobytes()
    names = [x.split()[0] for x in PIECES.split(", ")] + ["ids"] * with_ids

    def pack_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = crc32(definition.value.encode())
        encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(definition.value))
        sequence = TaskContext.get().partitionId() << 32
        full, rest, waiting = [], [], 0

        def piece(doc_id, ids, start, stop, total, *place):
            part = ids[4 * start:4 * stop]
            row = [doc_id, start, stop - start, crc32(part), total, *place]
            return [*row, np.frombuffer(part, "<u4").astype(np.int32)] if with_ids else row

        def placed():
            nonlocal sequence
            spots = best_fit_decreasing([r[2] for r in rest], window)
            rows = [[*r[:5], sequence + at, offset, *r[5:]] for r, (at, offset) in zip(rest, spots)]
            sequence += 1 + max((at for at, _ in spots), default=-1)
            return pd.DataFrame(rows, columns=names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total - window + 1, window):
                    full.append(piece(doc_id, ids, start, start + window, total, sequence, 0))
                    sequence += 1
                if total % window:
                    rest.append(piece(doc_id, ids, total - total % window, total, total))
                    waiting += total % window
                if waiting >= GROUP_TOKENS:
                    yield placed()
                    rest, waiting = [], 0
            yield pd.DataFrame(full, columns=names)
            full = []
        yield placed()

    return docs.select("doc_id", whole_text("text").alias("text")).mapInPandas(
        pack_partition, PIECES + ", ids array<int>" * with_ids)
