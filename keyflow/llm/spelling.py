"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Comparing all words would take too long, and so would looking up every
word that one edit can make with a whole alphabet. Instead the letters are hashed
to a few symbols. Near words have near reduced words, and a reduced word has few
neighbours: all of them are generated and joined with the reduced vocabulary, and
only the words that meet there are compared letter by letter.

Before the join a Bloom filter of the reduced vocabulary, of a fixed size, drops
the neighbours that no word reduces to. It never drops one that exists.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text import lowered_pieces

WORD = re.compile("[A-Za-zÀ-ÿ]+")

SYMBOLS = 16
HELD_WORDS = 1_000_000  # counted in a task before they are passed on
SLICES, SLICE_BITS = 64, 21  # the filter takes 64 * 2^21 bits, 16 MB, whatever the vocabulary

# Codes of reduced words are sums of symbol * BASE^place modulo 2^64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word of ``docs`` (text) occurs, A-Z in lower case: word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                for piece in lowered_pieces(text, WORD):
                    n.update(WORD.findall(piece))
            if len(n) > HELD_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(n), "n": list(n.values())})
                n.clear()
        if n:
            yield pa.RecordBatch.from_pydict({"word": list(n), "n": list(n.values())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of one length at a time: their rows, their symbols (from 1) and powers of the base."""
    lengths = words.str.len().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words.iloc[rows]).encode("utf-32-le"), np.uint32).reshape(len(rows), length)
        # A multiplicative hash, so that letters next to each other get different symbols.
        symbols = (letters * np.uint32(2654435769) >> np.uint32(16)) % SYMBOLS + 1
        powers = np.cumprod(np.r_[np.uint64(1), np.full(length, BASE)], dtype=np.uint64)
        yield rows, symbols.astype(np.uint64), powers


def _codes(words: pd.Series) -> np.ndarray:
    codes = np.zeros(len(words), np.uint64)
    for rows, symbols, powers in _by_length(words):
        codes[rows] = (symbols * powers[:-1]).sum(axis=1, dtype=np.uint64)
    return codes


def _neighbourhood(symbols: np.ndarray, powers: np.ndarray) -> Iterator[np.ndarray]:
    """Codes of the reduced words themselves and of all that one edit makes of them, a row for each word."""
    terms = symbols * powers[:-1]
    code = terms.sum(axis=1, dtype=np.uint64)
    before = np.zeros_like(code)  # the part of the code that stands before place i
    any_symbol = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    for i in range(len(powers)):
        after, new = code - before, any_symbol * powers[i]
        yield (before + after * BASE)[:, None] + new
        if i < len(powers) - 1:
            yield (code - terms[:, i])[:, None] + new
            yield (before + (after - terms[:, i]) * INVERSE)[:, None]
            before = before + terms[:, i]


def _bits(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of each code in the filter, both in the slice that its last bits name."""
    mixed, within = codes * np.uint64(0xD6E8FEB86659FD93), np.uint64((1 << SLICE_BITS) - 1)
    start = (codes & np.uint64(SLICES - 1)) << np.uint64(SLICE_BITS)
    return start | mixed >> np.uint64(64 - SLICE_BITS), start | mixed >> np.uint64(20) & within


def _filter(reduced: DataFrame) -> np.ndarray:
    """A Bloom filter of the codes in ``reduced`` (code), filled slice by slice."""
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = {}
        for batch in batches:
            for place in map(np.unique, _bits(batch["code"].to_numpy(np.int64).view(np.uint64))):
                for number in np.unique(place >> np.uint64(SLICE_BITS)):
                    bits = held.setdefault(number, np.zeros(1 << SLICE_BITS, bool))
                    bits[place[place >> np.uint64(SLICE_BITS) == number] & np.uint64((1 << SLICE_BITS) - 1)] = True
        for number, bits in held.items():
            yield pd.DataFrame({"slice": [number], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    filled = reduced.repartition(F.col("code").bitwiseAND(SLICES - 1)).select("code").mapInPandas(
        fill, "slice long, bits binary")
    whole = np.zeros((SLICES, 1 << SLICE_BITS - 3), np.uint8)
    for row in filled.collect():
        whole[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of near words of ``words`` (word, n; words are distinct): word, n, near, near_n."""
    code = F.pandas_udf(lambda w: pd.Series(_codes(w).view(np.int64)), "long")
    reduced = words.select("word", "n", code("word").alias("code")).checkpoint()
    held = words.sparkSession.sparkContext.broadcast(_filter(reduced))

    def generate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, symbols, powers in _by_length(batch["word"]):
                probes = [np.zeros((2, 0), np.int64)]
                for codes in _neighbourhood(symbols, powers):
                    hit = np.ones(codes.shape, bool)
                    for places in _bits(codes):
                        hit &= held.value[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 > 0
                    row, way = np.nonzero(hit)
                    if len(row):
                        probes.append(np.stack([rows[row], codes[row, way].view(np.int64)]))
                row, codes = np.unique(np.concatenate(probes, axis=1), axis=1)
                yield batch[["word", "n"]].iloc[row].assign(code=codes)

    probes = words.select("word", "n").mapInPandas(generate, "word string, n long, code long")
    known = reduced.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "code")
    return probes.join(known, "code").filter(F.levenshtein("word", "near", 1) == 1).drop("code")


def variants(docs: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2) -> DataFrame:
    """Words of ``docs`` (text) with the commoner word that each is a variant of: word, n, n_near, form, form_n, root.

    Words have at least ``shortest`` letters and occur ``fewest`` times or more (``n``).
    ``n_near`` counts the near words. ``form`` is the commonest of them (of equally
    common ones, the first by code points), if it occurs at least ``times`` (over 1) times
    as often as the word, else NULL. ``root`` is where following forms leads, the word itself
    where it has none. A NULL or empty text has no words; repeated rows count again;
    other columns don't matter; no words give no rows.
    """
    words = count_words(docs).filter((F.length("word") >= shortest) & (F.col("n") >= fewest)).checkpoint()
    # The least of (-n, word) is the commonest word, and the first of these.
    best = near_words(words).groupBy(F.col("word").alias("_word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    found = words.join(best, F.col("word") == F.col("_word"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")).checkpoint()
    return found.join(_roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame) -> DataFrame:
    """Where following forms ends, for each word that has a form: word, root.

    Every round doubles how far each word has come. Forms grow at least by a fixed
    factor in number, so a few rounds suffice.
    """
    ways = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ways.filter("moved").isEmpty():
            return ways.drop("moved")
        ways = ways.drop("moved")
