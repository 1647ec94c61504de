"""Languages of a text, as a mixture fitted by expectation-maximisation.

Each language is a distribution over hashed byte n-grams of lower-cased words.
A text may hold several: expectation-maximisation finds the shares of the
languages under which its n-grams are likeliest, and a language is added to
the set only while the gain in likelihood exceeds a penalty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BUCKET_BITS = 15
UNKNOWN = "und"
WORD_CHARACTER = re.compile(r"[^\W\d_]")  # letters, and number signs such as ½
NOT_LETTERS = re.compile(r"[\W\d_]+")

# Each language is learned from about this many labelled texts at most.
TEXTS_PER_LANGUAGE = 4_000


def has_letter(text: str) -> bool:
    return any(match[0].isalpha() for match in WORD_CHARACTER.finditer(text))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's byte trigrams, word edges included, and their counts."""
    letters = f" {NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-8", "replace")
    b = np.frombuffer(letters, np.uint8).astype(np.uint32)
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    counts = np.bincount((code * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS),
                         minlength=1 << BUCKET_BITS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Learn from ``labelled`` (id, text, lang): language names and log-free n-gram probabilities.

    About ``texts_per_language`` texts of each language are used at most, chosen
    by a hash of the id. The model has one row of 2^15 numbers for each language.
    Rows without a text or a language don't count, repeated ones count again, and
    without any the model knows no language.
    """
    labelled = labelled.select("id", "text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    rates = labelled.groupBy("lang").count().select(
        "lang", F.least(F.lit(1.0), texts_per_language / F.col("count")).alias("rate"))
    # One row per language, so the texts stay where they are.
    chosen = labelled.join(F.broadcast(rates), "lang").filter(
        F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.col("rate") * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found, n = ngram_counts(text)
                totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))[found] += n
        for lang, n in totals.items():
            kept = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": kept, "n": n[kept]})

    counts = (chosen.select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), 1 << BUCKET_BITS), 0.5)
    table[[names.index(x) for x in counts["lang"]], counts["bucket"]] += counts["n"]
    return names, table / table.sum(axis=1, keepdims=True)


def mixture(likelihood: np.ndarray, counts: np.ndarray, penalty: float = 0.02,
            rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """The chosen languages' rows in ``likelihood`` and their shares, greatest first.

    ``penalty`` is the gain in log-likelihood per n-gram that a further language
    must bring, besides half the logarithm of the number of n-grams.
    """
    total = counts.sum()

    def shares(rows):
        p = likelihood[rows]
        pi = np.full(len(rows), 1 / len(rows))
        for _ in range(rounds if len(rows) > 1 else 0):
            new = pi * (p @ (counts / (pi @ p))) / total
            moved, pi = np.abs(new - pi).max(), new
            if moved < 1e-3:
                break
        return pi, counts @ np.log(pi @ p)

    order = np.argsort(-shares(np.arange(len(likelihood)))[0], kind="stable")
    best = order[:1], *shares(order[:1])
    for k in range(2, len(order) + 1):
        pi, fit_k = shares(order[:k])
        if fit_k - best[2] <= penalty * total + 0.5 * np.log(total):
            break
        best = order[:k], pi, fit_k
    by_share = np.argsort(-best[1], kind="stable")
    return best[0][by_share], best[1][by_share]


def languages(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> Column:
    """Languages of a text with their shares, greatest first: an array of (lang, share).

    A text that is NULL or has no letter, or a model without languages, gives
    one entry ``und`` with share 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(text: str | None) -> list[tuple[str, float]]:
        names, table = shared.value
        if not text or not names or not has_letter(text):
            return [(UNKNOWN, 0.0)]
        found, counts = ngram_counts(text)
        rows, pi = mixture(table[:, found], counts)
        return [(names[r], float(min(1.0, p))) for r, p in zip(rows, pi)]

    return F.udf(identify, "array<struct<lang:string,share:double>>", useArrow=True)(F.col(text))
