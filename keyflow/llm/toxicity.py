"""Toxicity scores from a sparse logistic regression trained by FTRL-proximal.

Features are the hashed words, word pairs and pairs with one word skipped that
a text holds (present or not). The follow-the-regularised-leader update gives
each weight its own learning rate and sets a weight to exactly zero unless the
evidence for it outgrows an L1 penalty, so the model is short enough to send
to every executor whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text import WORD_BYTES, whole_text

FEATURE_BITS = 20
BIAS = 1 << FEATURE_BITS  # the index of the constant feature

# The classifier is fitted on at most about this many labelled texts.
TRAINING_ROWS = 16_000


def features(text: str) -> np.ndarray:
    """Indices of the n-grams and skip-grams of a text, with repeats."""
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    mixed = [one * np.uint64(0x9E3779B97F4A7C15)]
    for gap, salt in ((1, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9)):
        mixed.append((one[:-gap] * np.uint64(salt) + one[gap:]) * np.uint64(0x9E3779B97F4A7C15))
    return (np.concatenate(mixed) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def train(rows: list[tuple[np.ndarray, int]], alpha: float = 0.6, beta: float = 1.0,
          sparsity: float = 0.12, l2: float = 0.1, epochs: int = 3) -> np.ndarray:
    """Weights after ``epochs`` passes of FTRL-proximal; the last one is the bias.

    The L1 penalty is ``sparsity`` times the root of the number of rows, as the
    evidence that chance alone piles up for a feature grows at that rate.
    """
    l1 = np.full(BIAS + 1, sparsity * math.sqrt(len(rows)))
    l1[BIAS] = 0  # the bias tells how rare toxic texts are, however few rows there are
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(i):
        zi = z[i]
        w = -(zi - np.sign(zi) * l1[i]) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(zi) <= l1[i], 0.0, w)

    for _ in range(epochs):
        for index, label in rows:
            w = weights(index)
            error = 1 / (1 + math.exp(-max(-35.0, min(35.0, w.sum())))) - label
            squared = n[index]
            z[index] += error - (np.sqrt(squared + error * error) - np.sqrt(squared)) / alpha * w
            n[index] = squared + error * error
    return weights(np.arange(BIAS + 1))


def fit(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Train on ``labelled`` (id, text, label 0 or 1) and return the dense weights.

    When there are more rows, about ``training_rows`` of them are used, chosen
    by a hash of the id so that a rerun learns the same. Rows without a label
    are left out; without any rows every text scores 0.5.
    """
    labelled = labelled.filter("label IS NOT NULL")
    share = min(1.0, training_rows / max(1, labelled.count()))
    chosen = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def in_one_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(key, np.append(np.unique(features(text)), BIAS), int(label))
                for b in batches for key, text, label in zip(b["id"], b["text"], b["label"])]
        # Shuffled by a hash, the same way whatever order the rows came in.
        rows.sort(key=lambda r: (crc32(str(r[0]).encode()), str(r[0])))
        w = train([r[1:] for r in rows])
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"feature": kept, "weight": w[kept]})

    model = (chosen.select("id", whole_text("text").alias("text"), "label").repartition(1)
             .mapInPandas(in_one_task, "feature long, weight double").toPandas())
    weights = np.zeros(BIAS + 1)
    weights[model["feature"].to_numpy(np.int64)] = model["weight"]
    return weights


def scorer(df: DataFrame, weights: np.ndarray):
    """A function from a text column to its toxicity between 0 and 1.

    NULL and empty texts get the score of a text without any word.
    """
    index = np.flatnonzero(weights[:BIAS])
    model = df.sparkSession.sparkContext.broadcast(
        (np.isin(np.arange(BIAS), index), index, weights[index], weights[BIAS]))

    def score(text: str | None) -> float:
        known, kept, values, bias = model.value
        found = features(text or "")
        found = np.unique(found[known[found]])
        return float(1 / (1 + math.exp(-max(-700.0, min(700.0, bias + values[np.searchsorted(kept, found)].sum())))))

    return F.udf(score, "double", useArrow=True)


def toxicity(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """The toxicity of each row's text."""
    return scorer(docs, weights)(F.col(text))
