"""Language-model scores by prediction by partial matching, and word frequencies.

The model is a trie of byte contexts up to four bytes long with the bytes that
followed each. A byte is predicted from the longest known context; if it never
followed there, an escape is paid and the next shorter context decides, with
the bytes that the longer one knew ruled out. Counts are taken over the whole
training corpus, and all of them are kept.

The trie is never in one place. What a byte costs depends only on itself and
the bytes before it, so each such gram is judged once, next to the part of the
trie that it needs. Results for frequent grams, at most five million as each makes
up more than one in five million of the corpus, are sent to all tasks; the others
are joined. Frequent and other words are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyflow.llm.text import short_table, whole_text

ORDER = 4
SENT_SHARE = 2e-7  # grams and words above this share, 80 MB of each at most, are sent to all tasks
END_OF_TEXT = 0  # stands for the hash of the token that ends each text
FLUSH_BYTES = 4 << 20


def lowered(text: str) -> bytes:
    """UTF-8 bytes with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower()


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each blank-separated word, and the end of the text."""
    words = data.split()
    hashes = np.zeros(len(words) + 1, np.uint64)
    hashes[:-1] = np.fromiter(map(xxh64_intdigest, words, repeat(42)), np.uint64, len(words))
    return hashes.view(np.int64)


def grams(data: bytes) -> np.ndarray:
    """For each byte a number made of the ``ORDER`` bytes before it and itself."""
    b = np.frombuffer(bytes(ORDER) + data, np.uint8)
    code = np.zeros(len(data), np.uint64)
    for back in range(ORDER + 1):
        code = (code << np.uint64(8)) | b[back:back + len(data)]
    return code


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Trie:
    """Contexts and the bytes after them, as sorted arrays for each context length."""

    def __init__(self, counts: dict[int, tuple[np.ndarray, np.ndarray]]):
        """``counts[k]``: grams of k context bytes and a byte, and how often each was seen."""
        self.grams, self.n, self.contexts, self.levels = {}, {}, {}, {}
        for k in range(ORDER + 1):
            keys, n = counts.get(k, (np.zeros(0, np.uint64), np.zeros(0)))
            order = np.argsort(keys)
            self.grams[k], self.n[k] = keys[order].astype(np.uint64), n[order].astype(float)
            context, at = np.unique(self.grams[k] >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(at, self.n[k], len(context)), np.bincount(at, minlength=len(context))
            # What the next shorter context says of the bytes known here, to rule them out there.
            known_n, known_kinds = np.zeros(len(context)), np.zeros(len(context))
            # Escapes weigh as much as the kinds of bytes seen here, and as the times when
            # none followed because the text ended.
            escapes = kinds.astype(float)
            if k:
                shorter, there = self._find(self.grams[k - 1], self.grams[k] & np.uint64((1 << 8 * k) - 1))
                known_n = np.bincount(at, np.where(there, self.n[k - 1][shorter], 0), len(context))
                known_kinds = np.bincount(at, there, len(context))
                itself, there = self._find(self.grams[k - 1], context)
                escapes += np.where(there, np.maximum(0, self.n[k - 1][itself] - total), 0) if len(self.grams[k - 1]) else 0
            self.contexts[k] = context
            self.levels[k] = total, escapes, known_n, known_kinds

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), int), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def log10_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each gram, given the bytes before it."""
        out, left = np.zeros(len(codes)), np.arange(len(codes))  # places whose byte is not yet predicted
        ruled_n, ruled_kinds = np.zeros(len(left)), np.zeros(len(left))
        for k in range(ORDER, -1, -1):
            gram = codes[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            at, found = self._find(self.grams[k], gram)
            context, known = self._find(self.contexts[k], gram >> np.uint64(8))
            if not known.any():
                continue
            total, escapes, next_n, next_kinds = (x[context] for x in self.levels[k])
            escapes_left = escapes - ruled_kinds
            all_n = total - ruled_n + escapes_left
            n = np.where(found, self.n[k][at], escapes_left)
            paid = known & (n > 0)  # no escape is paid where every byte was ruled out
            out[left[paid]] += np.log10(n[paid] / all_n[paid])
            ruled_n = np.where(known, next_n, ruled_n)[~found]
            ruled_kinds = np.where(known, next_kinds, ruled_kinds)[~found]
            left = left[~found]
        # Bytes never seen share what is left evenly.
        seen = self.levels[0][1][0] if len(self.contexts[0]) else 0
        out[left] -= np.log10(256 - seen)
        return out


def count_corpus(docs: DataFrame) -> DataFrame:
    """How often each gram (kind 0) and word (kind 1) occurs in ``docs`` (text): kind, key, n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [(np.zeros(0, t), np.zeros(0, np.int64)) for t in (np.uint64, np.int64)]
        waiting, size = ([], []), 0

        def flush():
            for kind in (0, 1):
                if waiting[kind]:
                    keys, n = np.unique(np.concatenate(waiting[kind]), return_counts=True)
                    totals[kind] = _add_up(np.r_[totals[kind][0], keys], np.r_[totals[kind][1], n])
                    waiting[kind].clear()

        for batch in batches:
            for text in batch["text"]:
                data = lowered(text)
                waiting[0].append(grams(data))
                waiting[1].append(word_hashes(data))
                size += len(data)
                if size > FLUSH_BYTES:
                    flush()
                    size = 0
        flush()
        for kind, (keys, n) in enumerate(totals):
            for at in range(0, len(keys), 1 << 17):
                yield pd.DataFrame({"kind": kind, "key": keys[at:at + (1 << 17)].astype(np.int64), "n": n[at:at + (1 << 17)]})

    counted = docs.select(whole_text("text").alias("text")).mapInPandas(count, "kind int, key long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def trie_levels(counts: DataFrame) -> DataFrame:
    """How often each gram of ``k`` context bytes and a byte occurs, for all k: k, gram, n."""
    suffixes = F.array(*[F.struct(F.lit(k).alias("k"), F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("gram"))
                         for k in range(ORDER + 1)])
    return counts.filter("kind = 0").select(F.explode(suffixes).alias("s"), "n").groupBy("s.k", "s.gram").agg(
        F.sum("n").alias("n"))


def gram_scores(levels: DataFrame, codes: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of each of ``codes`` (gram; distinct): gram, gram_score.

    A gram and all that the two longest context lengths say of it share the
    bytes between its first and its last, and meet in one task by them. Shorter
    grams, of three bytes at most, are few in any corpus and sent to all tasks.
    """
    by_length = levels.filter(F.col("k") < ORDER - 1).toPandas().groupby("k")
    short = levels.sparkSession.sparkContext.broadcast(
        {k: (g["gram"].to_numpy(), g["n"].to_numpy()) for k, g in by_length})
    shared = (1 << 8 * (ORDER - 1)) - 1
    context, end = F.shiftright("gram", 8).bitwiseAND(shared), F.col("gram").bitwiseAND(shared)
    # The second longest grams also tell how often the longest contexts occur.
    places = F.when(F.col("k") == ORDER, F.array(context)).otherwise(F.array_distinct(F.array(context, end)))
    known = levels.filter(F.col("k") >= ORDER - 1).select("k", "gram", "n", F.explode(places).alias("place"))
    asked = codes.select(F.lit(-1).alias("k"), "gram", F.lit(0).cast("long").alias("n"), context.alias("place"))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (parts := list(batches)):
            return
        rows = pd.concat(parts)
        codes = rows.loc[rows["k"] < 0, "gram"].to_numpy(np.uint64)
        near = rows[rows["k"] >= 0].drop_duplicates(["k", "gram"]).groupby("k")
        trie = Trie(short.value | {k: (g["gram"].to_numpy(), g["n"].to_numpy()) for k, g in near})
        yield pd.DataFrame({"gram": codes.astype(np.int64), "gram_score": trie.log10_probabilities(codes)})

    return known.union(asked).repartition("place").mapInPandas(judge, "gram long, gram_score double")


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of each row of ``docs`` (doc_id, text) under models learned from ``training`` (text).

    Returns doc_id; ``n_tokens`` (words and the end of the text); ``n_known`` of
    them seen in training; ``train_tokens``; ``base_score`` (log10 probability by
    word frequencies with 0.1 added to each count) and ``score`` (log10
    probability by the trie). NULL is an empty text: one token, score 0.
    """
    spark = docs.sparkSession
    counts = count_corpus(training).checkpoint()
    levels = trie_levels(counts).checkpoint()
    longest = levels.filter(F.col("k") == ORDER)
    least = SENT_SHARE * (longest.agg(F.sum("n")).first()[0] or 0)
    usual = gram_scores(levels, longest.filter(F.col("n") > least)).toArrow().sort_by("gram")
    words = counts.filter("kind = 1").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.filter(F.col("n") > SENT_SHARE * total).toArrow().sort_by("key")
    all_mass = total + 0.1 * (distinct + 1)
    model = spark.sparkContext.broadcast((
        usual["gram"].to_numpy().view(np.uint64), usual["gram_score"].to_numpy(),
        frequent["key"].to_numpy(), np.log10((frequent["n"].to_numpy() + 0.1) / all_mass)))

    def judge(text: str) -> tuple[int, int, float, float, list[int], list[int]]:
        usual, costs, keys, logs = model.value
        data = lowered(text)
        hashes = word_hashes(data)
        at, found = Trie._find(keys, hashes)
        usual_score, rare_grams = 0.0, [np.zeros(0, np.int64)]
        for start in range(0, len(data), FLUSH_BYTES):
            codes = grams(data[max(0, start - ORDER):start + FLUSH_BYTES])[min(start, ORDER):]
            there, known = Trie._find(usual, codes)
            usual_score += float(costs[there[known]].sum())
            rare_grams.append(codes[~known].astype(np.int64))
        return (len(hashes), int(found.sum()), float(logs[at[found]].sum()), usual_score, hashes[~found],
                np.concatenate(rare_grams))

    judged = F.udf(judge, "n_tokens long, n_frequent long, frequent_score double, usual_score double, "
                          "rare array<long>, rare_grams array<long>", useArrow=True)
    scored = (docs.select("doc_id", judged(whole_text("text")).alias("s")).select("doc_id", "s.*")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    rare_grams = scored.select("row", F.explode("rare_grams").alias("gram"))
    costs = gram_scores(levels, rare_grams.select("gram").distinct()).checkpoint()
    rest = rare_grams.join(short_table(costs), "gram").groupBy(F.col("row").alias("_gram_row")).agg(
        F.sum("gram_score").alias("rest_score"))
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left")
            .groupBy(F.col("row").alias("_row")).agg(
                F.count("n").alias("n_rare"),
                F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / all_mass)).alias("rare_score")))
    return scored.join(rare, F.col("row") == F.col("_row"), "left").join(
        rest, F.col("row") == F.col("_gram_row"), "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("usual_score") + F.coalesce("rest_score", F.lit(0.0))).alias("score"))
