"""How the vocabulary of each source differs from that of its language and of other sources.

For every source of a language two rankings are made: the other sources by how
much they differ, and the terms that the source uses more than its language does.
What a term contributes depends only on how often the source and the language
have it. So terms are grouped into cells of equal counts, each cell is judged
once, and cells are ranked by how many terms they hold; only the terms of the
best cells are ever sorted.

All shares are integers in billionths, so results don't depend on the order of
additions or on how the data are split.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.text import lowered_pieces, short_table

# Letters and all characters beyond ASCII.
TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")

FEWEST_DOCUMENTS = 3
MOST_TERMS = 200
HELD_TERMS = 1_000_000  # counted in a task before they are passed on
COUNTS = pa.schema({"group": pa.int32(), "term": pa.string(), "n": pa.int64(), "docs": pa.int64()})
CELLS = 1 << 20  # terms times sources compared at once


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (count + 1) / total)`` without overflow, three digits at a time."""
    rest, out = np.asarray(count, np.int64) + 1, 0
    for _ in range(3):
        out = out * 1000 + rest * 1000 // total
        rest = rest * 1000 % total
    return out + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term adds to the distance of shares ``p`` from shares ``q``, rounded down."""
    return (p - q) * (p - q) // q


def count_terms(docs: DataFrame, groups: dict[tuple[str, str], int]) -> DataFrame:
    """How often each numbered group of ``docs`` (text, lang, source) has each term: group, term, n, docs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, in_docs = defaultdict(Counter), defaultdict(Counter)

        def flush():
            for group, terms in n.items():
                yield pa.RecordBatch.from_pydict({
                    "group": np.full(len(terms), group, np.int32), "term": list(terms), "n": list(terms.values()),
                    "docs": [in_docs[group][t] for t in terms]}, COUNTS)
            n.clear()
            in_docs.clear()

        for batch in batches:
            for text, lang, source in zip(*[batch[c].to_pylist() for c in ("text", "lang", "source")]):
                group, seen = groups[lang or "", source or ""], set()
                for piece in lowered_pieces(text, TERM):
                    terms = TERM.findall(piece)
                    n[group].update(terms)
                    seen.update(terms)
                in_docs[group].update(seen)
            if sum(map(len, n.values())) > HELD_TERMS:
                yield from flush()
        yield from flush()

    return docs.select("text", "lang", "source").mapInArrow(
        count, "group int, term string, n long, docs long").groupBy("group", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _source_distances(terms: DataFrame, totals: dict[int, dict[int, int]]) -> DataFrame:
    """Summed differences of each pair of groups over ``terms`` (lang, groups, counts): group, other, value.

    ``totals`` has, for each language, what the shares of each of its groups are taken of.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(t), len(t)), np.int64) for lang, t in totals.items()}
        for batch in batches:
            langs, (groups, counts) = batch["lang"].to_numpy(), (batch[c] for c in ("groups", "counts"))
            row = np.repeat(np.arange(len(langs)), groups.value_lengths().to_numpy(zero_copy_only=False))
            group, n = groups.flatten().to_numpy(), counts.flatten().to_numpy()
            for lang in np.unique(langs):
                names, total = np.array(list(totals[lang])), np.array(list(totals[lang].values()))
                rows = np.flatnonzero(langs == lang)
                for at in range(0, len(rows), step := max(1, CELLS // len(names))):
                    some = rows[at:at + step]
                    here = np.isin(row, some)
                    table = np.zeros((len(some), len(names)), np.int64)
                    table[np.searchsorted(some, row[here]), np.searchsorted(names, group[here])] = n[here]
                    shares = share(table, total)
                    for i in range(len(names)):
                        sums[lang][i] += difference(shares[:, i:i + 1], shares).sum(axis=0)
        for lang, table in sums.items():
            names = np.array(list(totals[lang]), np.int32)
            yield pa.RecordBatch.from_pydict({"group": np.repeat(names, len(names)),
                                              "other": np.tile(names, len(names)), "value": table.ravel()})

    return terms.mapInArrow(compare, "group int, other int, value long").groupBy("group", "other").agg(
        F.sum("value").alias("value"))


def audit(docs: DataFrame, fewest_documents: int = FEWEST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Rank what sets each source of ``docs`` (text, lang, source) apart: lang, source, part, item, value, rank.

    Only terms in at least ``fewest_documents`` documents of a language count. Part
    ``pair`` has a row for every other source of the language; part ``term`` has at
    most ``most_terms`` terms that the source has a greater share of than the
    language. Ranks start at 1, equal values go by item in the order of UTF-8. A
    missing text, language or source is an empty one; a repeated row is a document
    of its own; other columns don't matter; no documents give no rows. The sources
    are listed on the driver, as the result has a row for each two of them.
    """
    spark = docs.sparkSession
    found = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct().collect()
    groups = {(r.lang, r.source): i for i, r in enumerate(sorted(found))}
    langs = {lang: i for i, lang in enumerate(sorted({lang for lang, _ in groups}))}
    names = spark.createDataFrame([(i, langs[lang], lang, source) for (lang, source), i in groups.items()],
                                  "group int, lang_no int, lang string, source string")

    terms = (count_terms(docs, groups).join(F.broadcast(names.select("group", F.col("lang_no").alias("lang"))), "group")
             .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
                                          F.collect_list(F.struct("group", "n")).alias("places"))
             .filter(F.col("docs") >= fewest_documents).drop("docs").checkpoint())
    per_lang = {r.lang: r for r in terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("n")).collect()}
    per_group = dict(terms.select(F.inline("places")).groupBy("group").agg(F.sum("n")).collect())
    # What shares are taken of: all occurrences, and one more of each term of the language.
    totals = {no: {i: per_group.get(i, 0) + per_lang[no].terms for (name, _), i in groups.items() if name == lang}
              for lang, no in langs.items() if no in per_lang}
    group_total = {i: t for of_lang in totals.values() for i, t in of_lang.items()}
    lang_total = {no: r.n + r.terms for no, r in per_lang.items()}

    @F.pandas_udf("long")
    def excess(group: pd.Series, lang: pd.Series, n: pd.Series, lang_n: pd.Series) -> pd.Series:
        p = share(n.to_numpy(), group.map(group_total).to_numpy(np.int64))
        q = share(lang_n.to_numpy(), lang.map(lang_total).to_numpy(np.int64))
        return pd.Series(np.where(p > q, difference(p, q), -1))

    placed = terms.select("lang", "term", "lang_n", F.inline("places"))
    cells = placed.groupBy("group", "lang", "n", "lang_n").agg(F.count("*").alias("terms")).withColumn(
        "value", excess("group", "lang", "n", "lang_n")).filter("value >= 0").checkpoint()
    # The best values of each group, with the number of terms before them.
    by_value = Window.partitionBy("group").orderBy(F.desc("value"))
    best = (cells.groupBy("group", "value").agg(F.sum("terms").alias("terms"))
            .withColumn("place", F.row_number().over(by_value)).filter(F.col("place") <= most_terms)
            .withColumn("before", F.sum("terms").over(by_value) - F.col("terms"))
            .filter(F.col("before") < most_terms).select("group", "value", "before"))
    best_cells = cells.join(F.broadcast(best), ["group", "value"]).select("group", "n", "lang_n", "value", "before")
    by_term = Window.partitionBy("group", "value").orderBy("term")
    top = (placed.join(short_table(best_cells.checkpoint()), ["group", "n", "lang_n"])
           .withColumn("place", F.row_number().over(by_term)).filter(F.col("place") <= most_terms)
           .withColumn("rank", (F.col("before") + F.col("place")).cast("int")).filter(F.col("rank") <= most_terms)
           .join(F.broadcast(names.select("group", "source", F.col("lang").alias("name"))), "group")
           .select(F.col("name").alias("lang"), "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))

    distances = _source_distances(terms.select(
        "lang", F.col("places.group").alias("groups"), F.col("places.n").alias("counts")), totals)
    others = names.select(F.col("group").alias("other"), "lang_no", F.col("source").alias("item"))
    pairs = (names.join(others, "lang_no").filter("group != other").join(distances, ["group", "other"], "left")
             .withColumn("value", F.coalesce("value", F.lit(0).cast("long")))
             .withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("value"), "item")))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank"))
    return pairs.union(top)
