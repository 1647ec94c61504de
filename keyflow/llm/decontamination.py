"""Benchmark passages in training documents, through a positional inverted index.

The index stores postings (term, document, position) of training words. A
passage is looked up by its rarest words: their postings, each moved back by
the word's place in the benchmark item, meet in the same place of a document if
the passage may start there. Only these places are then compared word by word.
Common words, which fill most of a text, never enter the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.text import ascii_lower, short_table, split_words, whole_text

# Words consist of digits, a-z and any character beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def index_words(text: str) -> Column:
    """The words of a text column, A-Z in lower case; none for NULL."""
    return split_words(ascii_lower(whole_text(text)), BETWEEN_WORDS)


def rarest_places(items: DataFrame, frequency: DataFrame, window: int) -> DataFrame:
    """For each window of each item the places of its two rarest words.

    ``items`` has item and words, ``frequency`` term and n (absent: never seen).
    Returns distinct (term, item, place).
    """
    places = items.select("item", F.size("words").alias("length"),
                          F.posexplode("words").alias("place", "term"))
    ranked = places.join(frequency, "term", "left").select(
        "item", "place", "term", "length", F.coalesce("n", F.lit(0)).alias("n"))
    last_start = F.greatest(F.col("length") - window, F.lit(0))
    windows = ranked.select("*", F.explode(F.sequence(
        F.greatest(F.col("place") - (window - 1), F.lit(0)), F.least("place", last_start))).alias("start"))
    order = Window.partitionBy("item", "start").orderBy("n", "place")
    return windows.withColumn("rank", F.row_number().over(order)).filter("rank <= 2").select(
        "term", "item", "place").distinct()


def covered(spans: Column) -> Column:
    """Number of places that lie in any span (start, stop) of an array."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(F.array_sort(spans), zero, lambda seen, s: F.struct(
        F.greatest(seen["end"], s["start"] + s["length"]).alias("end"),
        (seen["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(seen["end"], s["start"]))).alias("n")),
        lambda seen: seen["n"])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 3) -> DataFrame:
    """Benchmark passages in each document of ``docs`` (doc_id, text).

    A passage is any ``window`` consecutive words of an item of ``benchmark``
    (item_id, text), or a shorter item as a whole; items without words match
    nothing. Returns doc_id, ``n_words``, ``n_hit`` (words inside any passage),
    ``items`` (ids of the items found, sorted as text) and ``near_items`` (items
    of which two rare words occur at most ``slack`` words further apart or
    closer than in the item; exact matches included). Rows that share a doc_id
    are taken as parts of one document when passages are reported.
    """
    items = (benchmark.select("item_id", index_words("text").alias("words")).filter(F.size("words") > 0)
             .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    words = docs.select("doc_id", F.posexplode(index_words("text")).alias("position", "term"))

    vocabulary = short_table(items.select(F.explode("words").alias("term")).distinct())
    frequency = words.select("term").join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("n"))
    places = rarest_places(items, frequency, window).checkpoint()
    postings = words.join(short_table(places.select("term").distinct()), "term").checkpoint()

    # Where each item would start, by each of its rare words; nulls keep their place.
    starts = postings.join(places, "term").groupBy("doc_id", "item").agg(F.sort_array(F.collect_set(
        F.struct((F.col("position") - F.col("place")).alias("start"), "place"))).alias("found"))
    candidates = starts.join(items.select("item", "item_id", F.size("words").alias("length")), "item").select(
        "doc_id", "item", "item_id", "length", "found",
        F.transform("found", lambda f, i: (i > 0) & (f["start"] - F.get("found", i - 1)["start"] <= slack)
                    & (f["place"] != F.get("found", i - 1)["place"])).alias("close"),
        F.transform("found", lambda f, i: (i > 0) & (f["start"] == F.get("found", i - 1)["start"])).alias("same"))
    candidates = candidates.select(
        "doc_id", "item", "item_id", F.exists("close", lambda c: c).alias("near"),
        F.array_distinct(F.transform(F.filter("found", lambda f, i: F.get("same", i) | (F.col("length") == 1)),
                                     lambda f: f["start"])).alias("starts")).filter(
        F.col("near") | (F.size("starts") > 0)).checkpoint()

    exact = _compare(docs, candidates.filter(F.size("starts") > 0), items, window)
    near = candidates.filter("near").groupBy("doc_id").agg(F.collect_set("item_id").alias("near"))
    found = exact.join(near, "doc_id", "full").select(
        F.col("doc_id").alias("_id"), "items", "near", F.coalesce("n_hit", F.lit(0)).alias("hit"))
    text_ids = lambda ids: F.array_sort(F.transform(ids, lambda i: i.cast("string")))
    none = F.array().cast("array<string>")
    counted = docs.select("doc_id", F.size(index_words("text")).alias("n_words"))
    return counted.join(found, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_words", F.coalesce("hit", F.lit(0)).alias("n_hit"),
        F.coalesce(text_ids(F.col("items")), none).alias("items"),
        F.coalesce(text_ids(F.array_union(F.coalesce("near", F.array()), F.coalesce("items", F.array()))),
                   none).alias("near_items"))


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Rows of ``docs`` in which no passage of ``benchmark`` occurs, all columns kept.

    Rows that share a doc_id go together; rows without one can't be looked up and stay.
    """
    leaks = find_passages(docs, benchmark, window).filter("n_hit > 0").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def _compare(docs: DataFrame, candidates: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Words hit and items found per document, after comparing every word of a passage."""
    per_doc = candidates.select("doc_id", "item", F.explode("starts").alias("start")).join(
        items.select("item", F.size("words").alias("length")), "item").groupBy("doc_id").agg(
        F.collect_set(F.struct("item", "start", "length")).alias("places"))
    # The part of the document that an item would cover, cut at the document's ends.
    part = lambda words: lambda p: F.struct(
        p["item"].alias("item"), F.greatest(p["start"], F.lit(0)).alias("from"),
        F.greatest(-p["start"], F.lit(0)).alias("skipped"),
        F.slice(words, F.greatest(p["start"], F.lit(0)) + 1,
                F.greatest(p["length"] + F.least(p["start"], F.lit(0)), F.lit(0))).alias("part"))
    parts = (docs.select("doc_id", "text").join(per_doc, "doc_id")
             .select("doc_id", "places", index_words("text").alias("doc_words"))
             .select("doc_id", F.explode(F.transform("places", part(F.col("doc_words")))).alias("p"))
             .select("doc_id", "p.*").join(items, "item"))
    length = F.least(F.lit(window), F.size("words"))
    matches = parts.withColumn("length", length).select(
        "doc_id", "item_id", "from", "length", F.filter(
            F.when(F.size("part") >= F.col("length"), F.sequence(F.lit(0), F.size("part") - F.col("length"))),
            lambda i: F.slice("part", i + 1, F.col("length"))
            == F.slice("words", i + 1 + F.col("skipped"), F.col("length"))).alias("at"))
    return matches.select("doc_id", "item_id", F.explode("at").alias("at"), "from", "length").groupBy("doc_id").agg(
        F.collect_set("item_id").alias("items"),
        covered(F.collect_set(F.struct((F.col("from") + F.col("at")).alias("start"), "length"))).alias("n_hit"))
