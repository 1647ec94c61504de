"""Quality of texts: fixed limits, and robust outliers among texts of one kind.

Texts of one language and source resemble each other in how long their words
are and how much they repeat. Their usual values and spread are estimated by
the minimum covariance determinant: of each group, the half of the texts whose
statistics vary least together. Junk can't distort such an estimate unless it
makes up more than the rest of the group. Few texts say little about what is
usual, so each group's estimate is drawn towards that of its language, the more the
smaller the group is. Texts far from the estimate, by Mahalanobis distance, are
rejected.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text import short_table, split_words, whole_text

SYMBOLS = "#*$%&|<>"
GROUP = ["lang", "source"]

# Transformed statistics and the least spread that counts as unusual in each: where
# most texts of a group agree exactly, small differences still mean nothing.
STATISTICS = {"word_length": 0.08, "marks": 0.3, "repeats": 0.12, "line_repeats": 0.5}

USED_SHARE = 0.5  # of a group's texts, for the estimate; with more, less junk distorts it
STEPS = 3
LANGUAGE_WEIGHT = 50  # the language's estimate counts as much as so many texts of the group
MEDIAN_DISTANCE = 3.357  # median and 0.9999 quantile of chi-squared, 4 degrees of freedom
MOST_DISTANCE = 23.51


def repeated_places(runs: str) -> Column:
    """Places of the runs that occur twice or more; ``runs`` holds sorted (hash, place)."""
    run = F.col(runs)
    same = lambda r, i: ((r["hash"] == F.get(run, i - 1)["hash"])
                         | F.coalesce(r["hash"] == F.get(run, i + 1)["hash"], F.lit(False)))
    return F.sort_array(F.transform(F.filter(run, lambda r, i: F.coalesce(same(r, i), F.coalesce(
        r["hash"] == F.get(run, i + 1)["hash"], F.lit(False)))), lambda r: r["place"]))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts for each row of ``docs`` (doc_id, text, lang, source).

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in runs of three found twice or more); ``n_marks``
    (characters that are neither letters, digits nor blanks). NULL has no words.
    """
    text = whole_text("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    words = docs.select(
        "doc_id", *[F.coalesce(g, F.lit("")).alias(g) for g in GROUP],
        left(r"[ \x09-\x0D]+").alias("word_chars"), left(f"[^{SYMBOLS}]+").alias("n_symbols"),
        left(r"[\p{L}\p{N}\s]+").alias("n_marks"),
        F.size(lines).alias("n_lines"), F.size(F.array_distinct(lines)).alias("n_distinct_lines"),
        split_words(text).alias("words"))
    run = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.struct(
        F.xxhash64(*[F.get("words", i + k) for k in range(3)]).alias("hash"), i.alias("place"))))
    runs = words.withColumn("n_words", F.size("words").cast("long")).withColumn(
        "runs", F.sort_array(F.coalesce(run, F.array().cast("array<struct<hash:bigint,place:int>>")))).drop("words")
    places = runs.withColumn("places", repeated_places("runs")).drop("runs")
    # Each repeated run covers three words, or those up to the next repeated run.
    covered = F.aggregate("places", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), lambda seen, p: F.struct(
        (p + 3).alias("end"), (seen["n"] + p + 3 - F.greatest(seen["end"], p)).alias("n")), lambda seen: seen["n"])
    return places.select(
        "doc_id", *GROUP, "n_words", "word_chars", "n_symbols",
        (F.col("n_lines") - F.col("n_distinct_lines")).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"), "n_marks", "n_lines")


def transformed(stats: DataFrame) -> DataFrame:
    """Add the statistics in which texts are compared, none of which grows with a text's length."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return stats.withColumns({
        "word_length": F.log1p(F.col("word_chars") / n), "marks": F.log1p(100 * F.col("n_marks") / n),
        "repeats": F.col("n_repeat_words") / n,
        "line_repeats": F.log1p(10 * F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)))})


PAIRS = list(combinations_with_replacement(enumerate(STATISTICS), 2))


def _moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Means ``m0``, ``m1``, ... and covariances ``c00``, ``c10``, ... of the statistics in each group."""
    return rows.groupBy(*keys).agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(STATISTICS)],
                                   *[F.covar_pop(a, b).alias(f"c{j}{i}") for (i, a), (j, b) in PAIRS])


def _factored(moments: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l00``, ``l10``, ... of each covariance and the log of its determinant."""
    for (i, a), (j, _) in PAIRS:  # column by column
        rest = F.col(f"c{j}{i}") + (STATISTICS[a] ** 2 if i == j else 0.0)
        rest = reduce(lambda x, k: x - F.col(f"l{j}{k}") * F.col(f"l{i}{k}"), range(i), rest)
        moments = moments.withColumn(f"l{j}{i}", F.sqrt(rest) if i == j else rest / F.col(f"l{i}{i}"))
    size = reduce(lambda x, y: x + y, [F.log(f"l{i}{i}") for i in range(len(STATISTICS))])
    return moments.withColumn("log_determinant", 2 * size)


def _distances(rows: DataFrame, estimate: DataFrame, keys: list[str]) -> DataFrame:
    """Add the squared Mahalanobis distance of each row from its group's estimate."""
    joined = rows.join(short_table(estimate), keys)
    for i, x in enumerate(STATISTICS):
        off = reduce(lambda d, k: d - F.col(f"l{i}{k}") * F.col(f"y{k}"), range(i), F.col(x) - F.col(f"m{i}"))
        joined = joined.withColumn(f"y{i}", off / F.col(f"l{i}{i}"))
    squares = [F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(STATISTICS))]
    return joined.withColumn("distance", reduce(lambda a, b: a + b, squares)).select(*rows.columns, "distance")


def robust_estimate(rows: DataFrame, group: list[str]) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group, from two starts.

    One start takes the group as it is, the other the texts nearest to its
    medians. Each step keeps the nearest ``USED_SHARE`` of the texts and
    estimates anew, which never enlarges the determinant; the smaller one wins.
    """
    medians = rows.groupBy(*group).agg(*[F.percentile_approx(x, 0.5, 1000).alias(f"med_{x}") for x in STATISTICS])
    off = [F.abs(F.col(x) - F.col(f"med_{x}")) / floor for x, floor in STATISTICS.items()]
    first = rows.join(short_table(medians.checkpoint()), group).select(*rows.columns, F.greatest(*off).alias("distance"))
    rows = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    keys = [*group, "start"]
    near = first.withColumn("start", F.lit(0)).union(
        first.withColumn("distance", F.lit(0.0)).withColumn("start", F.lit(1)))
    for _ in range(STEPS):
        limits = near.groupBy(*keys).agg(F.percentile_approx("distance", USED_SHARE, 1000).alias("limit")).checkpoint()
        estimate = _factored(_moments(near.join(short_table(limits), keys).filter("distance <= limit"), keys)).checkpoint()
        near = _distances(rows, estimate, keys)
    # Scaled so that half of the texts lie within the median distance of normal ones.
    median = near.groupBy(*keys).agg(F.percentile_approx("distance", 0.5, 1000).alias("median"), F.count("*").alias("n"))
    best = estimate.join(median, keys).groupBy(*group).agg(F.min_by(
        F.struct("n", "median", *[c for c in estimate.columns if c[0] in "mc"]), F.struct("log_determinant", "start")).alias("e"))
    return best.select(*group, "e.*")


def group_estimates(rows: DataFrame) -> DataFrame:
    """Estimate of each language and source, drawn towards that of the whole language."""
    whole = F.explode(F.array(F.lit(False), F.lit(True)))
    both = rows.withColumn("whole", whole).withColumn("source", F.when(F.col("whole"), "").otherwise(F.col("source")))
    found = robust_estimate(both, [*GROUP, "whole"]).checkpoint()
    numbers = [c for c in found.columns if c not in (*GROUP, "whole", "n")]
    language = found.filter("whole").select("lang", F.struct(*numbers).alias("language"))
    own = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    return _factored(found.filter("NOT whole").join(F.broadcast(language), "lang").select(
        *GROUP, *[(own * F.col(c) + (1 - own) * F.col("language")[c]).alias(c) for c in numbers]))


def judge(docs: DataFrame, fewest_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Statistics of each row of ``docs`` (doc_id, text, lang, source) with two verdicts.

    ``base_failed``: under ``fewest_words`` words, or more than ``most_repeated``
    of them in repeated runs. ``kept``: passes that and isn't an outlier in its
    group. A missing language or source is a group of its own.
    """
    stats = transformed(text_statistics(docs)).withColumn("base_failed", (
        (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")))).checkpoint()
    passed = stats.filter("NOT base_failed")
    estimate = group_estimates(passed.select(*GROUP, *STATISTICS))
    scale = F.greatest(F.lit(1.0), F.col("median") / MEDIAN_DISTANCE)
    limits = estimate.checkpoint().select(*GROUP, (MOST_DISTANCE * scale).alias("most"), *[c for c in estimate.columns if c[0] in "ml" and c[1].isdigit()])
    judged = _distances(passed, limits, GROUP).join(short_table(limits.select(*GROUP, "most")), GROUP)
    return stats.filter("base_failed").select(
        *REPORT, "base_failed", F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")).union(
        judged.select(*REPORT, "base_failed", F.col("distance") <= F.col("most"), "distance"))


REPORT = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
