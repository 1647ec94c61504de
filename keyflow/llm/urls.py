"""Block and allow lists for web addresses.

A blocked Bloom filter holds every listed entry. Each address is turned into
the entries that could name it, and only those that the filter may hold go on
to an exact join, which removes the filter's false positives. So nearly all
addresses are judged without being shuffled against the lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.text import ascii_lower, whole_text

KEYS_PER_BLOCK = 16  # of 256 bits: about one false positive in 400
WORDS = ("w0", "w1", "w2", "w3")
# A filter of up to this many blocks (about 100 MB with overhead) is broadcast.
BROADCAST_BLOCKS = 1 << 20


def host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case."""
    return ascii_lower(F.regexp_extract(whole_text(url), r"://([^/?#]*)", 1))


def path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(whole_text(url), r"://[^/?#]*([^?#]*)", 1)


def canonical(url: str | Column) -> Column:
    """Host and path, without a leading ``www.`` or a closing slash."""
    return F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"/+$", ""))


def _place(key: str, blocks: int) -> tuple[list[Column], list[Column]]:
    """The block of a key, and the bit that it sets in each of the block's words."""
    block, bits = F.pmod(F.xxhash64(key), F.lit(blocks)), F.xxhash64(F.lit("bits"), key)
    bit = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(_bits, {6 * i}) & 63 AS INT))") for i in range(4)]
    return [block.alias("block"), bits.alias("_bits")], [b.alias(w) for b, w in zip(bit, WORDS)]


def may_hold(keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """The rows of ``candidates`` whose ``key`` a Bloom filter of ``keys`` may hold."""
    blocks = max(1, -(-keys.count() // KEYS_PER_BLOCK))
    hashed, bits = _place("key", blocks)
    words = keys.select(*hashed).select("block", *bits).groupBy("block").agg(
        *[F.bit_or(w).alias(f"f{w}") for w in WORDS])
    words = F.broadcast(words) if blocks <= BROADCAST_BLOCKS else words
    probes = candidates.select("*", *hashed).select("*", *bits)
    hit = F.lit(True)
    for w in WORDS:
        hit &= F.col(w).bitwiseAND(F.col(f"f{w}")) != 0
    return probes.join(words, "block").filter(hit).select(*candidates.columns)


def judge(pages: DataFrame, rules: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """Verdict on the address in each row of ``pages``.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits its
    host and all subdomains if the address's path starts with the rule's path; the
    longest fitting rule decides. ``listed`` has a column ``url`` of unwanted
    addresses: where no rule fits, an address with the same canonical form is
    blocked, all others are allowed. Adds ``host``, ``path``, ``rule`` (host and
    path of the deciding rule, or NULL) and ``verdict``, in place of columns with
    these names. NULL counts as an address without host and path. Repeated
    addresses are judged once.
    """
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]  # at most the longest path
    entries = rules.select(F.concat("host", "path").alias("key"), F.lit(True).alias("is_rule"), "verdict").union(
        listed.select(canonical("url"), F.lit(False), F.lit("block"))).filter("key != ''").distinct()
    urls = pages.select(F.col(url).alias("url")).distinct().select("url", host("url").alias("host"), path("url").alias("path"))

    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("path"))
    by_rule = F.flatten(F.transform(hosts, lambda h: F.transform(
        starts, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    candidates = urls.select("url", F.explode(by_rule).alias("key"), F.lit(True).alias("is_rule")).union(
        urls.select("url", canonical("url"), F.lit(False)))

    hits = may_hold(entries, candidates).join(entries, ["key", "is_rule"])
    # A rule goes before the list, a longer rule before a shorter one.
    best = hits.groupBy(F.col("url").alias("_url")).agg(F.max(F.struct(
        "is_rule", F.length("key").alias("length"), "key", "verdict")).alias("best"))
    verdicts = urls.join(best, F.col("url") == F.col("_url"), "left").select(
        F.col("url").alias("_url"), F.struct(
            "host", "path", F.when(F.col("best.is_rule"), F.col("best.key")).alias("rule"),
            F.coalesce("best.verdict", F.lit("allow")).alias("verdict")).alias("_verdict"))
    kept = [pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    found = verdicts["_verdict"]
    return pages.join(verdicts, pages[url].eqNullSafe(verdicts["_url"]), "left").select(
        *kept, *[found[c].alias(c) for c in ("host", "path", "rule", "verdict")])
