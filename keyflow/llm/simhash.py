"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Comparing all fingerprints is out of the question, so each one is placed in a
space where near ones are easy to find: its bits are cut into 32 segments and
only the number of set bits of each segment is kept. Two fingerprints that
differ in ``d`` bits lie at a Manhattan distance of at most ``d`` there. A grid
over that space yields the candidates: the segments form ``d + 3`` groups, and
as ``d`` changes touch at most ``d`` groups, near points agree in some three.
Each choice of three groups is a grid whose cells hold points that agree in
all counts of the three. Candidates within Manhattan distance ``d`` are then
compared bit by bit.

Equal fingerprints are merged before all this, so exact copies cost nothing.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyflow.operators.graph import components

SEGMENTS = 32
LOW_BITS = 0x5555555555555555  # the lower bit of each segment
HASH_SEED = 42


def simhash(text: str | None, shingle: int = 3) -> int:
    """The text's 64-bit fingerprint as a signed integer.

    A bit is set if it is set in over half the hashes of the text's shingles
    (runs of ``shingle`` words, A-Z in lower case, repeats included). A shorter
    text is one shingle; NULL or a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, np.uint64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint64)
    return int(np.packbits(ones > len(hashes) // 2, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash fingerprints of a text column."""
    return F.udf(lambda t: simhash(t, shingle), "long", useArrow=True)(text)


def segment_counts(fp: Column) -> Column:
    """Set bits of each two-bit segment, written as 00, 01 or 11.

    In this spelling the number of bits in which two results differ is the
    Manhattan distance of their counts.
    """
    shifted = F.shiftrightunsigned(fp, 1)
    return fp.bitwiseOR(shifted).bitwiseAND(LOW_BITS).bitwiseOR(
        F.shiftleft(fp.bitwiseAND(shifted).bitwiseAND(LOW_BITS), 1))


def grid_masks(distance: int, points: int) -> list[int]:
    """The bits that each grid compares, as signed masks.

    With more points the segments are cut into more groups, so that cells stay
    small: random fingerprints agree in a segment's count with a chance of 3/8.
    """
    groups = distance + 2
    while groups < SEGMENTS and 1.4 * SEGMENTS * (groups - distance) / groups < np.log2(max(1, points)):
        groups += 1
    bits = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(SEGMENTS), groups)]
    masks = (sum(chosen) for chosen in combinations(bits, groups - distance))
    return [int(np.uint64(m).astype(np.int64)) for m in masks]


def near_pairs(points: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a < b`` of ``points`` (node, fp; distinct fp) at most ``distance`` bits apart.

    However large a group of near copies, a fingerprint has a bounded number of
    others within a few bits, so pairs grow with the number of fingerprints.
    """
    masks = F.array(*[F.lit(m) for m in grid_masks(distance, points.count())])
    cells = points.withColumn("counts", segment_counts(F.col("fp"))).select(
        "node", "fp", "counts", F.posexplode(masks).alias("grid", "mask")).select(
        "node", "fp", "counts", "grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"))
    a, b = cells.alias("a"), cells.alias("b")
    near = [F.bit_count(F.col(f"a.{x}").bitwiseXOR(F.col(f"b.{x}"))) <= distance for x in ("counts", "fp")]
    return (a.join(b, (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
                   & (F.col("a.node") < F.col("b.node")) & near[0] & near[1])
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and group of each row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the least doc_id reachable by links. Texts without words
    share fingerprint 0 and are linked like others. Rows that share a doc_id are
    one node each per fingerprint; rows without a doc_id can belong to a group
    but not name it.
    """
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")).checkpoint()
    merged = prints.groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    pairs = near_pairs(merged.filter("node IS NOT NULL"), distance)
    links = pairs.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("value")).checkpoint()
    groups = components(links.select("node").distinct(), links)
    named = merged.join(groups, "node", "left").select(
        "fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group: the one with the least doc_id, all columns kept.

    Of rows that share a doc_id one stays. Rows without a doc_id stay unless
    they repeat each other's text.
    """
    copies = near_duplicates(docs, shingle, distance).filter("doc_id > component_id").select("doc_id").distinct()
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy(F.xxhash64("text"))
    order = "_order_among_rows_of_one_id"
    return (docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
            .withColumn(order, F.row_number().over(same)).filter(F.col(order) == 1).drop(order))
