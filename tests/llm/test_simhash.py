"""Fingerprints against bit-by-bit counting, groups against comparing all pairs."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from keyflow.llm import simhash


def bits(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance=3):
    """Least id reachable from each id by links between any two prints."""
    label = {i: i for i in prints}
    while True:
        new = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance) for i in prints}
        if new == label:
            return label
        label = new


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c", "É a É b\x0b c d\xa0e", "x " * 70_000 + "y"])
def test_fingerprint(text):
    assert simhash.simhash(text) % (1 << 64) == bits(text)


def test_groups(spark):
    pick = random.Random(8)
    base = [" ".join(pick.choices("ab bc cd de ef fg gh hi".split(), k=200)) for _ in range(20)]
    texts = [None, "", "one"] + [b + " " + " ".join(pick.choices("xyz", k=pick.randint(0, 4))) for b in base for _ in range(15)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, fp string")
    found = simhash.near_duplicates(docs)
    want = groups({i: bits(t) for i, t in enumerate(texts)})
    got = [(r.doc_id, r.component_id) for r in found.collect()]
    assert len(got) == len(rows) + 5 and all(want[i] == c for i, c in got)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_no_near_pair_is_lost(spark, distance):
    pick = random.Random(9)
    prints = {pick.getrandbits(64) for _ in range(200)}
    for p in list(prints):  # chains of changes of a few bits
        for _ in range(5):
            for b in pick.sample(range(64), pick.randint(1, distance + 2)):
                p ^= 1 << b
            prints.add(p)
    prints = sorted(prints)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    points = spark.createDataFrame([(i, signed(p)) for i, p in enumerate(prints)], "node long, fp long")
    links = simhash.near_pairs(points, distance).collect()
    got = groups_of_links(len(prints), [(r.a, r.b) for r in links])
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= distance for r in links)
    assert got == groups(dict(enumerate(prints)), distance)


def groups_of_links(n, links):
    label = list(range(n))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        label[b] = a
    return {i: root(i) for i in range(n)}
