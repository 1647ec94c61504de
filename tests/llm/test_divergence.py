"""Rankings of sources and terms against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from keyflow.llm import divergence


def expected(rows, fewest, most):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    texts = [(lang or "", source or "", re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))) for text, lang, source in rows]
    out = set()
    for lang in {l for l, _, _ in texts}:
        docs, all_n, n = Counter(), Counter(), defaultdict(Counter)
        for l, source, terms in texts:
            if l == lang:
                docs.update(set(terms))
                all_n.update(terms)
                n[source].update(terms)
        kept = [t for t in docs if docs[t] >= fewest]

        def shares(n):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}

        f = lambda p, q: (p - q) ** 2 // q
        p, q = {s: shares(n[s]) for s in n}, shares(all_n)
        for s in n:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in n if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if n[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(found, 1)}
    return out


def test_rankings(spark):
    pick = random.Random(8)
    words = ["".join(pick.choices("abcDÉß日😀", k=pick.randint(1, 4))) for _ in range(120)]
    text = lambda: pick.choice([" ", ", ", "3"]).join(pick.choices(words[:pick.choice([5, 40, 120])], k=pick.randint(0, 60)))
    rows = [(text(), pick.choice(["en", "en", "en", "fr", None]), pick.choice(["a", "a", "a", "b", "é", "", None])) for _ in range(400)]
    rows += [(None, "en", "silent"), ("", "de", "a"), ("alone", "de", "b"), (None, None, "c"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n int, rank int")
    for fewest, most in ((3, 12), (1, 200)):
        found = [tuple(r) for r in divergence.audit(docs, fewest, most).collect()]
        assert len(found) == len(set(found)) and set(found) == expected(rows, fewest, most)
    assert divergence.audit(docs.limit(0)).count() == 0


def test_share_of_huge_counts():
    count, total = 10**14 + 7, 3 * 10**14 + 1
    assert divergence.share(np.array([count]), total)[0] == 1 + 10**9 * (count + 1) // total
