"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

from keyflow.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(texts):
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    rows = {}
    for w in n:
        near = [v for v in n if len(v) - 2 < len(w) < len(v) + 2 and one_edit(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        rows[w] = (n[w], len(near), *((best, n[best]) if best and n[best] >= 2 * n[w] else (None, None)))
    for w in rows:
        root = w
        while rows[root][2]:
            root = rows[root][2]
        rows[w] += (root,)
    return rows


def test_variants(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeéÿ×", k=pick.randint(3, 7))) for _ in range(60)]

    def changed(word):
        for _ in range(pick.choice([0, 0, 0, 1, 1, 2])):
            at = pick.randrange(len(word))
            word = word[:at] + pick.choice(["", "a", "Z", "é"]) + word[at + pick.randint(0, 1):] or "x"
        return pick.choice([word, word.upper()])

    texts = [" ".join(changed(pick.choice(words[:pick.randint(1, 60)])) for _ in range(pick.randint(0, 80))) for _ in range(150)]
    long = "x" * 3000
    texts += [None, "", "1 2", "a-b c_d", "abcde" * 700, f"{long} {long}y {long}", f"{long} {long}y {long}y",
              *["kettle" + "s" * i for i in range(5) for _ in range(48 >> i)], texts[0], texts[0]]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n int, word string")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.variants(docs).collect()}
    assert found == expected(texts)
    assert any(r[2] and found[r[2]][2] for r in found.values())
    assert spelling.variants(docs.limit(0)).count() == 0


def test_pieces_of_long_texts_keep_words_whole(spark, monkeypatch):
    from keyflow.llm import text

    monkeypatch.setattr(text, "PIECE", 4)
    whole = "Ab cdefghij  k élan, " * 5
    pieces = list(text.lowered_pieces(whole, spelling.WORD))
    assert "".join(pieces) == whole.lower() and len(pieces) > 5
    assert [w for p in pieces for w in spelling.WORD.findall(p)] == spelling.WORD.findall(whole.lower())
