"""Benchmark passages against comparing every window with every place of a document."""

import random
import re

from keyflow.llm import decontamination

ODD = [None, "", "...", "alpha", "a b", "ten words are one two three four five six seven"]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    doc, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1) if w else ():
            for at in range(len(doc) - n + 1):
                if doc[at:at + n] == w[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_passages(spark):
    pick = random.Random(3)
    vocabulary = ["the"] * 6 + ["Of"] * 3 + ["é1", "alpha", "beta", "gamma", "delta", "x", "y"]
    text = lambda n: pick.choice([" ", ", ", "\n"]).join(pick.choices(vocabulary, k=n))
    items = [(i, text(pick.choice([2, 5, 9, 10, 11, 14, 30]))) for i in range(40)]
    items += [(100 + i, t) for i, t in enumerate(ODD)] + [(7, "the the the the the the the the the the the the"), (7, "Seven seven")]
    docs = list(ODD)
    for _ in range(150):
        parts = [text(pick.randint(0, 20))]
        for _, t in pick.choices(items, k=2):
            w = (t or "").split()
            a = pick.randint(0, len(w))
            parts += [" ".join(w[a:a + pick.randint(5, 20)]), text(pick.randint(0, 6))]
        docs.append(" ".join(parts))
    rows = [(i, t, "x", "y") for i, t in enumerate(docs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item string, term string")
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, n int")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.find_passages(frame, bench).collect()}
    for i, t in enumerate(docs):
        assert got[i] == expected(t, items), t
    clean = decontamination.without_passages(frame, bench)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, t in enumerate(docs) if not expected(t, items)[1]}
    for none in (decontamination.find_passages(frame.limit(0), bench), decontamination.find_passages(frame, bench.limit(0)).filter("n_hit > 0")):
        assert none.count() == 0


def test_near_items(spark):
    """An item whose rare words keep their places, but for an added word, is near."""
    item = "zirconium widgets dissolve slowly under violet lamps near frozen canyons every autumn"
    docs = spark.createDataFrame([(1, item.replace("slowly", "very slowly")), (2, "nothing of it")], "doc_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_passages(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()}
    assert got[1]["near_items"] == ["5"] and got[2]["near_items"] == []
