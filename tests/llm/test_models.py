"""Learned models: held-out accuracy, plain versions of their formulas, and odd rows. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import languages, ppm, toxicity

TEXT = "doc_id long, text string, lang string, label int"


def sentence(pick, vocabulary, n):
    return " ".join(pick.choices(vocabulary, k=n))


@pytest.fixture(scope="module")
def vocabularies():
    pick = random.Random(1)
    return {lang: ["".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(300)]
            for lang, letters in (("aa", "aeiklmno"), ("bb", "aeurstzß"), ("cc", "бвгдежз"))}


def test_toxicity_of_held_out_texts(spark, vocabularies):
    pick = random.Random(2)
    words, bad = vocabularies["aa"], ["zork", "grump"]
    rows = [(i, sentence(pick, words + bad * 15 * (i % 5 == 0), 60), "aa", int(i % 5 == 0)) for i in range(1500)]
    rows += [(9000, None, None, 0), (9001, "", None, None), (9002, "zork grump " * 5000, None, None)]
    docs = spark.createDataFrame(rows, TEXT)
    weights = toxicity.fit(docs.filter("doc_id % 3 > 0").selectExpr("doc_id AS id", "text", "label"))
    got = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(docs, weights).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and got[9000] == got[9001] < 0.3 < got[9002]
    held_out = [r for r in rows[:1500] if r[0] % 3 == 0]
    assert sum((got[r[0]] >= 0.3) == (r[3] == 1) for r in held_out) >= 0.98 * len(held_out)
    assert 0 < np.count_nonzero(weights) < 2000  # sparse, of a million
    untrained = toxicity.fit(docs.limit(0).selectExpr("doc_id AS id", "text", "label"))
    assert {r[0] for r in docs.select(toxicity.toxicity(docs, untrained)).collect()} == {0.5}


def test_languages_of_plain_and_mixed_texts(spark, vocabularies):
    pick = random.Random(3)
    rows = [(i, sentence(pick, vocabularies[x], 40), x, 0) for i in range(300) for x in [pick.choice("aa bb cc".split())]]
    docs = spark.createDataFrame(rows, TEXT)
    training = docs.filter("doc_id % 3 > 0").withColumnRenamed("doc_id", "id").withColumn("rate", docs["label"])
    model = languages.fit(training)
    mixed = sentence(pick, vocabularies["aa"], 140) + " " + sentence(pick, vocabularies["cc"], 60)
    more = docs.union(spark.createDataFrame([(9000, mixed, None, 0), (9001, None, None, 0), (9002, " 12 ! ½ ²", None, 0), (9003, "", None, 0)], TEXT))
    got = {r.doc_id: r.found for r in more.select("doc_id", languages.languages(more, model).alias("found")).collect()}
    assert all(got[i][0].lang == lang for i, _, lang, _ in rows if i % 3 == 0)
    assert [x.lang for x in got[9000]] == ["aa", "cc"] and 0.55 < got[9000][0].share < 0.85
    assert all([tuple(x) for x in got[i]] == [("und", 0.0)] for i in (9001, 9002, 9003))
    untrained = languages.fit(docs.limit(0).withColumnRenamed("doc_id", "id"))
    assert docs.filter(languages.languages(docs, untrained)[0]["lang"] != "und").count() == 0


def test_shares_of_a_mixture_against_plain_steps():
    pick = np.random.default_rng(5)
    likelihood = pick.dirichlet(np.ones(40), 3)
    counts = pick.multinomial(4000, 0.7 * likelihood[2] + 0.3 * likelihood[0])
    rows, shares = languages.mixture(likelihood, counts)
    assert list(rows) == [2, 0]
    expected = {0: 0.5, 2: 0.5}
    for _ in range(50):  # each n-gram is shared out by likelihood, then shares are counted anew
        new = dict.fromkeys(expected, 0.0)
        for gram, n in enumerate(counts):
            total = sum(p * likelihood[lang][gram] for lang, p in expected.items())
            for lang, p in expected.items():
                new[lang] += n * p * likelihood[lang][gram] / total
        expected = {lang: n / counts.sum() for lang, n in new.items()}
    assert np.allclose(shares, [expected[2], expected[0]], atol=0.02)


def plain_ppm(counts, data):
    """Log10 probability by the textbook recipe: longest context first, escapes, exclusion.

    Escapes count the kinds of bytes after a context and the times when none followed."""
    total, padded = 0.0, bytes(ppm.ORDER) + data
    for at in range(ppm.ORDER, len(padded)):
        ruled_out = set()
        for k in range(ppm.ORDER, -1, -1):
            after = counts[k].get(padded[at - k:at], {})
            if not after:
                continue
            left = {b: n for b, n in after.items() if b not in ruled_out}
            context = padded[at - k:at]
            followed = counts[k - 1].get(context[:-1], {}).get(context[-1], 0) if k else 0
            escapes = len(left) + max(0, followed - sum(after.values()))
            if escapes:
                all_n = sum(left.values()) + escapes
                total += math.log10(left.get(padded[at], escapes) / all_n)
            if padded[at] in left:
                break
            ruled_out |= set(after)
        else:
            total -= math.log10(256 - len(ruled_out))
    return total


@pytest.mark.parametrize("share", [1e-6, 1e-2])  # with the larger one most grams count as rare
def test_scores(spark, vocabularies, monkeypatch, share):
    monkeypatch.setattr(ppm, "SENT_SHARE", share)
    pick = random.Random(4)
    texts = [sentence(pick, vocabularies["aa"][:40], pick.randint(1, 60)).title() for _ in range(80)] + [None, "", "É 😀", "aé\x00b"]
    docs = spark.createDataFrame([(i, t, "x", i % 4) for i, t in enumerate(texts)], "doc_id long, text string, key string, label int")
    got = {r.doc_id: r for r in ppm.score(docs, docs.filter("label > 0")).collect()}
    lower = [ppm.lowered(t or "") for t in texts]
    tokens = lambda data: [*data.split(), None]
    training = [d for i, d in enumerate(lower) if i % 4]
    known = Counter(t for d in training for t in tokens(d))
    n, v = known.total(), len(known)
    counts = {k: {} for k in range(ppm.ORDER + 1)}
    for d in training:
        padded = bytes(ppm.ORDER) + d
        for at in range(ppm.ORDER, len(padded)):
            for k in counts:
                counts[k].setdefault(padded[at - k:at], Counter())[padded[at]] += 1
    assert len(got) == len(texts)
    for i, d in enumerate(lower):
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens(d)), sum(t in known for t in tokens(d)), n)
        assert row.base_score == pytest.approx(sum(math.log10((known[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens(d)))
        assert row.score == pytest.approx(plain_ppm(counts, d), abs=1e-6)
    assert ppm.score(docs.limit(0), docs).count() == 0
    assert ppm.score(docs, docs.limit(0)).filter("n_known = 0 AND train_tokens = 0").count() == len(texts)
