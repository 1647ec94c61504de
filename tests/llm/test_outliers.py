"""Text statistics against plain counting; verdicts on made-up groups with junk in them."""

import random
import re

import numpy as np

from keyflow.llm import outliers


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_statistics(spark):
    pick = random.Random(4)
    parts = ["a", "b", "a b c", " ", "\n", "\n\n", "\r\n", "\t", "é", "#", "|", "😀", "<p>", "\xa0", "\x0b"]
    texts = [None, "", " ", "\n", "x " * 3000] + [" ".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in outliers.text_statistics(docs).collect()}
    for i, t in enumerate(texts):
        if i != 4:
            assert got[i] == counts(t), repr(t)
    assert got[4] == (3000, 3000, 0, 0, 3000)


def test_junk_is_rejected_and_other_texts_are_kept(spark):
    pick = random.Random(5)
    letters = "abcdefghijklmnopqrst"
    word = lambda: "".join(pick.choices(letters, k=pick.randint(2, 8)))
    text = lambda: " ".join(word() + pick.choice(["", "", "", "", ",", "."]) for _ in range(pick.randint(60, 300)))
    junk = lambda: " ".join(pick.choice(["|||", "<<>>", "$$$#", word()]) + "|" * 5 for _ in range(200))
    rows = [(i, junk() if i % 10 == 0 else text(), pick.choice(["en", None]), "s") for i in range(600)]
    rows += [(1000, None, None, None), (1001, "short", "en", "alone"), (1002, text(), "xx", "alone"), (1003, text(), "xx", "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in outliers.judge(docs).collect()}
    assert len(got) == len(rows)
    assert got[1000].base_failed and got[1001].base_failed and not got[1001].kept
    assert got[1002].kept and got[1003].kept
    assert not any(got[i].kept for i in range(0, 600, 10))
    assert sum(got[i].kept for i in range(600) if i % 10) >= 0.99 * 540
    assert outliers.judge(docs.limit(0)).count() == 0


def test_much_alike_junk_is_rejected(spark):
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrst", k=pick.randint(2, 8)))
    text = lambda end: " ".join(word() + pick.choice(end) for _ in range(pick.randint(60, 300)))
    rows = [(i, text(["|||||", "||||||"] if i % 10 < 4 else ["", "", "", "", ",", "."]), "en", "s") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in outliers.judge(docs).collect()}
    assert not any(r.base_failed for r in got.values())
    assert not any(got[i].kept for i in range(400) if i % 10 < 4)
    assert sum(got[i].kept for i in range(400) if i % 10 >= 4) >= 0.99 * 240


def plain_distances(rows, start_from_all):
    """Squared distances from the half of the rows that varies least together, by the same steps in numpy."""
    floors = np.array(list(outliers.STATISTICS.values()))
    off = np.zeros(len(rows)) if start_from_all else (np.abs(rows - np.median(rows, axis=0)) / floors).max(axis=1)
    for _ in range(outliers.STEPS):
        near = rows[off <= np.sort(off)[(len(off) + 1) // 2 - 1]]
        covariance = np.cov(near.T, bias=True) + np.diag(floors ** 2)
        apart = rows - near.mean(axis=0)
        off = np.einsum("ij,jk,ik->i", apart, np.linalg.inv(covariance), apart)
    return np.linalg.slogdet(covariance)[1], off


def test_distances_against_a_plain_version(spark):
    pick = np.random.default_rng(1)
    rows = pick.normal([1.5, 2, 0.1, 0.3], [0.2, 0.5, 0.05, 0.4], (301, 4)) + (pick.random((301, 1)) < 0.2) * [1, 2, 0.5, 1]
    _, expected = min(plain_distances(rows, False), plain_distances(rows, True), key=lambda x: x[0])
    names = list(outliers.STATISTICS)
    table = spark.createDataFrame([("en", *map(float, r)) for r in rows], "lang string, " + ", ".join(f"{x} double" for x in names))
    estimate = outliers._factored(outliers.robust_estimate(table, ["lang"]))
    got = outliers._distances(table, estimate.drop("n", "median"), ["lang"]).select(*names, "distance").collect()
    by_row = {tuple(r[:4]): r.distance for r in got}
    assert np.allclose([by_row[tuple(map(float, r))] for r in rows], expected, rtol=1e-6)


def test_one_more_text_hardly_moves_the_verdicts(spark):
    pick = random.Random(6)
    word = lambda: "".join(pick.choices("abcdefghijklmnopqrst", k=pick.randint(2, 8)))
    text = lambda end: " ".join(word() + pick.choice(end) for _ in range(pick.randint(60, 300)))
    rows = [(i, text(["", "", "", ","]), "en", "big") for i in range(300)] + [(1000 + i, text(["", ",", "."]), "en", "small") for i in range(50)]
    found = []
    for n in (349, 350):
        docs = spark.createDataFrame(rows[:n], "doc_id long, text string, lang string, source string")
        found.append({r.doc_id: r for r in outliers.judge(docs).collect()})
    for i, before in found[0].items():
        after = found[1][i]
        assert before.kept == after.kept and abs(after.distance - before.distance) <= 0.1 * before.distance + 0.5
