"""Top-k with shares and per-domain shares from one aggregation."""

import random

from keyflow.operators.users import counts_and_total, email_domains, ranked_top


def test_ranked_top_matches_brute_force_with_ties(spark):
    rng = random.Random(5)
    keys = [f"k{rng.randrange(30):02d}" for _ in range(2000)] + ["hot"] * 1000
    df = spark.createDataFrame([(k,) for k in keys], "id string")
    got = [tuple(r) for r in ranked_top(counts_and_total(df, "id", "n"), "n", "id", 10).collect()]
    counts = {}
    for k in keys:
        counts[k] = counts.get(k, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r[0], r[1], r[2]) for r in sorted(got)] == [
        (i + 1, k, n) for i, (k, n) in enumerate(want)]
    assert all(abs(r[3] - r[2] / len(keys)) < 1e-12 for r in got)


def test_email_domain_shares(spark):
    # Made-up addresses for the test, with blanks and a missing @.
    emails = ["a@X.org", "b@x.org ", "c@y.net", "nope", None, "d@", "e@y.net"]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    got = {r.domain: (r.users, r.share) for r in email_domains(df).collect()}
    assert got == {"x.org": (2, 0.5), "y.net": (2, 0.5)}
