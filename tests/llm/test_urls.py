"""Address verdicts against a rule-by-rule reading of each address."""

import random

from keyflow.llm import urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def expected(url, listed):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[1:]
    form = lambda h, p: h.removeprefix("www.") + p.rstrip("/")
    return host, path, None, "block" if form(host, path) in listed else "allow"


def test_verdicts(spark):
    pick = random.Random(7)
    host = lambda: ".".join(pick.choices(["a", "www", "example", "net", "com", "org", "É"], k=pick.randint(1, 4)))
    rows = [f"{pick.choice(['http', 'HTTPS', ''])}://{host()}{pick.choice(['', '/', '/en/', '/de/x', '/fr/y/', '?u=/en/', '#x'])}"
            for _ in range(3000)] + [None, None, "", "example.net/en/", "http://", "x://EXAMPLE.net/en/1?a#b", "http://a.net\n/en/"]
    listed = {"example.com", "a.com/de/x", "com/fr/y", "a"}
    pages = spark.createDataFrame([(i, u, "old", i) for i, u in enumerate(rows)], "page_id int, address string, host string, key int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    unwanted = spark.createDataFrame([("http://www." + u + "/?x=1",) for u in listed] + [(None,)], "url string")
    got = urls.judge(pages, rules, unwanted, "address").collect()
    assert got[0].__fields__ == ["page_id", "address", "key", "host", "path", "rule", "verdict"]
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == expected(rows[r.page_id], listed), rows[r.page_id]
    assert urls.judge(pages.limit(0), rules, unwanted, "address").count() == 0
    no_rules = urls.judge(pages, rules.limit(0), unwanted.limit(0), "address")
    assert no_rules.filter("verdict = 'allow'").count() == len(rows)


def test_filter_lets_every_listed_key_and_few_others_through(spark):
    keys = spark.range(20_000).selectExpr("cast(id * 2 as string) AS key")
    passed = urls.may_hold(keys, spark.range(40_000).selectExpr("cast(id as string) AS key")).selectExpr("cast(key as int) % 2 AS odd")
    counts = {r.odd: r["count"] for r in passed.groupBy("odd").count().collect()}
    assert counts[0] == 20_000 and counts.get(1, 0) < 400
