"""Identity clusters against a brute-force union-find."""

import re

from keyflow.operators.graph import components
from keyflow.operators.users import identity_clusters
from keyflow.schemas import USER_TABLE


def brute_force(rows):
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    owners = {}
    for r in rows:
        keys = []
        if r["email"] is not None and r["email"].strip():
            keys.append("e:" + r["email"].strip().lower())
        if r["phone"] is not None:
            digits = re.sub("[^0-9]", "", r["phone"])
            if len(digits) >= 7:
                keys.append("p:" + digits)
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(r["id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = r["id"]
    members = {}
    for i in parent:
        members.setdefault(find(i), []).append(i)
    return {i: (min(m), len(m)) for m in members.values() for i in m}


def user(i, email=None, phone=None):
    row = dict.fromkeys(USER_TABLE.fieldNames())
    row.update(id=i, email=email, phone=phone)
    return row


def test_chains_hot_values_and_odd_contacts(spark):
    # Made-up contacts: a chain linked alternately by email and phone, one
    # email shared by many ids, blanks, NULLs and short numbers.
    rows = [user(f"c{i:03d}", f"chain{i // 2}@x.org", f"555-01{(i + 1) // 2:02d}-99")
            for i in range(40)]
    rows += [user(f"h{i:03d}", "  HOT@x.org ", None) for i in range(60)]
    rows += [user("h999", "hot@x.org", "123")]
    rows += [user("s1", "", "12-34"), user("s2", "", "1234"), user("s3", None, None)]
    rows += [user("t1", None, "+1 (555) 123-4567"), user("t2", None, "15551234567")]
    df = spark.createDataFrame([tuple(r[f] for f in USER_TABLE.fieldNames()) for r in rows],
                               USER_TABLE)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == brute_force(rows)
    assert got["c039"] == ("c000", 40)
    assert got["h999"] == ("h000", 61)
    assert got["s1"] == ("s1", 1)


def test_path_graph_settles(spark):
    n = 300
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)], "node string")
    links = spark.createDataFrame(
        [(f"n{i:04d}", f"v{j}") for i in range(n) for j in (i, i + 1)], "node string, value string")
    got = {r.node: r.component for r in components(nodes, links).collect()}
    assert set(got.values()) == {"n0000"}
