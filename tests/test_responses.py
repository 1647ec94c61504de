"""Response validation, flattening and encoding on small built rows."""

import copy
import hashlib
import json
import uuid
from datetime import datetime

from keyflow.operators import responses as P
from keyflow.schemas import API_RESPONSE

# A made-up profile for the tests, shaped like one API result.
PROFILE = {
    "gender": "female",
    "name": {"title": "Ms", "first": "Ada", "last": "Byron"},
    "location": {
        "street": {"number": 12, "name": "Main Street"},
        "city": "Springfield", "state": "Kent", "country": "United Kingdom",
        "postcode": "01234",
    },
    "email": "ada@example.com",
    "login": {"username": "adab"},
    "dob": {"date": "1990-01-02T03:04:05.000Z", "age": 34},
    "registered": {"date": "2010-05-06T07:08:09.000Z", "age": 14},
    "phone": "555-0100",
    "picture": {"medium": "https://example.com/p.jpg"},
}


def body(results):
    return json.dumps({"results": results, "info": {"page": 1}})


def with_change(path, value=None, delete=False):
    p = copy.deepcopy(PROFILE)
    node = p
    keys = path.split(".")
    for k in keys[:-1]:
        node = node[k]
    if delete:
        del node[keys[-1]]
    else:
        node[keys[-1]] = value
    return p


CASES = [
    (1, body([PROFILE]), None),
    (2, None, "no_body"),
    (3, "   ", "no_body"),
    (4, body([PROFILE])[:-5], "not_json"),
    (5, body([PROFILE]) + " trailing", "not_json"),
    (6, json.dumps({"results": []}), "no_results"),
    (7, json.dumps([1, 2]), "no_results"),
    (8, json.dumps({"results": ["text"]}), "no_results"),
    (9, body([with_change("email", delete=True)]), "missing_field"),
    (10, body([with_change("name", None)]), "missing_field"),
    (11, body([with_change("phone", None)]), None),
    (12, body([PROFILE, {"broken": True}]), None),
    (13, body([with_change("location.postcode", 4321)]), None),
]


def responses(spark, cases=CASES):
    at = datetime(2024, 1, 1, 12, 0, 0)
    rows = [(rid, "api-a", rid, 1, at, 200, 10, b, None) for rid, b, _ in cases]
    # A landed copy of request 1 (equal request_id), counted once.
    rows.append(rows[0])
    return spark.createDataFrame(rows, API_RESPONSE)


def test_each_request_gets_at_most_one_reason(spark):
    out = P.classify(P.distinct_requests(responses(spark))).select(
        "request_id", "reject_reason", "accepted").collect()
    got = {r.request_id: r.reject_reason for r in out}
    assert got == {rid: reason for rid, _, reason in CASES}
    assert all(r.accepted == (r.reject_reason is None) for r in out)


def test_flatten_uses_first_result_and_stable_id(spark):
    flat = {r.request_id: r for r in P.flatten(P.classify(responses(spark))).collect()}
    row = flat[12]
    assert row.first_name == "Ada" and row.username == "adab"
    assert row.address == "12 Main Street, Springfield, Kent, United Kingdom"
    assert row.post_code == "01234"
    assert flat[13].post_code == "4321"
    assert flat[11].phone is None
    h = hashlib.md5(b"api-a:12").hexdigest()
    assert row.id == f"{h[:8]}-{h[8:12]}-3{h[13:16]}-8{h[17:20]}-{h[20:32]}"
    assert uuid.UUID(row.id).version == 3


def test_null_address_part_prints_none(spark):
    p = with_change("location.city", None)
    df = responses(spark, [(1, body([p]), None)])
    row = P.flatten(P.classify(df)).collect()[0]
    assert row.address == "12 Main Street, None, Kent, United Kingdom"


def test_wire_message_keeps_nulls_order_and_postcode_type(spark):
    msgs = {r.request_id: json.loads(bytes(r.message).decode("utf-8"))
            for r in P.encode_messages(P.classify(responses(spark))).collect()}
    assert list(msgs[1]) == ["id", "first_name", "last_name", "gender", "address", "post_code",
                             "email", "username", "dob", "registered_date", "phone", "picture"]
    assert msgs[1]["post_code"] == "01234"
    assert msgs[13]["post_code"] == 4321
    assert "phone" in msgs[11] and msgs[11]["phone"] is None
    assert msgs[1]["dob"] == "1990-01-02T03:04:05.000Z"


def test_rejects_carry_stage_position_reason_and_raw_body(spark):
    rej = P.rejects(P.classify(P.distinct_requests(responses(spark)))).collect()
    assert {r.source_position for r in rej} == {
        f"api-a:{rid}:{rid}" for rid, _, reason in CASES if reason}
    raw = {r.source_position: r.raw for r in rej}
    assert raw["api-a:2:2"] is None
    assert bytes(raw["api-a:3:3"]) == b"   "
    assert {r.stage for r in rej} == {"produce"}
