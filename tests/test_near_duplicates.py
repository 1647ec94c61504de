"""Near-duplicate people on built user rows."""

from keyflow.operators.users import near_duplicates
from keyflow.schemas import USER_TABLE

REG = "2020-01-02T03:04:05.000Z"


def user(i, first, last, email=None, phone=None, reg=REG):
    row = dict.fromkeys(USER_TABLE.fieldNames())
    row.update(id=i, first_name=first, last_name=last, email=email, phone=phone,
               registered_date=reg)
    return tuple(row[f] for f in USER_TABLE.fieldNames())


def test_case_accents_typos_and_changed_contacts(spark):
    # Made-up people for the test.
    rows = [
        user("a1", "José", "Müller", "jose@x.org", "555-123-4567"),
        user("a2", "JOSE", "mueller", "other@x.org", None),            # typo, new email
        user("a3", "Jose", "Muller", None, "5551234567", reg="2021-01-01T00:00:00.000Z"),
        user("b1", "Øyvind", "O'Rell", "o@x.org", None, reg="2019-05-05T00:00:00.000Z"),
        user("b2", "oyvind", "ORell", "new@x.org", None, reg="2019-05-05T00:00:00.000Z"),
        user("c1", "Ann", "Lee", "ann@x.org", None, reg="2018-01-01T00:00:00.000Z"),
        user("c2", "Bob", "Lee", "ann@x.org", None, reg="2018-01-01T00:00:00.000Z"),
        user("d1", None, None, None, None, reg=None),
    ]
    df = spark.createDataFrame(rows, USER_TABLE)
    got = {r.id: r for r in near_duplicates(df).collect()}
    assert {i: (got[i].group_id, got[i].group_size) for i in got} == {
        "a1": ("a1", 3), "a2": ("a1", 3), "a3": ("a1", 3),
        "b1": ("b1", 2), "b2": ("b1", 2)}
    assert got["a2"].matched_on == ["sound_registered"]
    assert got["a3"].matched_on == ["name_phone"]
    assert got["b2"].matched_on == ["name_registered", "sound_registered"]
