"""The keyed user table: merging messages, version history and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.text import fold_name
from keyflow.operators.messages import differing_fields
from keyflow.operators.responses import NULL_PART_TEXT
from keyflow.operators.graph import components, with_component_size
from keyflow.operators.ordered import (
    hour_bucket,
    latest_per_key,
    previous_row,
    running_total,
)
from keyflow.schemas import STORED_FIELDS, VALUE_FIELDS

VERSION_ORDER = ["timestamp", "partition", "offset"]


def version_desc() -> list[Column]:
    return [F.col(c).desc() for c in VERSION_ORDER]


def latest_messages(accepted: DataFrame) -> DataFrame:
    """The winning accepted message per id: greatest (timestamp, partition, offset)."""
    return latest_per_key(accepted, ["id"], version_desc())


def merge(created: DataFrame, accepted: DataFrame) -> DataFrame:
    """Replace each stored row whole by its id's latest accepted message.

    Returns the 11 stored columns plus ``changed`` (new id, or any value
    different from the stored row, NULL equal to NULL).
    """
    latest = latest_messages(accepted).select(*[F.col(f).alias("m_" + f) for f in STORED_FIELDS])
    stored = created.select(*[F.col(f).alias("c_" + f) for f in STORED_FIELDS])
    joined = stored.join(latest, F.col("c_id") == F.col("m_id"), "full_outer")
    from_msg = F.col("m_id").isNotNull()
    changed = F.col("c_id").isNull()
    for f in VALUE_FIELDS:
        changed = changed | ~F.col("c_" + f).eqNullSafe(F.col("m_" + f))
    return joined.select(
        *[F.when(from_msg, F.col("m_" + f)).otherwise(F.col("c_" + f)).alias(f) for f in STORED_FIELDS],
        (from_msg & changed).alias("changed"),
    )


def snapshot_diff(created: DataFrame, merged: DataFrame) -> DataFrame:
    """Ids added or updated by the merge, with the names of changed fields."""
    before = created.select("id", F.struct(*VALUE_FIELDS).alias("b"))
    after = merged.filter("changed").select("id", F.struct(*VALUE_FIELDS).alias("a"))
    j = after.join(before, "id", "left")
    return j.select(
        "id",
        F.when(F.col("b").isNull(), "added").otherwise("updated").alias("change_type"),
        F.when(F.col("b").isNull(), F.array(*[F.lit(f) for f in VALUE_FIELDS]))
        .otherwise(differing_fields("a", "b")).alias("changed_fields"),
    )


def as_of(created: DataFrame, accepted: DataFrame, instant) -> DataFrame:
    """The user table as it stood at ``instant``."""
    upto = accepted.filter(F.col("timestamp") <= F.lit(instant).cast("timestamp"))
    merged = merge(created, upto)
    ids = latest_messages(upto).select(F.col("id").alias("_mid"))
    out = merged.join(ids, merged.id == ids._mid, "left")
    return out.select("id", F.col("_mid").isNotNull().alias("from_topic"), *VALUE_FIELDS)


def change_history(accepted: DataFrame) -> DataFrame:
    """Every version of each id with the span in which it was current.

    The steps below read their input six times, so the decoded messages are
    written once to the shared checkpoint folder instead of being decoded
    again by each read.
    """
    accepted = accepted.select("id", *VERSION_ORDER, *VALUE_FIELDS).checkpoint()
    prev = previous_row(accepted, ["id"], VERSION_ORDER, VALUE_FIELDS, hour_bucket(F.col("timestamp")))
    new_version = ~F.col("has_prev")
    for f in VALUE_FIELDS:
        new_version = new_version | ~F.col(f).eqNullSafe(F.col("prev_" + f))
    starts = prev.filter(new_version).select("id", *VERSION_ORDER, *VALUE_FIELDS)
    numbered = running_total(starts, ["id"], VERSION_ORDER, F.lit(1),
                             hour_bucket(F.col("timestamp")), "version")
    nxt = previous_row(numbered, ["id"], VERSION_ORDER, ["timestamp"],
                       hour_bucket(F.col("timestamp")), prefix="next_", reverse=True)
    return nxt.select(
        "id", F.col("version").cast("int").alias("version"),
        F.col("timestamp").alias("valid_from"), F.col("next_timestamp").alias("valid_to"),
        (~F.col("has_prev")).alias("is_current"), *VALUE_FIELDS,
    )


def field_changes(accepted: DataFrame) -> DataFrame:
    """One row per field that changed between consecutive messages of an id."""
    prev = previous_row(accepted, ["id"], VERSION_ORDER, VALUE_FIELDS, hour_bucket(F.col("timestamp")))
    changes = F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col("prev_" + f)),
               F.struct(F.lit(f).alias("field"), F.col("prev_" + f).alias("old_value"),
                        F.col(f).alias("new_value")))
        for f in VALUE_FIELDS
    ])
    return prev.filter("has_prev").select(
        "id", "partition", "offset", F.col("timestamp").alias("changed_at"),
        F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"),
    ).select("id", "c.field", "partition", "offset", "changed_at", "c.old_value", "c.new_value")


def first_last_seen(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct(F.struct(*VALUE_FIELDS)).alias("distinct_versions"),
    )


def late_update_conflicts(accepted: DataFrame) -> DataFrame:
    """(id, partition) pairs whose latest row differs by producer time and by offset."""
    keys = ["id", "partition"]
    by_time = latest_per_key(accepted, keys, [F.col("timestamp").desc(), F.col("offset").desc()])
    by_offset = latest_per_key(accepted, keys, [F.col("offset").desc()])
    t = by_time.select(*keys, F.col("offset").alias("time_offset"),
                       F.col("timestamp").alias("time_timestamp"), F.struct(*VALUE_FIELDS).alias("t"))
    o = by_offset.select(*keys, F.col("offset").alias("last_offset"),
                         F.col("timestamp").alias("last_timestamp"), F.struct(*VALUE_FIELDS).alias("o"))
    j = t.join(o, keys).withColumn("differing_fields", differing_fields("t", "o"))
    return j.filter(F.size("differing_fields") > 0).select(
        *keys, "time_offset", "last_offset", "time_timestamp", "last_timestamp", "differing_fields")


def top_senders(accepted: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with the most accepted messages, ties by id."""
    return ranked_top(counts_and_total(accepted, "id", "messages"), "messages", "id", k)


def counts_and_total(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Row counts per ``key`` plus one grand-total row (``_total`` set,
    ``key`` NULL), from a single aggregation of ``df``."""
    g = df.rollup(key).agg(F.count(F.lit(1)).alias(measure), F.grouping(key).alias("_g"))
    return g.select(key, measure, F.when(F.col("_g") == 1, F.col(measure)).alias("_total"))


def ranked_top(counted: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Top k keys by ``measure`` (ties by ``key``) with rank and share of the
    total, from the output of ``counts_and_total``.

    The limit is taken per partition before anything is gathered, so only k
    rows per partition move; rank and share are computed over those k rows
    and the one total row.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    rows = counted.filter(F.col("_total").isNull())
    top = rows.orderBy(*order).limit(k).select(key, measure, F.lit(None).cast("bigint").alias("_total"))
    both = top.unionByName(counted.filter(F.col("_total").isNotNull()))
    everything = Window.partitionBy(F.lit(0))
    w = everything.orderBy(*order)
    with_total = both.select(key, measure, "_total",
                             F.max("_total").over(everything).alias("_all"))
    return with_total.filter(F.col("_total").isNull()).select(
        F.row_number().over(w).cast("int").alias("rank"), key, measure,
        (F.col(measure) / F.col("_all")).alias("share"))


def country_of(address: Column) -> Column:
    """Text after the last ', ' of the address; NULL when there is none."""
    return F.when(F.instr(address, ", ") > 0, F.substring_index(address, ", ", -1))


def profiles_by_country(users: DataFrame) -> DataFrame:
    g = F.col("gender")
    return users.groupBy(country_of(F.col("address")).alias("country")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(g == "female", 1)).alias("female"),
        F.count(F.when(g == "male", 1)).alias("male"),
        F.count(F.when(~g.isin("female", "male") | g.isNull(), 1)).alias("other"),
    )


def typed_users(users: DataFrame) -> DataFrame:
    """Users with their address in parts and a real registration time.

    An address has its country, state and city after the last three ``', '``, the
    street before them, and a street its number before the first blank. The text
    of a missing part is NULL, as are all parts of an address with fewer. A
    registration date that is no UTC instant of a real day is NULL.
    """
    parts = F.split("address", ", ")
    street = F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 3), ", ")
    blank = F.instr(street, " ")
    fields = {
        "street_number": F.when(blank > 0, F.substring_index(street, " ", 1)),
        "street_name": F.substring(street, blank + 1, F.length(street)),
        "city": F.get(parts, F.size(parts) - 3),
        "state": F.get(parts, F.size(parts) - 2),
        "country": F.get(parts, F.size(parts) - 1),
    }
    split = [F.when((F.size(parts) > 3) & (part != NULL_PART_TEXT), part).alias(name) for name, part in fields.items()]
    date = F.col("registered_date")
    instant = date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z")
    return users.select(
        "id", "first_name", "last_name", "gender", *split, "post_code", "email", "username",
        F.when(instant, date.try_cast("timestamp")).alias("registered_at"), "phone", "picture")


def cohort_of(registered: Column) -> Column:
    head = F.substring(registered, 1, 7)
    return F.when(head.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), head)


def registration_cohorts(created: DataFrame, merged: DataFrame) -> DataFrame:
    old = created.select(F.col("id").alias("_cid"))
    j = merged.join(old, merged.id == old._cid, "left")
    return j.groupBy(cohort_of(F.col("registered_date")).alias("cohort")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("changed"), 1)).alias("changed"),
        F.count(F.when(F.col("_cid").isNull(), 1)).alias("new_users"),
    )


def email_domains(users: DataFrame) -> DataFrame:
    email = F.col("email")
    domain = F.lower(F.trim(F.substring_index(email, "@", -1)))
    d = users.select(F.when(F.instr(email, "@") > 0, domain).alias("domain")).filter(
        F.col("domain").isNotNull() & (F.col("domain") != ""))
    counted = counts_and_total(d, "domain", "users")
    counts = counted.filter(F.col("_total").isNull()).drop("_total")
    # The one-row total meets every count through a broadcast lookup on a
    # constant key: no shuffle, and one pass over the users.
    total = counted.filter(F.col("_total").isNotNull()).select(
        F.lit(0).alias("_k"), F.col("_total"))
    return counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k").select(
        "domain", "users", (F.col("users") / F.col("_total")).alias("share"))


def _norm_name(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def duplicate_people(users: DataFrame) -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by two or more ids."""
    d = users.select("id", F.lower(F.trim("email")).alias("email_norm"),
                     _norm_name("first_name").alias("f"), _norm_name("last_name").alias("l"))
    d = d.filter(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
    name = F.struct("f", "l")
    g = d.groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.count_distinct(F.struct("f", "l")).alias("_names"),
    )
    return g.filter("copies >= 2").select(
        "email_norm", "copies", "ids", (F.col("_names") == 1).alias("same_name"))


def username_collisions(users: DataFrame) -> DataFrame:
    d = users.select("id", F.lower("username").alias("username_norm")).filter(
        F.col("username_norm").isNotNull() & (F.col("username_norm") != ""))
    g = d.groupBy("username_norm").agg(
        F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("id")).alias("ids"))
    return g.filter("users >= 2")


def distinct_users_per_day(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count_distinct("id").alias("users"), F.count(F.lit(1)).alias("messages"))


def approx_distinct_users_per_day(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per day; rsd 0.01 keeps estimates well within 5%."""
    return accepted.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("messages"))


def email_key(email: Column) -> Column:
    """Email trimmed of surrounding whitespace and lower-cased; NULL when empty."""
    e = F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))
    return F.when(e != "", e)


def phone_key(phone: Column, min_digits: int = 7) -> Column:
    """The digits 0-9 of a phone number; NULL with fewer than ``min_digits``."""
    d = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(d) >= min_digits, d)


def identity_clusters(users: DataFrame) -> DataFrame:
    """Ids linked, directly or through others, by a shared email or phone.

    One row per id with ``cluster_id`` (the least id of its cluster) and
    ``cluster_size``; an unlinked id is a cluster of one.
    """
    ids = users.select(F.col("id").alias("node")).distinct()
    links = users.select(F.col("id").alias("node"), F.concat(F.lit("e:"), email_key(F.col("email"))).alias("value")).unionByName(
        users.select(F.col("id").alias("node"), F.concat(F.lit("p:"), phone_key(F.col("phone"))).alias("value")))
    labelled = components(ids, links)
    return with_component_size(labelled).select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"))


# How two user rows may show the same person, each a signature whose equal
# values link rows: the same name registered at the same instant (contact
# details changed), names that sound alike registered at the same instant
# (typos), or the same name with the same email or phone.
DUPLICATE_SIGNATURES = ["name_registered", "sound_registered", "name_email", "name_phone"]


def _signatures(users: DataFrame) -> DataFrame:
    first, last = fold_name(F.col("first_name")), fold_name(F.col("last_name"))
    d = users.select("id", first.alias("_f"), last.alias("_l"), "registered_date",
                     email_key(F.col("email")).alias("_e"), phone_key(F.col("phone")).alias("_p"))
    name = F.when(F.col("_f").isNotNull() & F.col("_l").isNotNull(),
                  F.concat_ws(" ", "_f", "_l"))
    sound = F.when(name.isNotNull(), F.concat_ws(" ", F.soundex("_f"), F.soundex("_l")))
    reg = F.when(F.trim("registered_date") != "", F.col("registered_date"))
    values = {
        "name_registered": F.when(reg.isNotNull(), F.concat_ws("|", name, reg)),
        "sound_registered": F.when(reg.isNotNull(), F.concat_ws("|", sound, reg)),
        "name_email": F.when(F.col("_e").isNotNull(), F.concat_ws("|", name, F.col("_e"))),
        "name_phone": F.when(F.col("_p").isNotNull(), F.concat_ws("|", name, F.col("_p"))),
    }
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"),
                               F.when(name.isNotNull(), v).alias("v"))
                      for k, v in values.items()])
    return d.select("id", F.inline(kinds)).filter(F.col("v").isNotNull()).select(
        "id", "kind", F.concat_ws(":", "kind", "v").alias("value"))


def near_duplicates(users: DataFrame) -> DataFrame:
    """User rows that probably describe the same person.

    Rows are grouped by the connected components of shared signatures, so
    a group is found through any chain of matches without comparing rows
    pairwise. Returns the rows of groups of two or more: ``group_id`` (least
    id), ``group_size``, ``matched_on`` (the signatures this row shares with
    another row) and the fields a reviewer compares.
    """
    sigs = _signatures(users).checkpoint()
    shared = (sigs.groupBy("value").agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).select("value"))
    linking = sigs.join(shared, "value", "left_semi")
    ids = users.select(F.col("id").alias("node")).distinct()
    labelled = with_component_size(components(ids, linking.select(
        F.col("id").alias("node"), "value")), "component")
    matched = linking.groupBy(F.col("id").alias("_id")).agg(
        F.array_sort(F.collect_set("kind")).alias("matched_on"))
    groups = labelled.filter(F.col("component_size") > 1)
    out = groups.join(matched, groups.node == matched._id).join(
        users, groups.node == users.id)
    return out.select(
        "id", F.col("component").alias("group_id"), F.col("component_size").alias("group_size"),
        "matched_on", "first_name", "last_name", "email", "phone", "registered_date")


def merge_people(users: DataFrame, imported: DataFrame) -> DataFrame:
    """``users`` and those people of ``imported`` that aren't among them, with ``imported_ids``.

    Rows are grouped by the links of ``near_duplicates``, and by equal ids in any
    letter case. A group's imported ids go to its user with the least id. A group
    without a user adds its imported row with the least id, which becomes lower-case.
    Repeated imported rows count once.
    """
    rows = users.select(*STORED_FIELDS, F.lit(True).alias("is_user")).unionByName(
        imported.select(*STORED_FIELDS, F.lit(False).alias("is_user"))).distinct()
    # Users come first, so a group's least node is the row that keeps its ids.
    node = F.concat_ws(":", F.when(F.col("is_user"), "0").otherwise("1"), "id")
    rows = rows.withColumn("node", node).dropDuplicates(["node"]).checkpoint()
    same_id = rows.select(F.col("node").alias("id"), F.concat_ws(":", F.lit("id"), F.lower("id")).alias("value"))
    links = _signatures(rows.drop("id").withColumnRenamed("node", "id")).select("id", "value").union(same_id)
    grouped = components(rows.select("node"), links.withColumnRenamed("id", "node"))
    given = rows.filter("NOT is_user").join(grouped, "node").groupBy(F.col("component").alias("node")).agg(
        F.sort_array(F.collect_list("id")).alias("imported_ids"))
    return rows.join(given, "node", "left").filter(F.col("is_user") | F.col("imported_ids").isNotNull()).select(
        F.when(F.col("is_user"), F.col("id")).otherwise(F.lower("id")).alias("id"), *VALUE_FIELDS,
        F.coalesce("imported_ids", F.array().cast("array<string>")).alias("imported_ids"))
