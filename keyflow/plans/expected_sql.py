"""Plain SQL statements of what some batch queries return, over the input
tables registered as views under their own names. They state the results
independently of the Spark plans (which are built for skew and scale) and
serve as checks of those plans."""

# scan_items: every item once at its latest version, with its version count.
LATEST_ITEMS_SQL = """
SELECT pk, arg_max_null(name, updated_at) AS name, max(updated_at) AS updated_at,
       CAST(count(DISTINCT updated_at) AS BIGINT) AS versions
FROM todo_items
GROUP BY pk
"""

# key_lookup: each keyed request with the item's latest version, or a miss.
LATEST_ITEM_PER_REQUEST_SQL = """
WITH latest AS (
  SELECT pk, arg_max_null(name, updated_at) AS name, max(updated_at) AS updated_at
  FROM todo_items GROUP BY pk
)
SELECT r.request_id, r.pk, l.pk IS NOT NULL AS found, l.name, l.updated_at
FROM key_requests r LEFT JOIN latest l ON r.pk = l.pk
WHERE r.pk IS NOT NULL
"""

# key_lookup_as_of: each keyed request with the version current at its time.
ITEM_VERSION_AT_REQUEST_SQL = """
WITH versions AS (SELECT DISTINCT pk, name, updated_at FROM todo_items),
hits AS (
  SELECT r.request_id, arg_max_null(v.name, v.updated_at) AS name, max(v.updated_at) AS updated_at
  FROM key_requests r JOIN versions v ON r.pk = v.pk AND v.updated_at <= r.requested_at
  GROUP BY r.request_id
)
SELECT r.request_id, r.pk, r.requested_at, h.request_id IS NOT NULL AS found,
       h.name, h.updated_at
FROM key_requests r LEFT JOIN hits h ON r.request_id = h.request_id
WHERE r.pk IS NOT NULL
"""

# lookup_hit_rate: daily listings, lookups, hits and misses.
DAILY_LOOKUP_TRAFFIC_SQL = """
WITH known AS (SELECT DISTINCT pk FROM todo_items),
r AS (
  SELECT CAST(timezone('UTC', q.requested_at) AS DATE) AS day, q.pk,
         k.pk IS NOT NULL AS hit
  FROM key_requests q LEFT JOIN known k ON q.pk = k.pk
),
g AS (
  SELECT day, CAST(count(*) AS BIGINT) AS requests,
         CAST(count(*) FILTER (WHERE pk IS NULL) AS BIGINT) AS listings,
         CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS hits,
         CAST(count(DISTINCT pk) AS BIGINT) AS distinct_keys
  FROM r GROUP BY day
)
SELECT day, requests, listings, requests - listings AS lookups, hits,
       requests - listings - hits AS misses,
       CASE WHEN requests > listings THEN hits / (requests - listings) END AS hit_rate,
       distinct_keys
FROM g
"""

# message_size_stats: daily message counts and value sizes.
DAILY_MESSAGE_SIZES_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         CAST(timezone('UTC', "timestamp") AS DATE) AS day, octet_length(value) AS n
  FROM topic_messages
)
SELECT day, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE n IS NULL) AS BIGINT) AS null_values,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_bytes,
       CAST(min(n) AS INTEGER) AS min_bytes, CAST(max(n) AS INTEGER) AS max_bytes,
       avg(n) AS avg_bytes,
       CAST(count(*) FILTER (WHERE n > 1024) AS BIGINT) AS over_1kb
FROM m GROUP BY day
"""

# hot_key_requests: the ten most requested keys, their share and existence.
HOT_KEYS_SQL = """
WITH c AS (
  SELECT pk, CAST(count(request_id) AS BIGINT) AS requests
  FROM key_requests WHERE pk IS NOT NULL GROUP BY pk
),
t AS (SELECT sum(requests) AS total FROM c),
known AS (SELECT DISTINCT pk FROM todo_items)
SELECT CAST(row_number() OVER (ORDER BY c.requests DESC, c.pk) AS INTEGER) AS rank,
       c.pk, c.requests, c.requests / t.total AS share, k.pk IS NOT NULL AS found
FROM c CROSS JOIN t LEFT JOIN known k ON c.pk = k.pk
ORDER BY rank
LIMIT 10
"""

# partition_offsets: offset range, counts and time span per partition.
PARTITION_OFFSETS_SQL = """
SELECT topic, "partition",
       CAST(count(DISTINCT "offset") AS BIGINT) AS messages,
       CAST(count(*) AS BIGINT) AS rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       CAST(count(DISTINCT "offset") FILTER (WHERE value IS NULL) AS BIGINT) AS null_values
FROM topic_messages
GROUP BY topic, "partition"
"""

# late_message_report: messages produced before one appended ahead of them.
LATE_MESSAGES_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
  FROM topic_messages
),
h AS (
  SELECT *, max("timestamp") OVER (
           PARTITION BY topic, "partition" ORDER BY "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM m
)
SELECT topic, "partition", "offset", "timestamp", high_water,
       (epoch_us(high_water) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM h
WHERE high_water IS NOT NULL AND "timestamp" < high_water
"""

# replay_detection: values published at two or more topic positions.
REPLAYED_VALUES_SQL = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM topic_messages
),
r AS (
  SELECT value, "partition", "offset",
         count(*) OVER (PARTITION BY value) AS copies,
         min("timestamp") OVER (PARTITION BY value) AS first_timestamp,
         max("timestamp") OVER (PARTITION BY value) AS last_timestamp,
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS pos
  FROM m WHERE value IS NOT NULL
)
SELECT value, CAST(copies AS BIGINT) AS copies, first_timestamp, last_timestamp,
       "partition" AS first_partition, "offset" AS first_offset
FROM r WHERE copies >= 2 AND pos = 1
"""

# duplicate_event_deliveries: payload texts carried by several event ids.
REDELIVERED_PAYLOADS_SQL = """
SELECT payload, CAST(count(DISTINCT event_id) AS BIGINT) AS deliveries,
       min(event_id) AS first_event_id, max(event_id) AS last_event_id,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS delay_seconds
FROM object_events
WHERE payload IS NOT NULL
GROUP BY payload
HAVING count(DISTINCT event_id) >= 2
"""

# The records of every payload that is a JSON object with a records array,
# keys URL-decoded ('+' is a blank).
_NOTIFICATION_RECORDS = """
WITH docs AS (
  SELECT event_id, received_at, payload FROM object_events
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.records') = 'ARRAY'
),
raw AS (
  SELECT event_id, unnest(from_json(json_extract(payload, '$.records'), '["JSON"]')) AS rec
  FROM docs
),
recs AS (
  SELECT event_id, rec->>'event' AS event, TRY_CAST(rec->>'time' AS TIMESTAMPTZ) AS time,
         rec->>'bucket' AS bucket, url_decode(replace(rec->>'key', '+', ' ')) AS key,
         TRY_CAST(rec->>'size' AS BIGINT) AS size, rec->>'etag' AS etag,
         rec->>'sequencer' AS sequencer,
         TRY_CAST('0x' || (rec->>'sequencer') AS UHUGEINT) AS seq_number
  FROM raw
)
"""

# file_arrivals: objects created under incoming/ of landing-zone-a.
FOLDER_ARRIVALS_SQL = _NOTIFICATION_RECORDS + """
SELECT bucket, key AS path, sequencer, substr(key, length('incoming/') + 1) AS relative_path,
       arg_min_null(size, event_id) AS length, arg_min_null(time, event_id) AS event_time,
       min(event_id) AS first_event_id
FROM recs
WHERE event = 'object_created' AND bucket = 'landing-zone-a' AND starts_with(key, 'incoming/')
GROUP BY bucket, key, sequencer
"""

# The current listing: the latest record per object key, removals left out.
_CURRENT_LISTING = _NOTIFICATION_RECORDS + """,
latest AS (
  SELECT * FROM recs
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY seq_number DESC NULLS LAST) = 1
),
writes AS (
  SELECT bucket, key, CAST(count(DISTINCT sequencer) AS BIGINT) AS writes
  FROM recs WHERE event = 'object_created' GROUP BY bucket, key
),
listing AS (
  SELECT l.bucket, l.key, l.size, l.etag, l.time AS last_modified, l.sequencer, w.writes
  FROM latest l LEFT JOIN writes w ON l.bucket = w.bucket AND l.key = w.key
  WHERE l.event = 'object_created'
)
"""

# object_latest_state: every live object with its latest record.
LATEST_OBJECTS_SQL = _CURRENT_LISTING + """
SELECT * FROM listing
"""

# folder_storage_totals: live objects and bytes per bucket and top folder.
FOLDER_TOTALS_SQL = _CURRENT_LISTING + """
SELECT bucket, split_part(key, '/', 1) AS top_folder, CAST(count(*) AS BIGINT) AS objects,
       CAST(coalesce(sum(coalesce(size, 0)), 0) AS BIGINT) AS total_bytes,
       CAST(count(*) FILTER (WHERE size = 0) AS BIGINT) AS empty_objects
FROM listing
GROUP BY bucket, split_part(key, '/', 1)
"""


# Distinct requests (landing copies once), each with its reject reason.
_CLASSIFIED_REQUESTS = """
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM api_responses),
classified AS (
  SELECT *,
    CASE
      WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'no_body'
      WHEN NOT json_valid(body) THEN 'not_json'
      WHEN json_type(body) <> 'OBJECT'
        OR coalesce(json_type(body, '$.results'), '') <> 'ARRAY'
        OR json_array_length(body, '$.results') = 0
        OR json_type(body, '$.results[0]') <> 'OBJECT' THEN 'no_results'
      WHEN NOT (json_exists(body, '$.results[0].gender')
        AND json_exists(body, '$.results[0].name.first')
        AND json_exists(body, '$.results[0].name.last')
        AND json_exists(body, '$.results[0].location.street.number')
        AND json_exists(body, '$.results[0].location.street.name')
        AND json_exists(body, '$.results[0].location.city')
        AND json_exists(body, '$.results[0].location.state')
        AND json_exists(body, '$.results[0].location.country')
        AND json_exists(body, '$.results[0].location.postcode')
        AND json_exists(body, '$.results[0].email')
        AND json_exists(body, '$.results[0].login.username')
        AND json_exists(body, '$.results[0].dob.date')
        AND json_exists(body, '$.results[0].registered.date')
        AND json_exists(body, '$.results[0].phone')
        AND json_exists(body, '$.results[0].picture.medium')) THEN 'missing_field'
    END AS reject_reason
  FROM requests
)
"""

# reject_bad_responses: every request, accepted or with one reject reason.
REQUEST_VERDICTS_SQL = _CLASSIFIED_REQUESTS + """
SELECT request_id, source, seq, reject_reason IS NULL AS accepted, reject_reason
FROM classified
"""

# reject_counts_by_reason: requests per source, day and outcome.
OUTCOME_COUNTS_SQL = _CLASSIFIED_REQUESTS + """
SELECT source, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       coalesce(reject_reason, 'accepted') AS outcome,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT seq) AS BIGINT) AS distinct_seqs
FROM classified
GROUP BY ALL
"""

# dedupe_api_responses: the final attempt of each request number.
FINAL_ATTEMPTS_SQL = """
WITH requests AS (SELECT DISTINCT ON (request_id) * FROM api_responses),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY source, seq) AS attempts,
         row_number() OVER (PARTITION BY source, seq
                            ORDER BY attempt DESC, fetched_at DESC, request_id DESC) AS pos
  FROM requests
)
SELECT source, seq, request_id, attempt, fetched_at, status, elapsed_ms, body, error,
       CAST(attempts AS BIGINT) AS attempts
FROM ranked WHERE pos = 1
"""

# retry_outcomes: request numbers fetched more than once.
RETRY_HISTORY_SQL = _CLASSIFIED_REQUESTS + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, seq
                               ORDER BY attempt DESC, fetched_at DESC, request_id DESC) AS pos
  FROM classified
),
g AS (
  SELECT source, seq, CAST(count(*) AS BIGINT) AS attempts, max(attempt) AS max_attempt,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
         bool_or(reject_reason IS NULL) AS succeeded
  FROM classified GROUP BY source, seq HAVING count(*) > 1
)
SELECT g.source, g.seq, g.attempts, g.max_attempt, g.first_fetched_at, g.last_fetched_at,
       r.status AS final_status, g.succeeded
FROM g JOIN ranked r ON g.source = r.source AND g.seq = r.seq AND r.pos = 1
"""

# parse_response_json: whether each body parses, its kind and results size.
BODY_SHAPES_SQL = """
WITH requests AS (SELECT DISTINCT ON (request_id) request_id, body FROM api_responses),
p AS (
  SELECT request_id,
         CASE WHEN body IS NOT NULL AND NOT regexp_full_match(body, '\\s*') AND json_valid(body)
              THEN body END AS doc
  FROM requests
),
k AS (
  SELECT request_id, doc IS NOT NULL AS parsed,
         CASE json_type(doc)
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
         coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY', false)
           AS has_results,
         doc
  FROM p
)
SELECT request_id, parsed, CASE WHEN parsed THEN kind END AS kind, has_results,
       CASE WHEN has_results THEN CAST(json_array_length(doc, '$.results') AS INTEGER) END AS n_results
FROM k
"""

# first_result: element 0 of each non-empty results array and its username.
FIRST_RESULTS_SQL = """
WITH requests AS (SELECT DISTINCT ON (request_id) request_id, body FROM api_responses),
r AS (
  SELECT request_id, body FROM requests
  WHERE body IS NOT NULL AND NOT regexp_full_match(body, '\\s*') AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
    AND json_array_length(body, '$.results') > 0
)
SELECT request_id, CAST(json_array_length(body, '$.results') AS INTEGER) AS n_results,
       json_type(body, '$.results[0]') = 'OBJECT' AS first_is_object,
       CASE json_type(body, '$.results[0].login.username')
         WHEN 'NULL' THEN NULL
         WHEN 'VARCHAR' THEN json_extract_string(body, '$.results[0].login.username')
         ELSE CAST(json_extract(body, '$.results[0].login.username') AS VARCHAR)
       END AS first_username
FROM r
"""

# Distinct topic positions decoded: text when the value is valid UTF-8, the
# document when that text is one JSON object, each stored field as text, and
# the consumer's verdict.
_DECODED_MESSAGES = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM topic_messages
),
t AS (SELECT *, try(decode(value)) AS text FROM m),
d AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS doc
  FROM t
),
f AS (
  SELECT topic, "partition", "offset", "timestamp", value, text, doc,
         CASE json_type(doc, '$."id"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."id"')
              ELSE CAST(json_extract(doc, '$."id"') AS VARCHAR) END AS id,
         CASE json_type(doc, '$."first_name"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."first_name"')
              ELSE CAST(json_extract(doc, '$."first_name"') AS VARCHAR) END AS first_name,
         CASE json_type(doc, '$."last_name"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."last_name"')
              ELSE CAST(json_extract(doc, '$."last_name"') AS VARCHAR) END AS last_name,
         CASE json_type(doc, '$."gender"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."gender"')
              ELSE CAST(json_extract(doc, '$."gender"') AS VARCHAR) END AS gender,
         CASE json_type(doc, '$."address"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."address"')
              ELSE CAST(json_extract(doc, '$."address"') AS VARCHAR) END AS address,
         CASE json_type(doc, '$."post_code"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."post_code"')
              ELSE CAST(json_extract(doc, '$."post_code"') AS VARCHAR) END AS post_code,
         CASE json_type(doc, '$."email"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."email"')
              ELSE CAST(json_extract(doc, '$."email"') AS VARCHAR) END AS email,
         CASE json_type(doc, '$."username"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."username"')
              ELSE CAST(json_extract(doc, '$."username"') AS VARCHAR) END AS username,
         CASE json_type(doc, '$."registered_date"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."registered_date"')
              ELSE CAST(json_extract(doc, '$."registered_date"') AS VARCHAR) END AS registered_date,
         CASE json_type(doc, '$."phone"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."phone"')
              ELSE CAST(json_extract(doc, '$."phone"') AS VARCHAR) END AS phone,
         CASE json_type(doc, '$."picture"') WHEN 'NULL' THEN NULL
              WHEN 'VARCHAR' THEN json_extract_string(doc, '$."picture"')
              ELSE CAST(json_extract(doc, '$."picture"') AS VARCHAR) END AS picture
  FROM d
),
decoded AS (
  SELECT *, lower(id) AS id_norm,
         coalesce(regexp_full_match(lower(id),
           '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) AS valid
  FROM f
),
verdicts AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN text IS NULL THEN 'invalid_utf8'
              WHEN doc IS NULL THEN 'corrupt_json'
              WHEN NOT valid THEN 'bad_id' END AS reject_reason
  FROM decoded
),
accepted AS (SELECT * FROM verdicts WHERE reject_reason IS NULL)
"""

# decode_wire_json: the eleven stored fields of every message.
DECODED_FIELDS_SQL = _DECODED_MESSAGES + """
SELECT topic, "partition", "offset", doc IS NULL AS corrupt,
       id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
FROM decoded
"""

# check_uuid_key: each message's id, lower-cased, and whether it is a UUID.
ID_CHECKS_SQL = _DECODED_MESSAGES + """
SELECT topic, "partition", "offset", id AS raw_id, id_norm, valid FROM decoded
"""

# quarantine_bad_messages: every message the consumer cannot store.
QUARANTINED_SQL = _DECODED_MESSAGES + """
SELECT 'decode' AS stage, topic || ':' || "partition" || ':' || "offset" AS source_position,
       topic, "partition", "offset", reject_reason, value AS raw
FROM verdicts WHERE reject_reason IS NOT NULL
"""

# distinct_users_per_day: distinct ids and messages accepted per UTC day.
DAILY_USERS_SQL = _DECODED_MESSAGES + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       CAST(count(DISTINCT id_norm) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS messages
FROM accepted GROUP BY 1
"""

# top_message_senders: the ten ids with the most accepted messages.
TOP_SENDERS_SQL = _DECODED_MESSAGES + """,
c AS (SELECT id_norm AS id, CAST(count(*) AS BIGINT) AS messages FROM accepted GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, id) AS INTEGER) AS rank, id, messages,
       messages / (SELECT count(*) FROM accepted) AS share
FROM c ORDER BY rank LIMIT 10
"""

# first_last_seen_per_user: first and last sight, messages and versions per id.
SIGHTINGS_SQL = _DECODED_MESSAGES + """
SELECT id_norm AS id, CAST(count(*) AS BIGINT) AS messages,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       CAST(count(DISTINCT (first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture)) AS BIGINT) AS distinct_versions
FROM accepted GROUP BY 1
"""

# The user table after the merge: each id's latest accepted message replaces
# its stored row whole; ids without messages keep their row.
_MERGED_USERS = _DECODED_MESSAGES + """,
latest AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY id_norm
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
),
merged AS (
  SELECT coalesce(l.id_norm, c.id) AS id,
         CASE WHEN l.id_norm IS NOT NULL THEN l.first_name ELSE c.first_name END AS first_name,
         CASE WHEN l.id_norm IS NOT NULL THEN l.last_name ELSE c.last_name END AS last_name,
         CASE WHEN l.id_norm IS NOT NULL THEN l.gender ELSE c.gender END AS gender,
         CASE WHEN l.id_norm IS NOT NULL THEN l.address ELSE c.address END AS address,
         CASE WHEN l.id_norm IS NOT NULL THEN l.post_code ELSE c.post_code END AS post_code,
         CASE WHEN l.id_norm IS NOT NULL THEN l.email ELSE c.email END AS email,
         CASE WHEN l.id_norm IS NOT NULL THEN l.username ELSE c.username END AS username,
         CASE WHEN l.id_norm IS NOT NULL THEN l.registered_date ELSE c.registered_date END AS registered_date,
         CASE WHEN l.id_norm IS NOT NULL THEN l.phone ELSE c.phone END AS phone,
         CASE WHEN l.id_norm IS NOT NULL THEN l.picture ELSE c.picture END AS picture,
         l.id_norm IS NOT NULL AND (c.id IS NULL
           OR c.first_name IS DISTINCT FROM l.first_name
           OR c.last_name IS DISTINCT FROM l.last_name
           OR c.gender IS DISTINCT FROM l.gender
           OR c.address IS DISTINCT FROM l.address
           OR c.post_code IS DISTINCT FROM l.post_code
           OR c.email IS DISTINCT FROM l.email
           OR c.username IS DISTINCT FROM l.username
           OR c.registered_date IS DISTINCT FROM l.registered_date
           OR c.phone IS DISTINCT FROM l.phone
           OR c.picture IS DISTINCT FROM l.picture) AS changed
  FROM created_users c FULL OUTER JOIN latest l ON c.id = l.id_norm
)
"""

# merge_messages_into_users: the merged table with its changed flag.
MERGED_USERS_SQL = _MERGED_USERS + """
SELECT * FROM merged
"""

# profiles_by_country: users and genders per country of the stored address.
COUNTRY_PROFILES_SQL = _MERGED_USERS + """
SELECT CASE WHEN contains(address, ', ') THEN regexp_extract(address, '(?s)^.*, (.*)$', 1) END
         AS country,
       CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE gender = 'female') AS BIGINT) AS female,
       CAST(count(*) FILTER (WHERE gender = 'male') AS BIGINT) AS male,
       CAST(count(*) FILTER (WHERE gender IS NULL OR gender NOT IN ('female', 'male')) AS BIGINT)
         AS other
FROM merged GROUP BY 1
"""

# email_domain_counts: users per email domain.
EMAIL_DOMAINS_SQL = _MERGED_USERS + """,
domains AS (
  SELECT lower(trim(regexp_extract(email, '(?s)^.*@(.*)$', 1))) AS domain
  FROM merged WHERE contains(email, '@')
),
c AS (SELECT domain, CAST(count(*) AS BIGINT) AS users FROM domains WHERE domain <> '' GROUP BY 1)
SELECT domain, users, users / sum(users) OVER () AS share FROM c
"""

# username_collisions: lower-cased login names held by several ids.
USERNAME_COLLISIONS_SQL = _MERGED_USERS + """
SELECT lower(username) AS username_norm, CAST(count(*) AS BIGINT) AS users,
       list_sort(list(id)) AS ids
FROM merged WHERE username IS NOT NULL AND username <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

# duplicate_person_detection: normalized emails held by several ids.
SHARED_EMAILS_SQL = _MERGED_USERS + """
SELECT lower(trim(email)) AS email_norm, CAST(count(*) AS BIGINT) AS copies,
       list_sort(list(id)) AS ids,
       count(DISTINCT (lower(trim(first_name)), lower(trim(last_name)))) = 1 AS same_name
FROM merged WHERE email IS NOT NULL AND trim(email) <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

# registration_cohorts: users, changed and new users per registration month.
COHORTS_SQL = _MERGED_USERS + """
SELECT CASE WHEN regexp_full_match(left(registered_date, 7), '[0-9]{4}-(0[1-9]|1[0-2])')
            THEN left(registered_date, 7) END AS cohort,
       CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE id NOT IN (SELECT id FROM created_users)) AS BIGINT) AS new_users
FROM merged GROUP BY 1
"""

# snapshot_diff: added and updated ids with the names of changed fields.
SNAPSHOT_DIFF_SQL = _MERGED_USERS + """
SELECT a.id, CASE WHEN b.id IS NULL THEN 'added' ELSE 'updated' END AS change_type,
  CASE WHEN b.id IS NULL THEN ['first_name', 'last_name', 'gender', 'address', 'post_code', 'email', 'username', 'registered_date', 'phone', 'picture']
  ELSE list_filter([
    CASE WHEN b.first_name IS DISTINCT FROM a.first_name THEN 'first_name' END,
    CASE WHEN b.last_name IS DISTINCT FROM a.last_name THEN 'last_name' END,
    CASE WHEN b.gender IS DISTINCT FROM a.gender THEN 'gender' END,
    CASE WHEN b.address IS DISTINCT FROM a.address THEN 'address' END,
    CASE WHEN b.post_code IS DISTINCT FROM a.post_code THEN 'post_code' END,
    CASE WHEN b.email IS DISTINCT FROM a.email THEN 'email' END,
    CASE WHEN b.username IS DISTINCT FROM a.username THEN 'username' END,
    CASE WHEN b.registered_date IS DISTINCT FROM a.registered_date THEN 'registered_date' END,
    CASE WHEN b.phone IS DISTINCT FROM a.phone THEN 'phone' END,
    CASE WHEN b.picture IS DISTINCT FROM a.picture THEN 'picture' END
  ], lambda x: x IS NOT NULL) END AS changed_fields
FROM merged a LEFT JOIN created_users b ON a.id = b.id
WHERE a.changed
"""

# ingest_quality_report: daily traffic and health of each API source.
DAILY_SOURCE_HEALTH_SQL = _CLASSIFIED_REQUESTS + """
SELECT source, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS no_response,
       CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS http_errors,
       CAST(count(*) FILTER (WHERE attempt > 1) AS BIGINT) AS retries,
       CAST(count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT) AS rejected,
       count(*) FILTER (WHERE reject_reason IS NULL) / count(*) AS accept_rate,
       CAST(quantile_disc(elapsed_ms, 0.5) FILTER (WHERE status = 200) AS INTEGER)
         AS median_elapsed_ms
FROM classified GROUP BY 1, 2
"""

# producer_throughput_per_window: requests per source and UTC minute.
MINUTE_THROUGHPUT_SQL = _CLASSIFIED_REQUESTS + """
SELECT source, date_trunc('minute', fetched_at) AS window_start,
       date_trunc('minute', fetched_at) + INTERVAL 1 MINUTE AS window_end,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE reject_reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE attempt > 1) AS BIGINT) AS retries
FROM classified GROUP BY 1, 2, 3
"""

# missing_field_report: present, null and absent counts of each required leaf.
REQUIRED_LEAF_COUNTS_SQL = """
WITH requests AS (SELECT DISTINCT ON (request_id) request_id, body FROM api_responses),
docs AS (
  SELECT CASE WHEN body IS NOT NULL AND NOT regexp_full_match(body, '\\s*') AND json_valid(body)
              THEN body END AS doc
  FROM requests
),
profiles AS (
  SELECT doc FROM docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'
    AND json_array_length(doc, '$.results') > 0 AND json_type(doc, '$.results[0]') = 'OBJECT'
),
paths AS (SELECT unnest(['gender', 'name.first', 'name.last', 'location.street.number', 'location.street.name', 'location.city', 'location.state', 'location.country', 'location.postcode', 'email', 'login.username', 'dob.date', 'registered.date', 'phone', 'picture.medium']) AS path),
leaves AS (
  SELECT path, json_exists(doc, '$.results[0].' || path) AS found,
         json_type(doc, '$.results[0].' || path) AS kind
  FROM paths CROSS JOIN profiles
)
SELECT p.path,
       CAST(count(*) FILTER (WHERE found AND kind <> 'NULL') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE found AND kind = 'NULL') AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE NOT found) AS BIGINT) AS absent
FROM paths p LEFT JOIN leaves l ON p.path = l.path
GROUP BY p.path
"""

# surrogate_id: a name-based UUID-shaped id per source and request number.
SURROGATE_IDS_SQL = """
WITH keys AS (SELECT DISTINCT source, seq FROM api_responses),
h AS (SELECT source, seq, md5(source || ':' || CAST(seq AS VARCHAR)) AS h FROM keys)
SELECT source, seq,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-8'
         || substr(h, 18, 3) || '-' || substr(h, 21, 12) AS id
FROM h
"""

# format_address: the one-line address of each accepted profile.
ADDRESS_LINES_SQL = _CLASSIFIED_REQUESTS + """
SELECT request_id,
       CASE json_type(body, '$.results[0].location.street.number') WHEN 'NULL' THEN 'None' WHEN 'VARCHAR' THEN json_extract_string(body, '$.results[0].location.street.number') ELSE CAST(json_extract(body, '$.results[0].location.street.number') AS VARCHAR) END
       || ' ' || CASE json_type(body, '$.results[0].location.street.name') WHEN 'NULL' THEN 'None' WHEN 'VARCHAR' THEN json_extract_string(body, '$.results[0].location.street.name') ELSE CAST(json_extract(body, '$.results[0].location.street.name') AS VARCHAR) END
       || ', ' || CASE json_type(body, '$.results[0].location.city') WHEN 'NULL' THEN 'None' WHEN 'VARCHAR' THEN json_extract_string(body, '$.results[0].location.city') ELSE CAST(json_extract(body, '$.results[0].location.city') AS VARCHAR) END
       || ', ' || CASE json_type(body, '$.results[0].location.state') WHEN 'NULL' THEN 'None' WHEN 'VARCHAR' THEN json_extract_string(body, '$.results[0].location.state') ELSE CAST(json_extract(body, '$.results[0].location.state') AS VARCHAR) END
       || ', ' || CASE json_type(body, '$.results[0].location.country') WHEN 'NULL' THEN 'None' WHEN 'VARCHAR' THEN json_extract_string(body, '$.results[0].location.country') ELSE CAST(json_extract(body, '$.results[0].location.country') AS VARCHAR) END AS address
FROM classified WHERE reject_reason IS NULL
"""

# Accepted messages of each id in (timestamp, partition, offset) order, with
# the fields of the message before.
_ORDERED_ACCEPTED = _DECODED_MESSAGES + """,
ordered AS (
  SELECT *, row_number() OVER w AS pos,
         lag(first_name) OVER w AS prev_first_name,
         lag(last_name) OVER w AS prev_last_name,
         lag(gender) OVER w AS prev_gender,
         lag(address) OVER w AS prev_address,
         lag(post_code) OVER w AS prev_post_code,
         lag(email) OVER w AS prev_email,
         lag(username) OVER w AS prev_username,
         lag(registered_date) OVER w AS prev_registered_date,
         lag(phone) OVER w AS prev_phone,
         lag(picture) OVER w AS prev_picture
  FROM accepted
  WINDOW w AS (PARTITION BY id_norm ORDER BY "timestamp", "partition", "offset")
)
"""

# user_change_history: every version of each user and its validity span.
VERSION_HISTORY_SQL = _ORDERED_ACCEPTED + """,
starts AS (
  SELECT * FROM ordered
  WHERE pos = 1
     OR first_name IS DISTINCT FROM prev_first_name
           OR last_name IS DISTINCT FROM prev_last_name
           OR gender IS DISTINCT FROM prev_gender
           OR address IS DISTINCT FROM prev_address
           OR post_code IS DISTINCT FROM prev_post_code
           OR email IS DISTINCT FROM prev_email
           OR username IS DISTINCT FROM prev_username
           OR registered_date IS DISTINCT FROM prev_registered_date
           OR phone IS DISTINCT FROM prev_phone
           OR picture IS DISTINCT FROM prev_picture
),
versions AS (
  SELECT *, row_number() OVER v AS version, lead("timestamp") OVER v AS valid_to
  FROM starts
  WINDOW v AS (PARTITION BY id_norm ORDER BY "timestamp", "partition", "offset")
)
SELECT id_norm AS id, CAST(version AS INTEGER) AS version, "timestamp" AS valid_from, valid_to,
       valid_to IS NULL AS is_current, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
FROM versions
"""

# field_change_log: each field change between consecutive messages of an id.
FIELD_CHANGES_SQL = _ORDERED_ACCEPTED + """
SELECT id_norm AS id, 'first_name' AS field, "partition", "offset", "timestamp" AS changed_at,
       prev_first_name AS old_value, first_name AS new_value
FROM ordered WHERE pos > 1 AND first_name IS DISTINCT FROM prev_first_name
UNION ALL
SELECT id_norm AS id, 'last_name' AS field, "partition", "offset", "timestamp" AS changed_at,
       prev_last_name AS old_value, last_name AS new_value
FROM ordered WHERE pos > 1 AND last_name IS DISTINCT FROM prev_last_name
UNION ALL
SELECT id_norm AS id, 'gender' AS field, "partition", "offset", "timestamp" AS changed_at,
       prev_gender AS old_value, gender AS new_value
FROM ordered WHERE pos > 1 AND gender IS DISTINCT FROM prev_gender
UNION ALL
SELECT id_norm AS id, 'address' AS field, "partition", "offset", "timestamp" AS changed_at,
       prev_address AS old_value, address AS new_value
FROM ordered WHERE pos > 1 AND address IS DISTINCT FROM prev_address
UNION ALL
SELECT id_norm AS id, 'post_code' AS field, "partition", "offset", "timestamp" AS changed_at,
       prev_post_code AS old_value, post_code AS new_value
FROM ordered WHERE pos > 1 AND post_code IS DISTINCT FROM prev_post_code
UNION ALL
SELECT id_norm AS id, 'email' AS field, "partition", "offset", "timestamp" AS changed_at,
       prev_email AS old_value, email AS new_value
FROM ordered WHERE pos > 1 AND email IS DISTINCT FROM prev_email
UNION ALL
SELECT id_norm AS id, 'username' AS field, "partition", "offset", "timestamp" AS changed_at,
       prev_username AS old_value, username AS new_value
FROM ordered WHERE pos > 1 AND username IS DISTINCT FROM prev_username
UNION ALL
SELECT id_norm AS id, 'registered_date' AS field, "partition", "offset", "timestamp" AS changed_at,
       prev_registered_date AS old_value, registered_date AS new_value
FROM ordered WHERE pos > 1 AND registered_date IS DISTINCT FROM prev_registered_date
UNION ALL
SELECT id_norm AS id, 'phone' AS field, "partition", "offset", "timestamp" AS changed_at,
       prev_phone AS old_value, phone AS new_value
FROM ordered WHERE pos > 1 AND phone IS DISTINCT FROM prev_phone
UNION ALL
SELECT id_norm AS id, 'picture' AS field, "partition", "offset", "timestamp" AS changed_at,
       prev_picture AS old_value, picture AS new_value
FROM ordered WHERE pos > 1 AND picture IS DISTINCT FROM prev_picture
"""

# late_update_conflicts: ids whose latest version in a partition differs by
# producer time and by append order.
ORDER_CONFLICTS_SQL = _DECODED_MESSAGES + """,
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id_norm, "partition" ORDER BY "timestamp" DESC, "offset" DESC)
           AS by_time,
         row_number() OVER (PARTITION BY id_norm, "partition" ORDER BY "offset" DESC) AS by_offset
  FROM accepted
)
SELECT t.id_norm AS id, t."partition", t."offset" AS time_offset, o."offset" AS last_offset,
       t."timestamp" AS time_timestamp, o."timestamp" AS last_timestamp,
       list_filter([
    CASE WHEN t.first_name IS DISTINCT FROM o.first_name THEN 'first_name' END,
    CASE WHEN t.last_name IS DISTINCT FROM o.last_name THEN 'last_name' END,
    CASE WHEN t.gender IS DISTINCT FROM o.gender THEN 'gender' END,
    CASE WHEN t.address IS DISTINCT FROM o.address THEN 'address' END,
    CASE WHEN t.post_code IS DISTINCT FROM o.post_code THEN 'post_code' END,
    CASE WHEN t.email IS DISTINCT FROM o.email THEN 'email' END,
    CASE WHEN t.username IS DISTINCT FROM o.username THEN 'username' END,
    CASE WHEN t.registered_date IS DISTINCT FROM o.registered_date THEN 'registered_date' END,
    CASE WHEN t.phone IS DISTINCT FROM o.phone THEN 'phone' END,
    CASE WHEN t.picture IS DISTINCT FROM o.picture THEN 'picture' END
       ], lambda x: x IS NOT NULL) AS differing_fields
FROM ranked t JOIN ranked o
  ON t.id_norm = o.id_norm AND t."partition" = o."partition" AND t.by_time = 1 AND o.by_offset = 1
WHERE t.first_name IS DISTINCT FROM o.first_name
   OR t.last_name IS DISTINCT FROM o.last_name
   OR t.gender IS DISTINCT FROM o.gender
   OR t.address IS DISTINCT FROM o.address
   OR t.post_code IS DISTINCT FROM o.post_code
   OR t.email IS DISTINCT FROM o.email
   OR t.username IS DISTINCT FROM o.username
   OR t.registered_date IS DISTINCT FROM o.registered_date
   OR t.phone IS DISTINCT FROM o.phone
   OR t.picture IS DISTINCT FROM o.picture
"""

# batch_upsert: the latest accepted message of each id, into an empty table.
UPSERTED_USERS_SQL = _MERGED_USERS + """
SELECT id_norm AS id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture FROM latest
"""

# users_as_of: the table at 2024-04-15 00:00 UTC.
USERS_AT_INSTANT_SQL = _DECODED_MESSAGES + """,
latest AS (
  SELECT * FROM accepted
  WHERE "timestamp" <= TIMESTAMPTZ '2024-04-15 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id_norm
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT coalesce(l.id_norm, c.id) AS id, l.id_norm IS NOT NULL AS from_topic,
       CASE WHEN l.id_norm IS NOT NULL THEN l.first_name ELSE c.first_name END AS first_name,
       CASE WHEN l.id_norm IS NOT NULL THEN l.last_name ELSE c.last_name END AS last_name,
       CASE WHEN l.id_norm IS NOT NULL THEN l.gender ELSE c.gender END AS gender,
       CASE WHEN l.id_norm IS NOT NULL THEN l.address ELSE c.address END AS address,
       CASE WHEN l.id_norm IS NOT NULL THEN l.post_code ELSE c.post_code END AS post_code,
       CASE WHEN l.id_norm IS NOT NULL THEN l.email ELSE c.email END AS email,
       CASE WHEN l.id_norm IS NOT NULL THEN l.username ELSE c.username END AS username,
       CASE WHEN l.id_norm IS NOT NULL THEN l.registered_date ELSE c.registered_date END AS registered_date,
       CASE WHEN l.id_norm IS NOT NULL THEN l.phone ELSE c.phone END AS phone,
       CASE WHEN l.id_norm IS NOT NULL THEN l.picture ELSE c.picture END AS picture
FROM created_users c FULL OUTER JOIN latest l ON c.id = l.id_norm
"""

# flatten_profile: the twelve wire fields of each accepted response.
_FLAT_PROFILES = """
WITH addresses AS (""" + ADDRESS_LINES_SQL + """),
ids AS (""" + SURROGATE_IDS_SQL + """),
""" + _CLASSIFIED_REQUESTS.strip().removeprefix("WITH") + """,
profiles AS (
  SELECT c.request_id, i.id,
       CASE json_type(c.body, '$.results[0].name.first') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.results[0].name.first') ELSE CAST(json_extract(c.body, '$.results[0].name.first') AS VARCHAR) END AS first_name,
       CASE json_type(c.body, '$.results[0].name.last') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.results[0].name.last') ELSE CAST(json_extract(c.body, '$.results[0].name.last') AS VARCHAR) END AS last_name,
       CASE json_type(c.body, '$.results[0].gender') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.results[0].gender') ELSE CAST(json_extract(c.body, '$.results[0].gender') AS VARCHAR) END AS gender,
       a.address,
       CASE json_type(c.body, '$.results[0].location.postcode') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.results[0].location.postcode') ELSE CAST(json_extract(c.body, '$.results[0].location.postcode') AS VARCHAR) END AS post_code,
       CASE json_type(c.body, '$.results[0].email') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.results[0].email') ELSE CAST(json_extract(c.body, '$.results[0].email') AS VARCHAR) END AS email,
       CASE json_type(c.body, '$.results[0].login.username') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.results[0].login.username') ELSE CAST(json_extract(c.body, '$.results[0].login.username') AS VARCHAR) END AS username,
       CASE json_type(c.body, '$.results[0].dob.date') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.results[0].dob.date') ELSE CAST(json_extract(c.body, '$.results[0].dob.date') AS VARCHAR) END AS dob,
       CASE json_type(c.body, '$.results[0].registered.date') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.results[0].registered.date') ELSE CAST(json_extract(c.body, '$.results[0].registered.date') AS VARCHAR) END AS registered_date,
       CASE json_type(c.body, '$.results[0].phone') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.results[0].phone') ELSE CAST(json_extract(c.body, '$.results[0].phone') AS VARCHAR) END AS phone,
       CASE json_type(c.body, '$.results[0].picture.medium') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(c.body, '$.results[0].picture.medium') ELSE CAST(json_extract(c.body, '$.results[0].picture.medium') AS VARCHAR) END AS picture
  FROM classified c
  JOIN addresses a ON c.request_id = a.request_id
  JOIN ids i ON c.source = i.source AND c.seq = i.seq
  WHERE c.reject_reason IS NULL
)
"""

FLAT_PROFILES_SQL = _FLAT_PROFILES + """
SELECT * FROM profiles
"""

# bounded_ingest: the flat profiles among the 1000 least request ids.
BOUNDED_PROFILES_SQL = _FLAT_PROFILES + """
SELECT * FROM profiles
WHERE request_id IN (SELECT DISTINCT request_id FROM api_responses ORDER BY request_id LIMIT 1000)
"""

# expand_struct: decoded fields of each readable message with its position.
EXPANDED_MESSAGES_SQL = _DECODED_MESSAGES + """
SELECT "partition", "offset", "timestamp", id, first_name, last_name, gender, address, post_code, email, username, registered_date, phone, picture
FROM decoded WHERE doc IS NOT NULL
"""

# conform_columns: each readable message in the table's columns.
CONFORMED_MESSAGES_SQL = _DECODED_MESSAGES + """
SELECT "partition", "offset",
       CASE WHEN json_exists(doc, '$."id"') THEN id END AS id,
       CASE WHEN json_exists(doc, '$."first_name"') THEN first_name END AS first_name,
       CASE WHEN json_exists(doc, '$."last_name"') THEN last_name END AS last_name,
       CASE WHEN json_exists(doc, '$."gender"') THEN gender END AS gender,
       CASE WHEN json_exists(doc, '$."address"') THEN address END AS address,
       CASE WHEN json_exists(doc, '$."post_code"') THEN post_code END AS post_code,
       CASE WHEN json_exists(doc, '$."email"') THEN email END AS email,
       CASE WHEN json_exists(doc, '$."username"') THEN username END AS username,
       CASE WHEN json_exists(doc, '$."registered_date"') THEN registered_date END AS registered_date,
       CASE WHEN json_exists(doc, '$."phone"') THEN phone END AS phone,
       CASE WHEN json_exists(doc, '$."picture"') THEN picture END AS picture,
       CAST(NOT json_exists(doc, '$."id"') AS INTEGER)
         + CAST(NOT json_exists(doc, '$."first_name"') AS INTEGER)
         + CAST(NOT json_exists(doc, '$."last_name"') AS INTEGER)
         + CAST(NOT json_exists(doc, '$."gender"') AS INTEGER)
         + CAST(NOT json_exists(doc, '$."address"') AS INTEGER)
         + CAST(NOT json_exists(doc, '$."post_code"') AS INTEGER)
         + CAST(NOT json_exists(doc, '$."email"') AS INTEGER)
         + CAST(NOT json_exists(doc, '$."username"') AS INTEGER)
         + CAST(NOT json_exists(doc, '$."registered_date"') AS INTEGER)
         + CAST(NOT json_exists(doc, '$."phone"') AS INTEGER)
         + CAST(NOT json_exists(doc, '$."picture"') AS INTEGER) AS missing_columns
FROM decoded WHERE doc IS NOT NULL
"""

# postcode_type_profile: JSON types and shapes of postcodes per country.
POSTCODE_SHAPES_SQL = _CLASSIFIED_REQUESTS + """,
p AS (
  SELECT CASE json_type(body, '$.results[0].location.country') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.results[0].location.country') ELSE CAST(json_extract(body, '$.results[0].location.country') AS VARCHAR) END AS country,
         json_type(body, '$.results[0].location.postcode') AS kind,
         json_extract_string(body, '$.results[0].location.postcode') AS code
  FROM classified WHERE reject_reason IS NULL
)
SELECT country, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS BIGINT)
         AS numbers,
       CAST(count(*) FILTER (WHERE kind = 'VARCHAR' AND regexp_full_match(code, '[0-9]+')) AS BIGINT)
         AS digit_strings,
       CAST(count(*) FILTER (WHERE kind = 'VARCHAR' AND regexp_full_match(code, '0[0-9]+')) AS BIGINT)
         AS leading_zero,
       CAST(count(*) FILTER (WHERE kind NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL')
                               AND NOT (kind = 'VARCHAR' AND regexp_full_match(code, '[0-9]+')))
            AS BIGINT) AS other_strings,
       CAST(count(*) FILTER (WHERE kind = 'NULL') AS BIGINT) AS nulls
FROM p GROUP BY 1
"""

# identity_clusters: connected components over shared emails and phones,
# labelled by their least id (reachability by recursion).
LINKED_IDS_SQL = _MERGED_USERS.replace("WITH", "WITH RECURSIVE", 1) + """,
contact AS (
  SELECT id, 'email:' || lower(trim(email)) AS k FROM merged WHERE trim(email) <> ''
  UNION ALL
  SELECT id, 'phone:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM merged
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
),
links AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM contact a JOIN contact b ON a.k = b.k),
reach(id, root) AS (
  SELECT id, id FROM merged
  UNION
  SELECT l.dst, r.root FROM reach r JOIN links l ON r.id = l.src
),
labels AS (SELECT id, min(root) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM labels
"""

# schema_drift_report: leaf paths of first results (objects descended, arrays
# not), with the number of requests holding each.
FIRST_RESULT_PATHS_SQL = """
WITH requests AS (SELECT DISTINCT ON (request_id) request_id, body FROM api_responses),
docs AS (
  SELECT request_id,
         CASE WHEN body IS NOT NULL AND NOT regexp_full_match(body, '\\s*') AND json_valid(body)
              THEN body END AS doc
  FROM requests
),
profiles AS (
  SELECT request_id, doc FROM docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.results') = 'ARRAY'
    AND json_array_length(doc, '$.results') > 0 AND json_type(doc, '$.results[0]') = 'OBJECT'
),
nodes AS (
  SELECT p.request_id, t.id, t.parent, t.type, t.fullkey, t.path
  FROM profiles p, json_tree(p.doc, '$.results[0]') t
),
leaves AS (
  SELECT n.request_id, substr(n.fullkey, length('$.results[0].') + 1) AS path
  FROM nodes n
  WHERE n.parent IS NOT NULL
    AND NOT contains(substr(n.path, length('$.results[0]') + 1), '[')
    AND (n.type <> 'OBJECT' OR NOT EXISTS (
      SELECT 1 FROM nodes c WHERE c.request_id = n.request_id AND c.parent = n.id))
)
SELECT path, CAST(count(DISTINCT request_id) AS BIGINT) AS requests,
       path IN ('gender', 'name.first', 'name.last', 'location.street.number', 'location.street.name', 'location.city', 'location.state', 'location.country', 'location.postcode', 'email', 'login.username', 'dob.date', 'registered.date', 'phone', 'picture.medium') AS read
FROM leaves GROUP BY path
"""

# lookup_one_key: the latest version of the most requested key.
HOT_KEY_ITEM_SQL = """
WITH hot AS (
  SELECT pk FROM key_requests WHERE pk IS NOT NULL
  GROUP BY pk ORDER BY count(request_id) DESC, pk LIMIT 1
)
SELECT pk, arg_max_null(name, updated_at) AS name, max(updated_at) AS updated_at
FROM todo_items WHERE pk IN (SELECT pk FROM hot)
GROUP BY pk
"""

BY_QUERY = {
    "scan_items": LATEST_ITEMS_SQL,
    "key_lookup": LATEST_ITEM_PER_REQUEST_SQL,
    "key_lookup_as_of": ITEM_VERSION_AT_REQUEST_SQL,
    "lookup_hit_rate": DAILY_LOOKUP_TRAFFIC_SQL,
    "message_size_stats": DAILY_MESSAGE_SIZES_SQL,
    "hot_key_requests": HOT_KEYS_SQL,
    "partition_offsets": PARTITION_OFFSETS_SQL,
    "late_message_report": LATE_MESSAGES_SQL,
    "replay_detection": REPLAYED_VALUES_SQL,
    "duplicate_event_deliveries": REDELIVERED_PAYLOADS_SQL,
    "file_arrivals": FOLDER_ARRIVALS_SQL,
    "object_latest_state": LATEST_OBJECTS_SQL,
    "folder_storage_totals": FOLDER_TOTALS_SQL,
    "reject_counts_by_reason": OUTCOME_COUNTS_SQL,
    "dedupe_api_responses": FINAL_ATTEMPTS_SQL,
    "retry_outcomes": RETRY_HISTORY_SQL,
    "parse_response_json": BODY_SHAPES_SQL,
    "first_result": FIRST_RESULTS_SQL,
    "decode_wire_json": DECODED_FIELDS_SQL,
    "check_uuid_key": ID_CHECKS_SQL,
    "distinct_users_per_day": DAILY_USERS_SQL,
    "top_message_senders": TOP_SENDERS_SQL,
    "first_last_seen_per_user": SIGHTINGS_SQL,
    "profiles_by_country": COUNTRY_PROFILES_SQL,
    "email_domain_counts": EMAIL_DOMAINS_SQL,
    "username_collisions": USERNAME_COLLISIONS_SQL,
    "duplicate_person_detection": SHARED_EMAILS_SQL,
    "registration_cohorts": COHORTS_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "ingest_quality_report": DAILY_SOURCE_HEALTH_SQL,
    "producer_throughput_per_window": MINUTE_THROUGHPUT_SQL,
    "missing_field_report": REQUIRED_LEAF_COUNTS_SQL,
    "surrogate_id": SURROGATE_IDS_SQL,
    "format_address": ADDRESS_LINES_SQL,
    "field_change_log": FIELD_CHANGES_SQL,
    "late_update_conflicts": ORDER_CONFLICTS_SQL,
    "batch_upsert": UPSERTED_USERS_SQL,
    "users_as_of": USERS_AT_INSTANT_SQL,
    "flatten_profile": FLAT_PROFILES_SQL,
    "bounded_ingest": BOUNDED_PROFILES_SQL,
    "expand_struct": EXPANDED_MESSAGES_SQL,
    "conform_columns": CONFORMED_MESSAGES_SQL,
    "postcode_type_profile": POSTCODE_SHAPES_SQL,
    "identity_clusters": LINKED_IDS_SQL,
    "schema_drift_report": FIRST_RESULT_PATHS_SQL,
    "lookup_one_key": HOT_KEY_ITEM_SQL,
}
