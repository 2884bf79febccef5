"""Reference SQL for the retrieval, store and purge jobs, written for DuckDB.

Each statement restates a job's result directly from the tables (registered
as views under their table names) with the job's default parameters, using
plain range predicates and correlated subqueries instead of the jobs'
bucket equi-joins, so the two can check each other.  Arrays whose order is
open are sorted (``list_sort``) here and compared sorted.
"""

B = 7_200_000
NOW = 1_709_298_000_000
UNTIL = NOW - NOW % B
SINCE = 1_708_092_000_000

_KEY_DEFAULTS = """exposed_id, key_data, rolling_start_number, rolling_period, transmission_risk_level,
       CAST(coalesce(report_type, 0) AS INTEGER) AS report_type,
       CAST(coalesce(days_since_onset, 0) AS BIGINT) AS days_since_onset"""

NEW_CLIENT_KEYS_SQL = f"""
SELECT {_KEY_DEFAULTS},
       CAST(row_number() OVER (ORDER BY exposed_id DESC) AS INTEGER) AS position
FROM exposed_keys k
WHERE greatest(expiry_ms, received_at_ms) >= {SINCE} AND greatest(expiry_ms, received_at_ms) < {UNTIL}
  AND rtrim(country_origin) IN ('ES', 'DE')
  AND EXISTS (SELECT 1 FROM key_visits v WHERE v.exposed_id = k.exposed_id AND rtrim(v.country) IN ('IT', 'PT'))
"""

KEYS_SINCE_SQL = f"""
SELECT {_KEY_DEFAULTS} FROM exposed_keys
WHERE (expiry_ms >= {SINCE} OR received_at_ms >= {SINCE}) AND greatest(expiry_ms, received_at_ms) < {UNTIL}
"""

KEYS_SINCE_WITH_SKEW_SQL = f"""
SELECT exposed_id, key_data, rolling_start_number, rolling_period, transmission_risk_level FROM exposed_keys
WHERE greatest((CAST(rolling_start_number AS BIGINT) + rolling_period) * 600000 + {B}, received_at_ms) >= {SINCE}
  AND greatest((CAST(rolling_start_number AS BIGINT) + rolling_period) * 600000 + {B}, received_at_ms) < {UNTIL}
"""

KEYS_BY_ORIGIN_SQL = """
SELECT exposed_id, key_data, country_origin FROM exposed_keys WHERE rtrim(country_origin) IN ('ES', 'DE')
"""

KEYS_BY_VISITED_SQL = """
SELECT exposed_id, key_data FROM exposed_keys k
WHERE EXISTS (SELECT 1 FROM key_visits v WHERE v.exposed_id = k.exposed_id AND rtrim(v.country) IN ('IT', 'PT'))
"""

KEYS_FOR_DAY_SQL = f"""
SELECT exposed_id, key_data, rolling_start_number, rolling_period, transmission_risk_level FROM exposed_keys
WHERE rolling_start_number >= 1708819200000 // 600000 AND rolling_start_number < 1708819200000 // 600000 + 144
  AND received_at_ms < {UNTIL}
  AND (CAST(rolling_start_number AS BIGINT) + rolling_period) * 600000 < {UNTIL} - {B}
"""

DEVICE_KEYS_FOR_BATCH_SQL = """
SELECT exposed_id, device_name, key_data, rolling_start_number, rolling_period, transmission_risk_level
FROM device_keys WHERE received_at_ms >= 1709251200000 - 86400000 AND received_at_ms < 1709251200000
"""

READ_KEYS_SQL = """
SELECT k.exposed_id, key_data, rolling_start_number, rolling_period, transmission_risk_level, country_origin,
       CAST(coalesce(report_type, 0) AS INTEGER) AS report_type,
       CAST(coalesce(days_since_onset, 0) AS BIGINT) AS days_since_onset, efgs_sharing,
       coalesce((SELECT list_sort(list_distinct(list(v.country))) FROM key_visits v WHERE v.exposed_id = k.exposed_id),
                []::VARCHAR[]) AS visited_countries,
       received_at_ms, expiry_ms
FROM exposed_keys k
"""

_CURSOR = f"""
WITH r AS (SELECT DISTINCT * FROM cursor_requests),
m AS (SELECT *, (now_ms - 1209600000) - (now_ms - 1209600000) % {B} + {B} AS minimum FROM r),
s AS (SELECT *, CASE WHEN cursor_ms IS NULL OR cursor_ms < minimum THEN minimum ELSE cursor_ms END AS since_ms FROM m)
"""

RESOLVE_CURSOR_REQUESTS_SQL = _CURSOR + f"""
SELECT request_id, since_ms,
       CASE WHEN since_ms % {B} <> 0 THEN 400 WHEN NOT (since_ms < now_ms) THEN 404 ELSE 200 END AS status,
       now_ms - now_ms % {B} AS next_cursor_ms, now_ms - now_ms % {B} + {B} AS expires_ms
FROM s
"""

RESOLVE_DAY_REQUESTS_SQL = f"""
SELECT request_id,
       CASE WHEN key_date_ms % 86400000 <> 0 THEN 404
            WHEN published_after_ms IS NOT NULL AND published_after_ms % {B} <> 0 THEN 400
            WHEN published_after_ms IS NOT NULL AND NOT (published_after_ms < now_ms) THEN 404
            ELSE 200 END AS status,
       now_ms - now_ms % {B} AS published_until_ms, now_ms - now_ms % {B} + {B} AS expires_ms
FROM day_requests
"""

LIST_DAY_BUCKETS_SQL = f"""
WITH d AS (SELECT request_id, now_ms, key_date_ms - key_date_ms % 86400000 AS day_ms FROM day_requests)
SELECT request_id, day_ms,
       CASE WHEN now_ms - 1209600000 < day_ms AND day_ms < now_ms THEN 200 ELSE 404 END AS status,
       CASE WHEN now_ms - 1209600000 < day_ms AND day_ms < now_ms
            THEN list_transform(range(day_ms, least(now_ms, day_ms + 86400000), {B}), lambda t: '/v1/gaen/exposed/' || t)
       END AS urls
FROM d
"""

NEWEST_FIRST_SQL = """
SELECT CAST(rolling_start_number // 144 AS INTEGER) AS key_day, exposed_id, key_data,
       CAST(row_number() OVER (PARTITION BY rolling_start_number // 144 ORDER BY exposed_id DESC) AS INTEGER) AS position
FROM exposed_keys
"""

GROUP_BY_DEVICE_SQL = """
SELECT device_name, CAST(count(*) AS INTEGER) AS n_keys, list(key_data ORDER BY exposed_id DESC) AS keys
FROM device_keys GROUP BY device_name
"""

GROUP_BY_KEY_DATE_SQL = """
SELECT strftime(epoch_ms(CAST(rolling_start_number AS BIGINT) * 600000), '%Y-%m-%d') AS key_date,
       CAST(count(DISTINCT key_data) AS INTEGER) AS n_keys, list_sort(list(DISTINCT key_data)) AS keys
FROM exposed_keys GROUP BY 1
"""

FOLLOW_CURSOR_CHAIN_SQL = f"""
WITH p AS (
  SELECT CAST(i AS INTEGER) AS poll, 1708606800000 + i * 7200000 AS now_ms,
         CASE WHEN i = 0 THEN NULL ELSE (1708606800000 + (i - 1) * 7200000) - (1708606800000 + (i - 1) * 7200000) % {B} END AS cursor_ms
  FROM range(96) t(i)),
m AS (SELECT *, (now_ms - 1209600000) - (now_ms - 1209600000) % {B} + {B} AS minimum FROM p),
s AS (SELECT poll, now_ms, CASE WHEN cursor_ms IS NULL OR cursor_ms < minimum THEN minimum ELSE cursor_ms END AS since_ms FROM m),
j AS (SELECT *, CASE WHEN since_ms % {B} <> 0 THEN 400 WHEN NOT (since_ms < now_ms) THEN 404 ELSE 200 END AS st,
             now_ms - now_ms % {B} AS next_cursor_ms FROM s),
c AS (SELECT j.*, CASE WHEN st = 200 THEN (SELECT count(*) FROM exposed_keys k
                    WHERE greatest(k.expiry_ms, k.received_at_ms) >= j.since_ms
                      AND greatest(k.expiry_ms, k.received_at_ms) < j.next_cursor_ms) ELSE 0 END AS n FROM j)
SELECT poll, now_ms, since_ms, CASE WHEN st = 200 AND n = 0 THEN 204 ELSE st END AS status, next_cursor_ms,
       CAST(n AS BIGINT) AS n_keys
FROM c
"""

SERVE_REQUESTS_SQL = _CURSOR + f"""
, q AS (SELECT *, CASE WHEN since_ms % {B} <> 0 THEN 400 WHEN NOT (since_ms < now_ms) THEN 404 ELSE 200 END AS st,
               now_ms - now_ms % {B} AS next_cursor_ms, now_ms - now_ms % {B} + {B} AS expires_ms,
               list_filter(origin_countries, lambda x: x IS NOT NULL AND x <> '') AS o,
               list_filter(visited_countries, lambda x: x IS NOT NULL AND x <> '') AS v FROM s),
hits AS (
  SELECT q.request_id, list(k.key_data ORDER BY k.exposed_id DESC) AS keys
  FROM q JOIN exposed_keys k
    ON greatest(k.expiry_ms, k.received_at_ms) >= q.since_ms AND greatest(k.expiry_ms, k.received_at_ms) < q.next_cursor_ms
  WHERE q.st = 200
    AND (q.origin_countries IS NULL OR len(q.origin_countries) = 0 OR list_contains(q.o, rtrim(k.country_origin)))
    AND (q.visited_countries IS NULL OR len(q.visited_countries) = 0
         OR EXISTS (SELECT 1 FROM key_visits kv WHERE kv.exposed_id = k.exposed_id AND list_contains(q.v, rtrim(kv.country))))
  GROUP BY q.request_id)
SELECT q.request_id,
       CASE WHEN q.st = 200 AND coalesce(len(h.keys), 0) = 0 THEN 204 ELSE q.st END AS status,
       q.since_ms, q.next_cursor_ms, q.expires_ms,
       CAST(CASE WHEN q.st = 200 THEN coalesce(len(h.keys), 0) ELSE 0 END AS INTEGER) AS n_keys,
       CASE WHEN q.st = 200 THEN coalesce(h.keys, []::VARCHAR[]) END AS keys
FROM q LEFT JOIN hits h USING (request_id)
"""

CACHED_DOWNLOADS_SQL = f"""
WITH served AS (SELECT * FROM ({SERVE_REQUESTS_SQL}) WHERE status IN (200, 204)),
asked AS (SELECT s.expires_ms, s.n_keys, r.cursor_ms, s.since_ms,
                 coalesce(r.origin_countries, []) AS o, coalesce(r.visited_countries, []) AS v
          FROM served s JOIN (SELECT DISTINCT * FROM cursor_requests) r USING (request_id)),
sent AS (SELECT expires_ms, count(*) AS n, sum(n_keys) AS k
         FROM (SELECT DISTINCT expires_ms, cursor_ms, o, v, n_keys FROM asked) GROUP BY expires_ms),
tidy AS (SELECT expires_ms, count(*) AS n, sum(n_keys) AS k
         FROM (SELECT DISTINCT expires_ms, since_ms, list_sort(list_distinct(o)), list_sort(list_distinct(v)), n_keys
               FROM asked) GROUP BY expires_ms)
SELECT a.expires_ms, count(*) AS n_requests, any_value(sent.n) AS built_sent, any_value(tidy.n) AS built_tidy,
       CAST(sum(a.n_keys) AS BIGINT) AS keys_requests, CAST(any_value(sent.k) AS BIGINT) AS keys_sent,
       CAST(any_value(tidy.k) AS BIGINT) AS keys_tidy
FROM asked a JOIN sent USING (expires_ms) JOIN tidy USING (expires_ms) GROUP BY a.expires_ms
"""

SERVE_DAY_REQUESTS_SQL = f"""
WITH q AS (
  SELECT *, CASE WHEN key_date_ms % 86400000 <> 0 THEN 404
                 WHEN published_after_ms IS NOT NULL AND published_after_ms % {B} <> 0 THEN 400
                 WHEN published_after_ms IS NOT NULL AND NOT (published_after_ms < now_ms) THEN 404
                 ELSE 200 END AS st,
            now_ms - now_ms % {B} AS published_until_ms, now_ms - now_ms % {B} + {B} AS expires_ms
  FROM day_requests),
hits AS (
  SELECT q.request_id, list(k.key_data ORDER BY k.exposed_id DESC) AS keys
  FROM q JOIN exposed_keys k
    ON k.rolling_start_number >= q.key_date_ms // 600000 AND k.rolling_start_number < q.key_date_ms // 600000 + 144
  WHERE q.st = 200 AND k.received_at_ms < q.published_until_ms
    AND (q.published_after_ms IS NULL OR k.received_at_ms >= q.published_after_ms)
    AND (CAST(k.rolling_start_number AS BIGINT) + k.rolling_period) * 600000 < q.published_until_ms - {B}
  GROUP BY q.request_id)
SELECT q.request_id, CASE WHEN q.st = 200 AND coalesce(len(h.keys), 0) = 0 THEN 204 ELSE q.st END AS status,
       q.published_until_ms, q.expires_ms,
       CAST(CASE WHEN q.st = 200 THEN coalesce(len(h.keys), 0) ELSE 0 END AS INTEGER) AS n_keys,
       CASE WHEN q.st = 200 THEN coalesce(h.keys, []::VARCHAR[]) END AS keys
FROM q LEFT JOIN hits h USING (request_id)
"""

PURGE_KEYS_SQL = """
SELECT * FROM exposed_keys WHERE received_at_ms >= 1709251200000 - 1209600000
"""

PURGE_TOKENS_SQL = """
SELECT * FROM token_ledger WHERE received_at_ms >= 1709251200000 - 172800000
"""

CASCADE_VISITED_SQL = """
SELECT * FROM key_visits v WHERE EXISTS (SELECT 1 FROM exposed_keys k WHERE k.exposed_id = v.exposed_id)
"""

PURGE_RETENTION_SQL = """
WITH k AS (SELECT * FROM exposed_keys WHERE received_at_ms >= 1709251200000 - 1209600000)
SELECT 'exposed_keys' AS table_name, (SELECT count(*) FROM exposed_keys) - (SELECT count(*) FROM k) AS removed,
       (SELECT count(*) FROM k) AS remaining
UNION ALL
SELECT 'key_visits', (SELECT count(*) FROM key_visits) - (SELECT count(*) FROM key_visits WHERE exposed_id IN (SELECT exposed_id FROM k)),
       (SELECT count(*) FROM key_visits WHERE exposed_id IN (SELECT exposed_id FROM k))
UNION ALL
SELECT 'token_ledger', (SELECT count(*) FROM token_ledger WHERE received_at_ms < 1709251200000 - 172800000),
       (SELECT count(*) FROM token_ledger WHERE received_at_ms >= 1709251200000 - 172800000)
"""

BACKFILL_STORE_SQL = f"""
SELECT exposed_id AS seq, key_data, rolling_start_number, rolling_period, transmission_risk_level, country_origin,
       CAST(coalesce(report_type, 0) AS INTEGER) AS report_type,
       CAST(coalesce(days_since_onset, 0) AS BIGINT) AS days_since_onset, efgs_sharing,
       coalesce((SELECT list_sort(list_distinct(list(v.country))) FROM key_visits v WHERE v.exposed_id = k.exposed_id),
                []::VARCHAR[]) AS visited_countries,
       received_at_ms, expiry_ms,
       greatest(expiry_ms, received_at_ms) - greatest(expiry_ms, received_at_ms) % {B} + {B} AS release_ms
FROM exposed_keys k
"""

SHUFFLE_KEYS_SQL = f"""
WITH r AS (SELECT *, greatest(expiry_ms, received_at_ms) - greatest(expiry_ms, received_at_ms) % {B} + {B} AS release_ms
           FROM exposed_keys)
SELECT release_ms, exposed_id, key_data,
       CAST(row_number() OVER (PARTITION BY release_ms ORDER BY sha256('tekflow-shuffle' || key_data), key_data) AS INTEGER)
         AS position
FROM r
"""

STREAM_PUBLISH_SQL = f"""
SELECT greatest(expiry_ms, received_at_ms) - greatest(expiry_ms, received_at_ms) % {B} + {B} AS release_ms,
       exposed_id, key_data
FROM exposed_keys
WHERE greatest(expiry_ms, received_at_ms) - greatest(expiry_ms, received_at_ms) % {B} + {B} <= {UNTIL}
"""

# Columns whose array order the job defines; other array columns are compared sorted.
ORDERED_ARRAYS = {
    "serve_requests": {"keys"},
    "serve_day_requests": {"keys"},
    "group_by_device": {"keys"},
    "list_day_buckets": {"urls"},
}

ORACLES = {
    "new_client_keys": NEW_CLIENT_KEYS_SQL,
    "keys_since": KEYS_SINCE_SQL,
    "keys_since_with_skew": KEYS_SINCE_WITH_SKEW_SQL,
    "keys_by_origin": KEYS_BY_ORIGIN_SQL,
    "keys_by_visited": KEYS_BY_VISITED_SQL,
    "keys_for_day": KEYS_FOR_DAY_SQL,
    "device_keys_for_batch": DEVICE_KEYS_FOR_BATCH_SQL,
    "read_keys": READ_KEYS_SQL,
    "resolve_cursor_requests": RESOLVE_CURSOR_REQUESTS_SQL,
    "resolve_day_requests": RESOLVE_DAY_REQUESTS_SQL,
    "list_day_buckets": LIST_DAY_BUCKETS_SQL,
    "newest_first": NEWEST_FIRST_SQL,
    "group_by_device": GROUP_BY_DEVICE_SQL,
    "group_by_key_date": GROUP_BY_KEY_DATE_SQL,
    "follow_cursor_chain": FOLLOW_CURSOR_CHAIN_SQL,
    "serve_requests": SERVE_REQUESTS_SQL,
    "serve_day_requests": SERVE_DAY_REQUESTS_SQL,
    "cached_downloads": CACHED_DOWNLOADS_SQL,
    "purge_keys": PURGE_KEYS_SQL,
    "purge_tokens": PURGE_TOKENS_SQL,
    "cascade_visited": CASCADE_VISITED_SQL,
    "purge_retention": PURGE_RETENTION_SQL,
    "backfill_store": BACKFILL_STORE_SQL,
    "shuffle_keys": SHUFFLE_KEYS_SQL,
    "stream_publish": STREAM_PUBLISH_SQL,
}
