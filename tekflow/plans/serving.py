"""Download jobs: what clients receive from the key store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tekflow.config import DAY_MS, DEFAULT, Settings
from tekflow.functions.ordering import number_rows, ordered_list
from tekflow.functions.timeutil import expiry_ms, floor_to, key_day, next_bucket
from tekflow.operators import caching
from tekflow.operators import retrieval as R
from tekflow.session import run_folder, session_secret
from tekflow.sources.managed import ManagedTable
from tekflow.sources.tables import distinct_rows, load, read_keys

# Reference clock for repeatable runs: 2024-03-01 13:00 UTC.
NOW_MS = 1_709_298_000_000
# First bucket start after NOW_MS minus the 14-day retention.
SINCE_MS = 1_708_092_000_000
DAY_QUERY_DATE_MS = 1_708_819_200_000
DEVICE_RELEASE_MS = 1_709_251_200_000
DECOY_TODAY_MS = 1_709_251_200_000

KEY_COLUMNS = ["exposed_id", "key_data", "rolling_start_number", "rolling_period", "transmission_risk_level"]


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "exposed_keys")


def _with_defaults(keys: DataFrame) -> DataFrame:
    return keys.select(
        *KEY_COLUMNS,
        F.coalesce(F.col("report_type").cast("int"), F.lit(0)).alias("report_type"),
        F.coalesce(F.col("days_since_onset").cast("long"), F.lit(0).cast("long")).alias("days_since_onset"),
    )


def default_since(now: int, s: Settings = DEFAULT) -> int:
    t = now - s.retention_ms
    return t - t % s.bucket_ms + s.bucket_ms


def new_client_keys(spark: SparkSession, folder: str, now: int = NOW_MS, origins=("ES", "DE"),
                    visited=("IT", "PT"), s: Settings = DEFAULT) -> DataFrame:
    """Keys a new client (no cursor) receives at ``now`` for the given origins and visits.

    Newest first, with ``position`` counting from 1.
    """
    since = default_since(now, s)
    keys = R.keys_since(_store(spark, folder), since, now, s)
    keys = R.keys_by_origin(keys, list(origins))
    keys = R.keys_by_visited(keys, load(spark, folder, "key_visits"), list(visited))
    return number_rows(_with_defaults(keys), [], "exposed_id", descending=True, out_col="position")


def keys_since(spark: SparkSession, folder: str, since: int = SINCE_MS, now: int = NOW_MS,
               s: Settings = DEFAULT) -> DataFrame:
    return _with_defaults(R.keys_since(_store(spark, folder), since, now, s))


def keys_since_with_skew(spark: SparkSession, folder: str, since: int = SINCE_MS, now: int = NOW_MS,
                         skew_ms: int = DEFAULT.skew_ms, s: Settings = DEFAULT) -> DataFrame:
    return R.keys_since_with_skew(_store(spark, folder), since, now, skew_ms, s).select(*KEY_COLUMNS)


def keys_by_origin(spark: SparkSession, folder: str, countries=("ES", "DE")) -> DataFrame:
    return R.keys_by_origin(_store(spark, folder), list(countries) if countries is not None else None).select(
        "exposed_id", "key_data", "country_origin")


def keys_by_visited(spark: SparkSession, folder: str, countries=("IT", "PT")) -> DataFrame:
    return R.keys_by_visited(_store(spark, folder), load(spark, folder, "key_visits"),
                             list(countries) if countries is not None else None).select("exposed_id", "key_data")


def keys_for_day(spark: SparkSession, folder: str, key_date: int = DAY_QUERY_DATE_MS, after: int | None = None,
                 until: int | None = None, now: int = NOW_MS, s: Settings = DEFAULT) -> DataFrame:
    return R.keys_for_day(_store(spark, folder), key_date, after, until, now, s).select(*KEY_COLUMNS)


def device_keys_for_batch(spark: SparkSession, folder: str, release: int = DEVICE_RELEASE_MS,
                          s: Settings = DEFAULT) -> DataFrame:
    return R.device_keys_for_batch(load(spark, folder, "device_keys"), release, s).select(
        "exposed_id", "device_name", "key_data", "rolling_start_number", "rolling_period", "transmission_risk_level")


def read_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_keys(_store(spark, folder), load(spark, folder, "key_visits"))


def resolve_cursor_requests(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    req = distinct_rows(load(spark, folder, "cursor_requests"), "request_id")
    return R.resolve_cursor_requests(req, s).select("request_id", "since_ms", "status", "next_cursor_ms", "expires_ms")


def resolve_day_requests(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return R.resolve_day_requests(load(spark, folder, "day_requests"), s).select(
        "request_id", "status", "published_until_ms", "expires_ms")


def serve_requests(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    req = distinct_rows(load(spark, folder, "cursor_requests"), "request_id")
    return R.serve_requests(_store(spark, folder), load(spark, folder, "key_visits"), req, s)


def cached_downloads(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    req = distinct_rows(load(spark, folder, "cursor_requests"), "request_id")
    return caching.cached_downloads(_store(spark, folder), load(spark, folder, "key_visits"), req, s)


def serve_day_requests(spark: SparkSession, folder: str, decoys: bool = False, secret: str | None = None,
                       s: Settings = DEFAULT) -> DataFrame:
    req = load(spark, folder, "day_requests")
    pad = None
    if decoys:
        days = req.select(floor_to("now_ms", DAY_MS).alias("today_ms"))
        pad = R.generate_decoys(days, s.decoys_per_day, secret or session_secret(spark, "decoys"), s)
    return R.serve_day_requests(_store(spark, folder), req, pad, s)


def pad_with_decoys(spark: SparkSession, folder: str, key_date: int = DAY_QUERY_DATE_MS, after: int | None = None,
                    now: int = NOW_MS, secret: str | None = None, s: Settings = DEFAULT) -> DataFrame:
    today = now - now % DAY_MS
    days = spark.range(1).select(F.lit(today).cast("long").alias("today_ms"))
    decoys = R.generate_decoys(days, s.decoys_per_day, secret or session_secret(spark, "decoys"), s)
    return R.pad_with_decoys(_store(spark, folder), decoys, key_date, after, now, s)


def generate_decoys(spark: SparkSession, folder: str, today: int = DECOY_TODAY_MS, n: int | None = None,
                    secret: str | None = None, root: str | None = None, s: Settings = DEFAULT) -> DataFrame:
    """Make the nightly decoy keys that fill up days with few real ones, replacing the previous set under ``root``."""
    secret = secret or session_secret(spark, "decoys")
    days = spark.range(1).select(F.lit(today).cast("long").alias("today_ms"))
    decoys = R.differ_from(R.generate_decoys(days, s.decoys_per_day if n is None else n, secret, s), _store(spark, folder), secret)
    rows = decoys.select(
        key_day("rolling_start_number").cast("int").alias("key_day"), "idx", "key_data", "rolling_start_number",
        "rolling_period", "transmission_risk_level", "country_origin", "report_type", "days_since_onset", "efgs_sharing",
        F.array("country_origin").alias("visited_countries"), "received_at_ms",
        expiry_ms("rolling_start_number", "rolling_period", s.skew_ms).alias("expiry_ms"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    table = ManagedTable(spark, root or run_folder(spark, "decoys"), schema)
    table.rewrite(rows)
    return table.read()


def missed_day_keys(spark: SparkSession, folder: str, now: int = NOW_MS, s: Settings = DEFAULT) -> DataFrame:
    """Stored keys that clients downloading new arrivals by day have missed so far."""
    return R.missed_by_daily_polls(_store(spark, folder), now, s)


def list_day_buckets(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return R.list_day_buckets(load(spark, folder, "day_requests"), s)


def follow_cursor_chain(spark: SparkSession, folder: str, t0: int = 1_708_606_800_000, step: int = 7_200_000,
                        polls: int = 96, s: Settings = DEFAULT) -> DataFrame:
    """Replay one client polling every ``step`` from ``t0``, each poll sending the previous cursor.

    A poll's cursor is the previous poll's ``next_cursor_ms`` whatever it
    received, so the chain is computed in closed form.  Keys are counted per
    release bucket once (partial aggregation), and each poll sums the buckets
    of its window: the store is scanned once, not once per poll.
    """
    B = s.bucket_ms
    poll = F.col("id").cast("int")
    now = F.lit(t0) + F.col("id") * F.lit(step)
    prev_now = F.lit(t0) + (F.col("id") - 1) * F.lit(step)
    minimum = next_bucket(now - F.lit(s.retention_ms), B)
    cursor = F.when(F.col("id") == 0, F.lit(None).cast("long")).otherwise(floor_to(prev_now, B))
    since = F.when(cursor.isNull() | (cursor < minimum), minimum).otherwise(cursor)
    polls_df = spark.range(polls).select(poll.alias("poll"), now.alias("now_ms"), since.alias("since_ms"))
    polls_df = polls_df.withColumns({
        "status": F.when(F.pmod("since_ms", F.lit(B)) != 0, F.lit(400))
        .when(~(F.col("since_ms") < F.col("now_ms")), F.lit(404)).otherwise(F.lit(200)),
        "next_cursor_ms": floor_to("now_ms", B),
    })
    per_bucket = R.with_release(_store(spark, folder).select("expiry_ms", "received_at_ms"), s).groupBy(
        "release_ms").agg(F.count(F.lit(1)).alias("_n"))
    first = F.col("since_ms") + F.lit(B)
    windows = polls_df.filter(F.col("status") == 200).select(
        "poll", F.explode(F.when(first <= F.col("next_cursor_ms"), F.sequence(first, F.col("next_cursor_ms"), F.lit(B)))
                          .otherwise(F.array().cast("array<bigint>"))).alias("release_ms"))
    counts = windows.join(per_bucket, "release_ms").groupBy("poll").agg(F.sum("_n").alias("_n"))
    out = polls_df.join(counts, "poll", "left")
    n = F.when(F.col("status") == 200, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return out.select(
        "poll", "now_ms", "since_ms",
        F.when((F.col("status") == 200) & (n == 0), F.lit(204)).otherwise(F.col("status")).alias("status"),
        "next_cursor_ms", n.alias("n_keys"),
    )


def newest_first(spark: SparkSession, folder: str) -> DataFrame:
    keys = _store(spark, folder).select(key_day("rolling_start_number").cast("int").alias("key_day"), "exposed_id",
                                        "key_data")
    return number_rows(keys, ["key_day"], "exposed_id", descending=True, out_col="position")


def group_by_device(spark: SparkSession, folder: str) -> DataFrame:
    dk = load(spark, folder, "device_keys")
    lists = ordered_list(dk, ["device_name"], "exposed_id", "key_data", descending=True, out_col="keys")
    return lists.select("device_name", F.size("keys").alias("n_keys"), "keys")


def group_by_key_date(spark: SparkSession, folder: str) -> DataFrame:
    keys = _store(spark, folder).select(
        F.date_format(F.timestamp_millis(F.col("rolling_start_number").cast("long") * F.lit(600_000)), "yyyy-MM-dd")
        .alias("key_date"), "key_data")
    grouped = keys.groupBy("key_date").agg(F.collect_set("key_data").alias("keys"))
    return grouped.select("key_date", F.size("keys").alias("n_keys"), "keys")
