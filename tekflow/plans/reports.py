"""Operational reports over the service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tekflow.config import DAY_MS, DEFAULT, Settings
from tekflow.operators import admission as A
from tekflow.operators import clients as C
from tekflow.operators import retrieval as R
from tekflow.plans.uploads import judged
from tekflow.sources.tables import load


def upload_funnel(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    """Uploads per day, endpoint, platform and app minor version, split by outcome.

    One row per (upload_day, kind, os, app_minor, status, reason) with the
    number of uploads and of keys kept.  Shows which checks reject which
    clients, e.g. an app release that sends malformed bodies.
    """
    j = judged(spark, folder, s)
    outcomes = A.upload_outcomes(j, s)
    prof = C.profile_clients(j.select("upload_id", "user_agent")).select(
        "upload_id", "os",
        F.when(F.col("_app.valid"), F.concat_ws(".", F.col("_app.major").cast("string"), F.col("_app.minor").cast("string")))
        .otherwise(F.lit("invalid")).alias("app_minor"))
    days = j.select("upload_id", F.date_format(F.timestamp_millis(F.col("upload_ms") - F.pmod("upload_ms", F.lit(DAY_MS))),
                                               "yyyy-MM-dd").alias("upload_day"))
    rows = outcomes.join(prof, "upload_id").join(days, "upload_id")
    return rows.groupBy("upload_day", "kind", "os", "app_minor", "status", "reason").agg(
        F.count(F.lit(1)).alias("n_uploads"), F.sum("kept_keys").cast("long").alias("n_keys_kept"))


def release_lag(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    """Per release bucket: keys released, how many waited for their expiry, and arrival-to-release lag.

    A key is released at the first bucket start after both its arrival and
    its expiry; ``n_embargoed`` counts keys whose expiry came later than
    their arrival (held back by the embargo).  Lags are in milliseconds.
    """
    keys = R.with_release(load(spark, folder, "exposed_keys").select("expiry_ms", "received_at_ms"), s)
    lag = F.col("release_ms") - F.col("received_at_ms")
    return keys.groupBy("release_ms").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum(F.when(F.col("expiry_ms") >= F.col("received_at_ms"), 1).otherwise(0)).cast("long").alias("n_embargoed"),
        F.min(lag).alias("min_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
        F.avg(lag).alias("avg_lag_ms"),
    )


def federation_export(spark: SparkSession, folder: str, now: int = 1_709_298_000_000, s: Settings = DEFAULT) -> DataFrame:
    """Home keys that may be shared with the federation gateway, per closed release bucket.

    One row per stored key of the home origin with ``efgs_sharing`` true and a release bucket
    at or before ``floorB(now)``: the batch a federation upload job would
    send for that bucket, with origin and visited countries.
    """
    keys = R.with_release(load(spark, folder, "exposed_keys"), s).filter(
        F.col("efgs_sharing") & (F.col("country_origin") == s.origin) & (F.col("release_ms") <= F.lit(now - now % s.bucket_ms)))
    visits = load(spark, folder, "key_visits").groupBy("exposed_id").agg(F.collect_set("country").alias("_v"))
    return keys.join(visits, "exposed_id", "left").select(
        "release_ms", "exposed_id", "key_data", "country_origin", "rolling_start_number", "rolling_period",
        "transmission_risk_level", "report_type", "days_since_onset",
        F.coalesce("_v", F.array().cast("array<string>")).alias("visited_countries"))


FEDERATION_EXPORT_SQL = """
WITH k AS (SELECT *, greatest(expiry_ms, received_at_ms) - greatest(expiry_ms, received_at_ms) % 7200000 + 7200000
                     AS release_ms FROM exposed_keys)
SELECT release_ms, exposed_id, key_data, country_origin, rolling_start_number, rolling_period,
       transmission_risk_level, report_type, days_since_onset,
       coalesce((SELECT list_sort(list_distinct(list(v.country))) FROM key_visits v WHERE v.exposed_id = k.exposed_id),
                []::VARCHAR[]) AS visited_countries
FROM k WHERE efgs_sharing AND country_origin = 'ES' AND release_ms <= 1709294400000
"""


RELEASE_LAG_SQL = """
WITH k AS (SELECT expiry_ms, received_at_ms,
                  greatest(expiry_ms, received_at_ms) - greatest(expiry_ms, received_at_ms) % 7200000 + 7200000 AS release_ms
           FROM exposed_keys)
SELECT release_ms, count(*) AS n_keys,
       CAST(sum(CASE WHEN expiry_ms >= received_at_ms THEN 1 ELSE 0 END) AS BIGINT) AS n_embargoed,
       min(release_ms - received_at_ms) AS min_lag_ms, max(release_ms - received_at_ms) AS max_lag_ms,
       avg(release_ms - received_at_ms) AS avg_lag_ms
FROM k GROUP BY release_ms
"""
