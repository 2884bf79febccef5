"""Typed readers for the key-service tables.

Each table is one Parquet dataset under a folder.  The schemas are fixed here,
never inferred, so a drifting file fails loudly instead of silently changing
column types.  Readers only declare scans; Catalyst prunes columns and pushes
filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "upload_requests": "upload_id bigint, upload_ms bigint, kind string, user_agent string, "
    "device_name string, token string, body string",
    "exposed_keys": "exposed_id bigint, key_data string, rolling_start_number int, rolling_period int, "
    "transmission_risk_level int, received_at_ms bigint, country_origin string, report_type smallint, "
    "days_since_onset smallint, efgs_sharing boolean, expiry_ms bigint",
    "key_visits": "exposed_id bigint, country string",
    "token_ledger": "redeem_id bigint, uuid string, received_at_ms bigint",
    "accepted_tans": "tan string, issued_ms bigint",
    "device_keys": "exposed_id bigint, device_name string, key_data string, rolling_start_number bigint, "
    "rolling_period bigint, transmission_risk_level int, received_at_ms bigint",
    "day_requests": "request_id bigint, now_ms bigint, key_date_ms bigint, published_after_ms bigint",
    "cursor_requests": "request_id bigint, now_ms bigint, cursor_ms bigint, "
    "origin_countries array<string>, visited_countries array<string>",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def distinct_rows(df: DataFrame, key: str) -> DataFrame:
    """Collapse rows that landed twice.

    The tables promise that rows equal in ``key`` are full copies, so a
    whole-row ``distinct`` is exact.  It runs as a hash aggregation with
    map-side partial deduplication (one shuffle), where ``dropDuplicates``
    on string columns would need a sort-based aggregation.
    """
    return df.distinct()


def read_keys(exposed_keys: DataFrame, key_visits: DataFrame) -> DataFrame:
    """One key record per stored key, with its visited countries folded in.

    report_type and days_since_onset read null as 0, as a JDBC ``getInt`` does.
    The bridge is aggregated per key first (partial aggregation, one shuffle on
    exposed_id) and joined to the store on the same key; orphan bridge rows
    fall away in the left join.
    """
    visits = key_visits.groupBy("exposed_id").agg(F.collect_set("country").alias("_visited"))
    return exposed_keys.join(visits, "exposed_id", "left").select(
        "exposed_id",
        "key_data",
        "rolling_start_number",
        "rolling_period",
        "transmission_risk_level",
        "country_origin",
        F.coalesce(F.col("report_type").cast("int"), F.lit(0)).alias("report_type"),
        F.coalesce(F.col("days_since_onset").cast("long"), F.lit(0).cast("long")).alias("days_since_onset"),
        "efgs_sharing",
        F.coalesce("_visited", F.array().cast("array<string>")).alias("visited_countries"),
        "received_at_ms",
        "expiry_ms",
    )
