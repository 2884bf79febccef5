"""Client descriptors from the user agent ``app;version;build;os;os_version``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tekflow.functions.versions import finish_version, parse_version_literal, version_groups, version_order_key, version_text

# Descriptor used when the user agent has fewer than five parts.
DEFAULT_AGENT_PARTS = ["x", "1.0.0", "0", "Android", "29"]


def profile_clients(uploads: DataFrame) -> DataFrame:
    """Add ``os``, ``os_version``, ``app_version`` (printed) and ``_app`` (parsed struct).

    Trailing empty parts are dropped before counting, as a plain string split
    does; agents with fewer than five parts get the default descriptor.
    """
    parts = F.split(F.regexp_replace(F.coalesce(F.col("user_agent"), F.lit("")), r";+\z", ""), ";", -1)
    df = uploads.withColumn("_ua", parts)
    short = F.size("_ua") < 5

    def part(i: int):
        return F.when(short, F.lit(DEFAULT_AGENT_PARTS[i])).otherwise(F.get(F.col("_ua"), i))

    df = df.withColumns({
        "os": F.when(F.lower(part(3)) == "ios", F.lit("ios")).otherwise(F.lit("android")),
        "_app_g": version_groups(F.concat(part(1), F.lit("+"), part(2))),
        "_os_g": version_groups(part(4)),
    })
    df = df.withColumns({"_app": finish_version(F.col("_app_g")), "_osv": finish_version(F.col("_os_g"))})
    return df.withColumns({
        "os_version": version_text(F.col("_osv")),
        "app_version": version_text(F.col("_app")),
    }).drop("_ua", "_app_g", "_os_g", "_osv")


def filter_by_client_version(profiled: DataFrame, low: str, high: str, platform: str | None) -> DataFrame:
    """Uploads with ``low <= app version <= high`` and, unless ``platform`` is None, that OS."""
    spark = profiled.sparkSession
    lo_v, hi_v = parse_version_literal(spark, low), parse_version_literal(spark, high)
    lo = version_order_key(F.struct(*[F.lit(v).alias(k) for k, v in lo_v.items()]))
    hi = version_order_key(F.struct(*[F.lit(v).alias(k) for k, v in hi_v.items()]))
    k = version_order_key(F.col("_app"))
    cond = (k >= lo) & (k <= hi)
    if platform is not None:
        cond = cond & (F.col("os") == platform)
    return profiled.filter(cond)
