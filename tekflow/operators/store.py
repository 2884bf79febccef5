"""The key store: insert-if-absent, bridge rows, purges and migration.

Stores are Parquet tables that only grow by appends (new files) and shrink by
rewrites.  Uniqueness is by key text: candidates are first reduced to their
earliest copy with a grouped ``min`` (map-side partial aggregation, so a key
repeated across a third of the uploads costs no single task more than its
share) and then anti-joined against the whole store.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tekflow.config import DEFAULT, INTERVALS_PER_DAY, Settings
from tekflow.functions.timeutil import bucket_end, expiry_ms, next_bucket, release_ms
from tekflow.operators.memory import counted_uses
from tekflow.operators.rules import STRICT_KEY_PATTERN
from tekflow.sources.tables import read_keys

STORE_COLUMNS = [
    "seq", "key_data", "rolling_start_number", "rolling_period", "transmission_risk_level", "country_origin",
    "report_type", "days_since_onset", "efgs_sharing", "visited_countries", "received_at_ms", "expiry_ms", "release_ms",
]


def first_arrival(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The earliest row per ``key`` by the ``order`` columns (which must be unique together).

    ``min`` over a struct led by the order columns picks the whole earliest
    row in one grouped aggregation.
    """
    payload = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    return df.groupBy(key).agg(F.min(packed).alias("_r")).select(
        key, *[F.col("_r").getField(c).alias(c) for c in list(order) + payload]
    )


def stamp(keys: DataFrame, s: Settings = DEFAULT, received_at: int | None = None,
          min_received: int | None = None) -> DataFrame:
    """Arrival (bucket end of the upload, or a given instant, never below ``min_received``), expiry and release."""
    recv = bucket_end("upload_ms", s.bucket_ms) if received_at is None else F.lit(received_at).cast("long")
    if min_received is not None:
        recv = F.greatest(recv, F.lit(min_received).cast("long"))
    return keys.withColumn("received_at_ms", recv).withColumn(
        "expiry_ms", expiry_ms("rolling_start_number", "rolling_period", s.skew_ms)
    ).withColumn("release_ms", release_ms("expiry_ms", "received_at_ms", s.bucket_ms))


def not_stored(rows: DataFrame, store: DataFrame, key: str = "key_data") -> DataFrame:
    """The rows whose ``key`` the store does not hold yet.

    The store is first reduced to the keys that the rows share.  Where the rows are a small written table, Spark checks its size and
    sends their keys to the store's scan, so the store isn't shuffled.
    """
    known = store.select(key).join(rows.select(key).distinct(), key, "left_semi")
    return rows.join(known, key, "left_anti")


def assign_seq(fresh: DataFrame, base: int) -> DataFrame:
    """``seq`` above ``base``, ordered like (upload_ms, upload_id, position)."""
    from tekflow.functions.ordering import number_rows

    ranked = number_rows(fresh, [], ["upload_ms", "upload_id", "position"], out_col="_rank", range_col="upload_ms",
                         out_type="bigint")
    return ranked.withColumn("seq", F.lit(base).cast("long") + F.col("_rank")).drop("_rank")


def visited_rows(appended: DataFrame) -> DataFrame:
    """One bridge row per distinct non-empty visited country of each appended key."""
    return appended.select("seq", "key_data", F.explode(F.array_distinct("visited_countries")).alias("country")).filter(
        F.col("country").isNotNull() & (F.col("country") != "")
    )


def purge_keys(store: DataFrame, now: int, retention_ms: int = DEFAULT.retention_ms) -> DataFrame:
    """Keys that arrived at or after ``now - retention`` (the bound stays)."""
    return store.filter(F.col("received_at_ms") >= F.lit(now - retention_ms))


def purge_tokens(ledger: DataFrame, now: int, retention_ms: int = DEFAULT.ledger_retention_ms) -> DataFrame:
    return ledger.filter(F.col("received_at_ms") >= F.lit(now - retention_ms))


def cascade_visited(visits: DataFrame, store: DataFrame, key: str = "exposed_id") -> DataFrame:
    """Bridge rows whose key is still stored."""
    return visits.join(store.select(key), key, "left_semi")


REBUILT_COLUMNS = [
    "key_data", "rolling_start_number", "rolling_period", "transmission_risk_level", "country_origin", "report_type",
    "days_since_onset", "efgs_sharing", "visited_countries", "received_at_ms", "expiry_ms", "upload_id",
]


def rebuild(base: DataFrame, kept: DataFrame, now: int, s: Settings = DEFAULT) -> DataFrame:
    """The store as it stands at ``now`` after all ``kept`` keys were inserted in the order of their uploads.

    ``base`` holds the key records stored before; ``kept`` are the uploads' keys up to ``now``.  A text is stored
    once, until its copy is past retention; then the next copy is stored.  ``upload_id`` is null for keys of the base.
    """
    base = base.withColumn("upload_id", F.lit(None).cast("long"))
    known = base.select("key_data", (F.col("received_at_ms") + F.lit(s.retention_ms)).alias("_known"))
    fresh = stamp(kept, s).join(known, "key_data", "left").filter(
        F.col("_known").isNull() | (F.col("upload_ms") > F.col("_known"))).select(*REBUILT_COLUMNS, "upload_ms", "position")
    # A copy arrives at the end of its bucket and goes once that is more than the retention ago.
    free_from = lambda t: next_bucket(t, s.bucket_ms) + F.lit(s.retention_ms)
    stored = counted_uses(fresh, "key_data", ["upload_ms", "upload_id", "position"], free_from, gcd(s.bucket_ms, s.retention_ms))
    return purge_keys(base.select(*REBUILT_COLUMNS).unionByName(stored.select(*REBUILT_COLUMNS)), now, s.retention_ms)


ROWS_IN_PART = 1_000_000


def orphans(visits: DataFrame, store: DataFrame) -> DataFrame:
    """Visits whose ``seq`` the store lacks.

    Numbers take so little room in a shuffle that Spark would join tens of millions of them in one task.  The
    count of parts follows the rows instead, so a task needs no more memory for a larger store.
    """
    parts = 1 + (visits.count() + store.count()) // ROWS_IN_PART
    return visits.repartition(parts, "seq").join(store.select("seq").repartition(parts, "seq").hint("merge"), "seq", "left_anti")


def store_faults(store: DataFrame, visits: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Faults of stored keys and visits that would reach clients: ``problem``, ``item`` and ``detail``.

    ``store`` is ordered by ``seq``; ``visits`` has seq and country.  A key's 16 bytes have at most 16 spellings, since
    the last symbol has four unused bits, so the list of spellings gathered per key stays short.
    """
    finding = lambda name, item, detail: (F.lit(name).alias("problem"), item.cast("string").alias("item"),
                                          detail.cast("string").alias("detail"))
    text = F.col("key_data")
    good = F.coalesce(text.rlike(STRICT_KEY_PATTERN), F.lit(False))
    badly_written = store.filter(~good).select(*finding("format", text, F.lit("")))
    expected = expiry_ms("rolling_start_number", "rolling_period", s.skew_ms)
    period = store.filter(~F.col("rolling_period").between(1, INTERVALS_PER_DAY)).select(
        *finding("period", text, F.col("rolling_period")))
    expiry = store.filter(F.col("expiry_ms") != expected).select(*finding("expiry", text, expected))
    spellings = store.filter(good).groupBy("key_data").agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    alike = spellings.groupBy(F.when(good, F.unbase64("key_data")).alias("bytes")).agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "key_data"))).alias("all")).filter(F.size("all") > 1)
    each = alike.select("all", F.explode("all").alias("one"))
    # The earliest other spelling stored before the last copy of this one.
    earlier = F.get(F.filter("all", lambda a: (a["key_data"] != F.col("one.key_data")) & (a["first"] < F.col("one.last"))), F.lit(0))
    respelled = each.withColumn("_earlier", earlier).filter(F.col("_earlier").isNotNull()).select(
        *finding("respelled", F.col("one.key_data"), F.col("_earlier.key_data")))
    orphaned = orphans(visits, store).select(*finding("orphan_visit", F.col("seq"), F.col("country")))
    return badly_written.unionByName(respelled).unionByName(period).unionByName(expiry).unionByName(orphaned).distinct()


def backfill_records(exposed_keys: DataFrame, key_visits: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Store records from the legacy key table and its bridge, with ``seq`` and ``release_ms``."""
    rec = read_keys(exposed_keys, key_visits)
    return rec.withColumnRenamed("exposed_id", "seq").withColumn(
        "release_ms", release_ms("expiry_ms", "received_at_ms", s.bucket_ms)
    ).select(*STORE_COLUMNS)
