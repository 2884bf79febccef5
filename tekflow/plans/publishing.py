"""Publication jobs: signed archives per release bucket, per key day and per device batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tekflow.config import DAY_MS, DEFAULT, INTERVAL_MS, Settings
from tekflow.functions.signing import Signer
from tekflow.functions.timeutil import floor_to, key_day
from tekflow.operators import archive as X
from tekflow.operators import retrieval as R
from tekflow.plans.serving import NOW_MS
from tekflow.session import materialize, run_folder, session_secret
from tekflow.sources import archives as AR
from tekflow.sources.tables import load

ISSUER = "tekflow"
DEVICE_NOW_MS = 1_709_942_400_000


def store_keys(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    """The stored keys as archive input, with their release bucket; nulls read as 0."""
    keys = load(spark, folder, "exposed_keys").select(
        "exposed_id", "key_data", "rolling_start_number", "rolling_period", "transmission_risk_level",
        F.coalesce(F.col("report_type").cast("int"), F.lit(0)).alias("report_type"),
        F.coalesce(F.col("days_since_onset").cast("long"), F.lit(0).cast("long")).alias("days_since_onset"),
        "expiry_ms", "received_at_ms")
    return R.with_release(keys, s)


def order_salt(spark: SparkSession, salt: str | None = None) -> str:
    """The given salt of the key order in archives, or the session's secret one; who knows it can tell which keys came together."""
    return salt or session_secret(spark, "archive_order")


def export_day_archives(spark: SparkSession, folder: str, salt: str | None = None, s: Settings = DEFAULT) -> DataFrame:
    return X.export_day_archives(store_keys(spark, folder, s), order_salt(spark, salt), s).select(
        "key_day", "n_keys", "start_s", "end_s", "export_bin")


def export_bundle_archives(spark: SparkSession, folder: str, salt: str | None = None, s: Settings = DEFAULT) -> DataFrame:
    return X.export_bundle_archives(store_keys(spark, folder, s), order_salt(spark, salt), "release_ms", s).select(
        "release_ms", "n_keys", "start_s", "end_s", "export_bin")


def sign_archives(spark: SparkSession, folder: str, signer=None, salt: str | None = None,
                  s: Settings = DEFAULT) -> DataFrame:
    signer = signer or Signer.generate()
    bodies = X.export_bundle_archives(store_keys(spark, folder, s), order_salt(spark, salt), "release_ms", s)
    return X.sign_archives(bodies, signer, s).select("release_ms", "archive", "public_key_hash")


def export_grouped_archives(spark: SparkSession, folder: str, signer=None, s: Settings = DEFAULT) -> DataFrame:
    signer = signer or Signer.generate()
    return X.export_grouped_archives(load(spark, folder, "device_keys"), signer, s)


def shuffle_keys(spark: SparkSession, folder: str, salt: str | None = None, s: Settings = DEFAULT) -> DataFrame:
    keys = store_keys(spark, folder, s).select("release_ms", "exposed_id", "key_data")
    return X.shuffle_keys(keys, ["release_ms"], order_salt(spark, salt))


def publish_bucket_archives(spark: SparkSession, folder: str, now: int = NOW_MS, signer=None, out_dir: str | None = None,
                            salt: str | None = None, issuer: str = ISSUER,
                            protected: Sequence[str] = X.PUBLICATION_NAMES, s: Settings = DEFAULT) -> DataFrame:
    """One signed v2 archive per closed, non-empty release bucket, plus a manifest of all closed buckets.

    Files are ``<out_dir>/archives/release_ms=<ms>/export.zip``;
    a rerun writes the same names, so it overwrites instead of duplicating.
    """
    signer = signer or Signer.generate()
    out_dir = out_dir or run_folder(spark, "publish-buckets")
    until = now - now % s.bucket_ms
    store = store_keys(spark, folder, s)
    keys = store.filter(F.col("release_ms") <= F.lit(until))
    bodies = X.export_bundle_archives(keys, order_salt(spark, salt), "release_ms", s, in_pieces=True)
    signed = X.sign_archives(bodies, signer, s).select(
        "release_ms", "n_keys", "archive", "content_hash", "opens",
        F.concat(F.lit("release_ms="), F.col("release_ms").cast("string"), F.lit("/export.zip")).alias("name"))
    written = materialize(AR.write_files(signed, f"{out_dir}/archives", "name", "archive"), "written-buckets")
    first = store.agg(F.min("release_ms")).first()[0]
    X.publication_statements(written.select("release_ms", "path", "content_hash"), first, now, signer, issuer, protected, s) \
        .write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return written.select("release_ms", "n_keys", "path")


def publication_manifest(spark: SparkSession, folder: str, now: int = NOW_MS, signer=None, issuer: str = ISSUER,
                         protected: Sequence[str] = X.PUBLICATION_NAMES, s: Settings = DEFAULT) -> DataFrame:
    """Publish the closed buckets and return the signed statement of each, by which clients behind a cache check it."""
    out_dir = run_folder(spark, "publication-manifest")
    publish_bucket_archives(spark, folder, now, signer, out_dir, issuer=issuer, protected=protected, s=s)
    return spark.read.parquet(f"{out_dir}/manifest")


def publish_day_archives(spark: SparkSession, folder: str, now: int = NOW_MS, decoys: bool = False, signer=None,
                         out_dir: str | None = None, salt: str | None = None, secret: str | None = None,
                         s: Settings = DEFAULT) -> DataFrame:
    """One signed v1 archive per key day of the retention window, under the day query's embargo."""
    signer = signer or Signer.generate()
    out_dir = out_dir or run_folder(spark, "publish-days")
    until = now - now % s.bucket_ms
    embargo = until - s.skew_ms
    today = now - now % DAY_MS
    first_day = (now - s.retention_ms) // DAY_MS + 1
    last_day = (now - 1) // DAY_MS
    use_end = (F.col("rolling_start_number").cast("long") + F.col("rolling_period").cast("long")) * F.lit(INTERVAL_MS)
    cols = ["key_data", "rolling_start_number", "rolling_period", "transmission_risk_level"]
    keys = store_keys(spark, folder, s).withColumn("key_day", key_day("rolling_start_number")).filter(
        F.col("key_day").between(first_day, last_day) & (F.col("received_at_ms") < F.lit(until)) & (use_end < F.lit(embargo)))
    keys = keys.select(*cols)
    if decoys:
        days = spark.range(1).select(F.lit(today).cast("long").alias("today_ms"))
        d = R.generate_decoys(days, s.decoys_per_day, secret or session_secret(spark, "decoys"), s).withColumn("key_day", key_day("rolling_start_number"))
        d = d.filter(F.col("key_day").between(first_day, min(last_day, today // DAY_MS - 1))
                     & (F.col("received_at_ms") < F.lit(today + DAY_MS)) & (use_end < F.lit(embargo))).select(*cols)
        keys = keys.unionByName(d.join(keys.select("key_data"), "key_data", "left_anti"))
    signed = X.sign_archives(X.export_day_archives(keys, order_salt(spark, salt), s, in_pieces=True), signer, s)
    signed = signed.withColumn("name", F.concat(F.lit("key_day="), F.col("key_day").cast("string"), F.lit("/export.zip")))
    written = materialize(AR.write_files(signed.select("key_day", "n_keys", "name", "archive", "opens"),
                                                 f"{out_dir}/archives", "name", "archive"), "written-days")
    return written.select("key_day", "n_keys", "path")


def publish_device_batches(spark: SparkSession, folder: str, now: int = DEVICE_NOW_MS, signer=None,
                           out_dir: str | None = None, s: Settings = DEFAULT) -> DataFrame:
    """Per closed one-day device batch, a zip with one signed v2 archive per test device."""
    signer = signer or Signer.generate()
    out_dir = out_dir or run_folder(spark, "publish-devices")
    dk = X.device_batches(load(spark, folder, "device_keys"), s).filter(F.col("batch_ms") <= F.lit(now)).drop("batch_ms")
    grouped = X.export_grouped_archives(dk, signer, s).withColumn(
        "name", F.concat(F.lit("batch_ms="), F.col("batch_ms").cast("string"), F.lit("/export.zip")))
    written = materialize(AR.write_files(grouped, f"{out_dir}/archives", "name", "archive"), "written-devices")
    return written.select("batch_ms", "n_groups", "n_keys", "path")


def read_archives(spark: SparkSession, folder: str, signer=None, s: Settings = DEFAULT) -> DataFrame:
    """Write bucket archives and grouped device archives from the tables, then read them back."""
    signer = signer or Signer.generate()
    out_dir = run_folder(spark, "read-archives")
    publish_bucket_archives(spark, folder, NOW_MS, signer, out_dir, s=s)
    publish_device_batches(spark, folder, DEVICE_NOW_MS, signer, out_dir, s=s)
    return AR.read_archives(spark, f"{out_dir}/archives", signer.verifier())


def audit_archives(spark: SparkSession, archives_dir: str, expected: DataFrame, verifier) -> DataFrame:
    """Compare each bucket archive under ``archives_dir`` with the expected keys of its bucket.

    ``expected`` has (release_ms, key_data).  Counts are multiset
    differences, computed with one full outer join of per-(bucket, key)
    counts.
    """
    rows = AR.read_archives(spark, archives_dir, verifier).withColumn(
        "release_ms", F.regexp_extract("path", r"release_ms=([0-9]+)", 1).cast("long"))
    per_archive = rows.groupBy("release_ms").agg(
        F.count("key_data").cast("int").alias("n_archive"), F.bool_and("signature_ok").alias("signature_ok"))
    got = rows.filter(F.col("key_data").isNotNull()).groupBy("release_ms", "key_data").agg(F.count(F.lit(1)).alias("_g"))
    exp = expected.join(per_archive.select("release_ms"), "release_ms", "left_semi").groupBy("release_ms", "key_data").agg(
        F.count(F.lit(1)).alias("_e"))
    diff = got.join(exp, ["release_ms", "key_data"], "full").select(
        "release_ms",
        F.greatest(F.coalesce("_e", F.lit(0)) - F.coalesce("_g", F.lit(0)), F.lit(0)).alias("_missing"),
        F.greatest(F.coalesce("_g", F.lit(0)) - F.coalesce("_e", F.lit(0)), F.lit(0)).alias("_extra"))
    sums = diff.groupBy("release_ms").agg(F.sum("_missing").cast("int").alias("n_missing"),
                                          F.sum("_extra").cast("int").alias("n_extra"))
    return per_archive.join(sums, "release_ms", "left").select(
        "release_ms", "n_archive", F.coalesce("n_missing", F.lit(0)).alias("n_missing"),
        F.coalesce("n_extra", F.lit(0)).alias("n_extra"), "signature_ok")


def audit_published_archives(spark: SparkSession, folder: str, now: int = NOW_MS, signer=None,
                             s: Settings = DEFAULT) -> DataFrame:
    """Publish the store's bucket archives, then audit them against the store."""
    signer = signer or Signer.generate()
    out_dir = run_folder(spark, "audit")
    publish_bucket_archives(spark, folder, now, signer, out_dir, s=s)
    expected = store_keys(spark, folder, s).select("release_ms", "key_data")
    return audit_archives(spark, f"{out_dir}/archives", expected, signer.verifier())
