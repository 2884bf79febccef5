"""Upload-side jobs over ``upload_requests``: parsing, checks, rule chains, outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tekflow.config import DEFAULT, INTERVALS_PER_DAY, Settings
from tekflow.functions.timeutil import bucket_end, expiry_ms, release_ms
from tekflow.operators import admission as A
from tekflow.operators import chains
from tekflow.operators import clients as C
from tekflow.operators import privacy
from tekflow.operators import rules as R
from tekflow.sources import uploads as U
from tekflow.session import materialize
from tekflow.sources.tables import distinct_rows, load

KEY_OUT = ["upload_id", "position", "key_data", "rolling_start_number", "rolling_period"]
EXPLODED_OUT = [
    "upload_id", "position", "upload_ms", "kind", "user_agent", "key_data", "rolling_start_number", "rolling_period",
    "transmission_risk_level", "fake", "visited_countries", "onset", "efgs", "token_fake", "claim_delayed_key_date",
]


def raw_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "upload_requests")


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct uploads with typed bodies and claims, parsed once and materialized."""
    return materialize(U.parse_uploads(raw_uploads(spark, folder)), "parsed-uploads")


def claims(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct uploads with their token claims; bodies are not read."""
    tokens = raw_uploads(spark, folder).select("upload_id", "upload_ms", "kind", "token")
    return U.extract_claims(distinct_rows(tokens, "upload_id"), "claim_delayed_key_date")


def ledger_of(spark: SparkSession, folder: str) -> DataFrame:
    """The spent-id ledger as (jti, received_at_ms, batch_id)."""
    return load(spark, folder, "token_ledger").select(
        F.col("uuid").alias("jti"), "received_at_ms", F.lit(None).cast("long").alias("batch_id"))


def judged(spark: SparkSession, folder: str, s: Settings = DEFAULT, batch_id: int | None = None,
           ledger: DataFrame | None = None) -> DataFrame:
    led = ledger if ledger is not None else ledger_of(spark, folder)
    return A.judge_uploads(parsed(spark, folder), led, load(spark, folder, "accepted_tans"), s, batch_id)


def exploded(spark: SparkSession, folder: str) -> DataFrame:
    return R.explode_keys(parsed(spark, folder).filter(~F.col("malformed")))


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return U.read_uploads(raw_uploads(spark, folder))


def extract_claims(spark: SparkSession, folder: str) -> DataFrame:
    up = distinct_rows(raw_uploads(spark, folder), "upload_id")
    return U.extract_claims(up).select("upload_id", "token_status", *U.CLAIM_COLUMNS)


def explode_keys(spark: SparkSession, folder: str) -> DataFrame:
    return exploded(spark, folder).select(*EXPLODED_OUT)


def check_token_lifetime(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return A.check_token_lifetime(claims(spark, folder), s).select("upload_id", "lifetime_ok", "reason")


def redeem_tokens_result(spark: SparkSession, folder: str, s: Settings = DEFAULT, ledger: DataFrame | None = None,
                         batch_id: int | None = None) -> DataFrame:
    """Redemption of every lifetime-valid upload's token against the ledger (nothing written)."""
    checked = A.check_token_lifetime(parsed(spark, folder), s)
    led = ledger if ledger is not None else ledger_of(spark, folder)
    return A.redeem_tokens(checked, led, batch_id, eligible=F.col("lifetime_ok")).filter(F.col("redeemed").isNotNull())


def check_scope(spark: SparkSession, folder: str) -> DataFrame:
    p = claims(spark, folder).filter(F.col("token_status") == "ok")
    return A.check_scope(p).select("upload_id", "scope_ok")


def verify_tans(spark: SparkSession, folder: str, enabled: bool = True) -> DataFrame:
    p = claims(spark, folder).filter(F.col("token_status") == "ok")
    return A.verify_tans(p, load(spark, folder, "accepted_tans"), enabled).select("upload_id", "tan_ok")


def validate_upload_shape(spark: SparkSession, folder: str) -> DataFrame:
    p = U.read_uploads(raw_uploads(spark, folder)).filter(~F.col("malformed"))
    return A.validate_upload_shape(p).select("upload_id", "shape_ok", "n_keys")


def reject_bad_key_format(spark: SparkSession, folder: str) -> DataFrame:
    p = U.read_uploads(raw_uploads(spark, folder)).filter(~F.col("malformed") & (F.size("keys") > 0))
    return A.reject_bad_key_format(p).select("upload_id", "format_ok", "bad_keys")


def drop_fake_uploads(spark: SparkSession, folder: str) -> DataFrame:
    up = U.extract_claims(distinct_rows(raw_uploads(spark, folder), "upload_id"))
    return A.drop_fake_uploads(up).select("upload_id", "upload_ms", "kind", "user_agent", "device_name", "token", "body")


def check_delayed_key_date(spark: SparkSession, folder: str) -> DataFrame:
    p = U.read_uploads(raw_uploads(spark, folder)).filter(~F.col("malformed"))
    return A.check_delayed_key_date(p).select("upload_id", "delayed_key_date", "delayed_ok")


def upload_outcomes(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return A.upload_outcomes(judged(spark, folder, s), s)


def fake_upload_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How well the size of an encrypted upload tells whether it is a fake one, per endpoint."""
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("long") for c in ("token", "body", "user_agent")), F.lit(0))
    sized = raw_uploads(spark, folder).select("upload_id", "kind", "token", size.alias("size"))
    # Tokens are read before copies are dropped, so that only a few short columns are shuffled.
    good = U.extract_claims(sized).filter(F.col("token_status") == "ok").select(
        "upload_id", "kind", "size", R.token_is_fake().alias("fake"))
    return privacy.size_gap(distinct_rows(good, "upload_id"))


def issue_next_day_grants(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return A.issue_next_day_grants(judged(spark, folder, s), s=s)


def ingest(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return R.ingest(parsed(spark, folder).filter(~F.col("malformed")), s).select(*R.INGESTED_COLUMNS)


def ingest_next_day(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return R.ingest_next_day(parsed(spark, folder).filter(~F.col("malformed")), s).select(*R.INGESTED_COLUMNS)


def ingest_device(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return R.ingest_device(parsed(spark, folder).filter(~F.col("malformed")), s).select(
        "upload_id", "position", "upload_ms", "device_name", "key_data", "rolling_start_number", "rolling_period",
        "transmission_risk_level")


def first_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed v1 and v2 uploads with claims and client."""
    return C.profile_clients(parsed(spark, folder).filter(~F.col("malformed") & F.col("kind").isin("v1", "v2")))


def apply_rules(spark: SparkSession, folder: str, modifiers: Sequence[chains.UploadRule] = chains.MODIFIERS,
                filters: Sequence[chains.UploadRule] = chains.FILTERS) -> DataFrame:
    """First uploads after the operator's own chain: the keys left, or the rule that refused the upload."""
    fields = ("key_data", "rolling_start_number", "rolling_period", "transmission_risk_level")
    keys = F.transform("keys", lambda k: F.struct(*[k[f].alias(f) for f in fields]))
    return chains.apply_rules(first_uploads(spark, folder), modifiers, filters).select(
        "upload_id", "rejected_by", keys.alias("keys"))


def repair_impact(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    """Per client version, the keys that each period repair would rescue, and those it would release later.

    All counts are taken inside the key lists; builds of one version count together.
    """
    sound = R.upload_format_ok() & F.col("onset_day").isNotNull() & ~R.token_is_fake()
    # Keys that only their period can still exclude.
    rest = F.filter("keys", lambda k: sound & R.onset_ok(k) & R.not_future(k) & R.within_retention(s.retention_ms, k)
                    & R.not_fake_key(k))

    def later(k: Column) -> Column:
        released = lambda period: release_ms(expiry_ms(k["rolling_start_number"], period, s.skew_ms),
                                             bucket_end("upload_ms", s.bucket_ms), s.bucket_ms)
        return R.period_ok(k) & (released(F.lit(INTERVALS_PER_DAY)) > released(k["rolling_period"]))

    counts = {
        "kept_standard": F.filter("_rest", R.period_ok),
        "kept_zero_repair": F.filter("_rest", lambda k: R.period_ok(k) | (k["rolling_period"] == 0)),
        "kept_full_period": F.col("_rest"),
        "later_released": F.filter("_rest", later),
    }
    return first_uploads(spark, folder).withColumn("_rest", rest).groupBy(
        "os", F.substring_index("app_version", "+", 1).alias("app_version")).agg(
        F.count(F.lit(1)).alias("n_uploads"), *[F.sum(F.size(keys)).alias(name) for name, keys in counts.items()])


def enrich_federation(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return R.enrich_federation(exploded(spark, folder), s.origin, s.report_type).select(
        "upload_id", "position", "key_data", "country_origin", "report_type", "efgs_sharing", "visited_countries")


def days_since_onset(spark: SparkSession, folder: str) -> DataFrame:
    return R.days_since_onset(exploded(spark, folder)).select("upload_id", "position", "key_data", "days_since_onset")


def repair_zero_period(spark: SparkSession, folder: str) -> DataFrame:
    return R.repair_zero_period(exploded(spark, folder)).select("upload_id", "position", "key_data", "rolling_period")


def force_full_period(spark: SparkSession, folder: str) -> DataFrame:
    return R.force_full_period(exploded(spark, folder)).select("upload_id", "position", "key_data", "rolling_period")


def enforce_onset(spark: SparkSession, folder: str) -> DataFrame:
    return R.enforce_onset(exploded(spark, folder).filter(F.col("kind").isin("v1", "v2"))).select(*KEY_OUT)


def enforce_delayed_claim(spark: SparkSession, folder: str) -> DataFrame:
    return R.enforce_delayed_claim(exploded(spark, folder).filter(F.col("kind") == "next_day")).select(*KEY_OUT)


def drop_future_keys(spark: SparkSession, folder: str) -> DataFrame:
    return R.drop_future_keys(exploded(spark, folder)).select(*KEY_OUT)


def enforce_retention(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return R.enforce_retention(exploded(spark, folder), s.retention_ms).select(*KEY_OUT)


def drop_fake_keys(spark: SparkSession, folder: str) -> DataFrame:
    return R.drop_fake_keys(exploded(spark, folder)).select(*KEY_OUT)


def enforce_rolling_period(spark: SparkSession, folder: str) -> DataFrame:
    return R.enforce_rolling_period(exploded(spark, folder)).select(*KEY_OUT)


def stamp_received_at(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    return exploded(spark, folder).select(
        "upload_id", "position", "key_data", bucket_end("upload_ms", s.bucket_ms).alias("received_at_ms"))


def stamp_release(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    k = exploded(spark, folder).select(
        "upload_id", "position", "key_data", bucket_end("upload_ms", s.bucket_ms).alias("received_at_ms"),
        expiry_ms("rolling_start_number", "rolling_period", s.skew_ms).alias("expiry_ms"))
    return k.withColumn("release_ms", release_ms("expiry_ms", "received_at_ms", s.bucket_ms))


def first_arrival(spark: SparkSession, folder: str) -> DataFrame:
    from tekflow.operators.store import first_arrival as first
    keys = exploded(spark, folder).filter(F.col("key_data").isNotNull())
    return first(keys, "key_data", ["upload_ms", "upload_id", "position"]).select(
        "key_data", "upload_id", "upload_ms", "position")


def profile_clients(spark: SparkSession, folder: str) -> DataFrame:
    up = distinct_rows(raw_uploads(spark, folder), "upload_id")
    return C.profile_clients(up).select("upload_id", "os", "os_version", "app_version")


def filter_by_client_version(spark: SparkSession, folder: str, low: str = "1.2.0", high: str = "1.4.2",
                             platform: str | None = "android") -> DataFrame:
    up = C.profile_clients(distinct_rows(raw_uploads(spark, folder), "upload_id"))
    return C.filter_by_client_version(up, low, high, platform).select("upload_id", "os", "app_version")
