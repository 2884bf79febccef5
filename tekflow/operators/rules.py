"""The key rule chain applied to uploaded keys before they are stored.

Modifiers rewrite key columns; filters drop single keys; upload-level checks
reject a whole upload.  All are Column expressions over the exploded keys, so
Catalyst fuses a whole chain into one projection-and-filter pass with no
shuffle.  Whole-upload checks are evaluated on the key array before the
explode (``forall`` / ``exists``), which needs no grouping either.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tekflow.config import DEFAULT, INTERVALS_PER_DAY, Settings
from tekflow.functions.timeutil import day_number, key_day

# Strict standard base64 of exactly 16 bytes: 22 symbols and '==' padding.
STRICT_KEY_PATTERN = r"^[A-Za-z0-9+/]{22}==\z"


def key_format_ok(k: Column) -> Column:
    return F.coalesce(k["key_data"].rlike(STRICT_KEY_PATTERN), F.lit(False))


def upload_format_ok(keys_col: str = "keys") -> Column:
    """True iff every key of the upload is strict base64 of 16 bytes (fake keys too)."""
    return F.forall(F.col(keys_col), lambda k: k.isNotNull() & key_format_ok(k))


def bad_key_count(keys_col: str = "keys") -> Column:
    return F.size(F.filter(F.col(keys_col), lambda k: k.isNull() | ~key_format_ok(k)))


def token_is_fake(col: str = "fake") -> Column:
    return F.coalesce(F.col(col) == "1", F.lit(False))


def explode_keys(uploads: DataFrame) -> DataFrame:
    """One row per key with its 0-based ``position``, carrying the upload's time, kind, client and claims.

    ``uploads`` is parsed (``read_uploads``) and carries claim columns
    (``extract_claims``).  Key fields are copied unchanged.
    """
    keep = [c for c in ("device_name",) if c in uploads.columns]
    return uploads.select(
        "upload_id", "upload_ms", "kind", "user_agent", *keep,
        F.col("onset"), F.col("onset_day"), F.col("efgs"), F.col("fake").alias("token_fake"),
        F.col("delayed_key_date").alias("body_delayed_key_date") if "delayed_key_date" in uploads.columns else F.lit(None).cast("int").alias("body_delayed_key_date"),
        F.col("claim_delayed_key_date"),
        F.posexplode("keys").alias("position", "k"),
    ).select(
        "upload_id", F.col("position").cast("int").alias("position"), "upload_ms", "kind", "user_agent", *keep,
        F.col("k.key_data").alias("key_data"),
        F.col("k.rolling_start_number").alias("rolling_start_number"),
        F.col("k.rolling_period").alias("rolling_period"),
        F.col("k.transmission_risk_level").alias("transmission_risk_level"),
        F.col("k.fake").alias("fake"),
        F.col("k.visited_countries").alias("visited_countries"),
        "onset", "onset_day", "efgs", "token_fake", "claim_delayed_key_date", "body_delayed_key_date",
    )


# ---------------------------------------------------------------- modifiers


def enrich_federation(keys: DataFrame, origin: str = DEFAULT.origin, report_type: int = DEFAULT.report_type) -> DataFrame:
    """Home origin and report type, sharing flag from the token, origin among the visits."""
    visits = F.filter(F.coalesce(F.col("visited_countries"), F.array().cast("array<string>")), lambda x: x.isNotNull())
    return keys.withColumns(
        {
            "country_origin": F.lit(origin),
            "report_type": F.lit(report_type).cast("int"),
            "efgs_sharing": F.coalesce(F.col("efgs"), F.lit(False)),
            "visited_countries": F.array_union(F.array_distinct(visits), F.array(F.lit(origin))),
        }
    )


def onset_day() -> Column:
    """The onset claim as a day number; today for a missing claim; null for a malformed one."""
    return F.when(F.col("onset").isNull(), day_number("upload_ms")).otherwise(F.col("onset_day"))


def days_since_onset(keys: DataFrame) -> DataFrame:
    """Onset day minus key day; rows whose onset is present but not a strict date drop out."""
    return keys.withColumn("_onset_day", onset_day()).filter(F.col("_onset_day").isNotNull()).withColumn(
        "days_since_onset", (F.col("_onset_day") - key_day("rolling_start_number")).cast("long")
    ).drop("_onset_day")


def repair_zero_period(keys: DataFrame) -> DataFrame:
    return keys.withColumn(
        "rolling_period", F.when(F.col("rolling_period") == 0, F.lit(INTERVALS_PER_DAY)).otherwise(F.col("rolling_period"))
    )


def force_full_period(keys: DataFrame) -> DataFrame:
    return keys.withColumn("rolling_period", F.lit(INTERVALS_PER_DAY).cast("int"))


# ---------------------------------------------------------------- key filters


def _field(k: Column | None, name: str) -> Column:
    """A key's field: of ``k``, an item of a key list, or of the row when keys are rows."""
    return F.col(name) if k is None else k[name]


def onset_ok(k: Column | None = None) -> Column:
    d = F.col("onset_day")
    return d.isNotNull() & (_field(k, "rolling_start_number").cast("long") >= d * F.lit(INTERVALS_PER_DAY))


def delayed_claim_ok(k: Column | None = None) -> Column:
    today = day_number("upload_ms")
    start = _field(k, "rolling_start_number")
    return (
        F.col("claim_delayed_key_date").isNotNull()
        & (start == F.col("claim_delayed_key_date"))
        & key_day(start).between(today - 1, today + 1)
    )


def not_future(k: Column | None = None) -> Column:
    return key_day(_field(k, "rolling_start_number")) < day_number("upload_ms") + 2


def within_retention(retention_ms: int = DEFAULT.retention_ms, k: Column | None = None) -> Column:
    return key_day(_field(k, "rolling_start_number")) >= day_number(F.col("upload_ms") - F.lit(retention_ms))


def not_fake_key(k: Column | None = None) -> Column:
    return _field(k, "fake") == 0


def period_ok(k: Column | None = None) -> Column:
    return _field(k, "rolling_period").between(1, INTERVALS_PER_DAY)


def kept_key_count(s: Settings = DEFAULT) -> Column:
    """How many keys of an upload the chain of its kind keeps, counted inside its key list."""
    common = lambda k: not_future(k) & within_retention(s.retention_ms, k) & not_fake_key(k) & period_ok(k)
    count = lambda rule: F.size(F.filter("keys", rule))
    kind = F.col("kind")
    kept = (
        F.when(kind.isin("v1", "v2") & F.col("onset_day").isNotNull(), count(lambda k: onset_ok(k) & common(k)))
        .when((kind == "next_day") & (F.col("onset").isNull() | F.col("onset_day").isNotNull()),
              count(lambda k: delayed_claim_ok(k) & common(k)))
        .when(kind == "device", count(common))
    )
    return F.when(F.col("keys").isNotNull() & upload_format_ok() & ~token_is_fake(), F.coalesce(kept, F.lit(0))).otherwise(F.lit(0))


def enforce_onset(keys: DataFrame) -> DataFrame:
    return keys.filter(onset_ok())


def enforce_delayed_claim(keys: DataFrame) -> DataFrame:
    return keys.filter(delayed_claim_ok())


def drop_future_keys(keys: DataFrame) -> DataFrame:
    return keys.filter(not_future())


def enforce_retention(keys: DataFrame, retention_ms: int = DEFAULT.retention_ms) -> DataFrame:
    return keys.filter(within_retention(retention_ms))


def drop_fake_keys(keys: DataFrame) -> DataFrame:
    return keys.filter(not_fake_key())


def enforce_rolling_period(keys: DataFrame) -> DataFrame:
    return keys.filter(period_ok())


# ---------------------------------------------------------------- chains

Rule = Callable[[DataFrame], DataFrame]


def apply_chain(
    uploads: DataFrame,
    modifiers: Sequence[Rule] = (),
    filters: Sequence[Column | Rule] = (),
    reject_upload: Sequence[Column] = (),
) -> DataFrame:
    """One of the chains below: reject uploads, explode, all modifiers, then all filters, in order.

    ``reject_upload`` predicates are evaluated per upload (over the ``keys``
    array and claims); a true value drops the whole upload.  Filters are
    Column predicates or DataFrame functions over single keys.
    """
    kept = uploads
    for r in reject_upload:
        kept = kept.filter(~F.coalesce(r, F.lit(False)))
    keys = explode_keys(kept)
    for m in modifiers:
        keys = m(keys)
    for f in filters:
        keys = keys.filter(f) if isinstance(f, Column) else f(keys)
    return keys


def ingest(uploads: DataFrame, s: Settings = DEFAULT, repair_zero: bool = False, force_full: bool = False) -> DataFrame:
    """The standard chain for first (v1 and v2) uploads.

    Rejects uploads with badly formatted keys, a missing or malformed onset
    or a fake token; then enriches (origin, report type, sharing, visits,
    days since onset) and keeps keys passing the onset, future, retention,
    fake and period rules.
    """
    mods: list[Rule] = [lambda k: enrich_federation(k, s.origin, s.report_type), days_since_onset]
    if repair_zero:
        mods.append(repair_zero_period)
    if force_full:
        mods.append(force_full_period)
    return apply_chain(
        uploads.filter(F.col("kind").isin("v1", "v2")),
        modifiers=mods,
        filters=[onset_ok(), not_future(), within_retention(s.retention_ms), not_fake_key(), period_ok()],
        reject_upload=[~upload_format_ok(), F.col("onset_day").isNull(), token_is_fake()],
    )


def ingest_next_day(uploads: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The next-day chain: the grant's delayed key date replaces the onset rule; onset is today."""
    return apply_chain(
        uploads.filter(F.col("kind") == "next_day"),
        modifiers=[lambda k: enrich_federation(k, s.origin, s.report_type), days_since_onset],
        filters=[delayed_claim_ok(), not_future(), within_retention(s.retention_ms), not_fake_key(), period_ok()],
        reject_upload=[~upload_format_ok(), token_is_fake()],
    )


def ingest_device(uploads: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The device chain: format, date, period and fake rules; no enrichment, no onset rule."""
    return apply_chain(
        uploads.filter(F.col("kind") == "device"),
        filters=[not_future(), within_retention(s.retention_ms), not_fake_key(), period_ok()],
        reject_upload=[~upload_format_ok(), token_is_fake()],
    )


INGESTED_COLUMNS = [
    "upload_id", "position", "upload_ms", "key_data", "rolling_start_number", "rolling_period",
    "transmission_risk_level", "country_origin", "report_type", "days_since_onset", "efgs_sharing",
    "visited_countries",
]
