"""Upload admission: token, body and client checks, and the combined outcome.

Each check adds one judgement column per upload.  ``upload_outcomes`` applies
them in the service's order, first failure wins.  Only two steps shuffle:
token redemption (grouped by token id, with partial aggregation so a replayed
id does not overload one task) and the TAN lookup (a semi-join on the TAN).
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tekflow.config import DAY_MS, DEFAULT, Settings
from tekflow.functions.timeutil import day_number
from tekflow.operators import rules
from tekflow.operators.memory import counted_uses


def check_token_lifetime(uploads: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Add ``reason`` (first failing lifetime rule) and ``lifetime_ok``.

    Rules: unusable token; missing iat/exp; expired (``now > exp``, exactly
    exp still good); then, unless the token is fake: missing jti; lifetime
    above the kind's limit.
    """
    fake = rules.token_is_fake("fake")
    # Clients choose these numbers: as decimals, none of them overflows.
    exp, iat = (F.col(c).cast("decimal(20,0)") for c in ("exp", "iat"))
    limit = F.when(F.col("kind") == "next_day", F.lit(s.next_day_token_lifetime_s)).otherwise(F.lit(s.token_lifetime_s))
    reason = (
        F.when(F.col("token_status") != "ok", F.lit("token"))
        .when(F.col("iat").isNull() | F.col("exp").isNull(), F.lit("no_times"))
        .when(F.col("upload_ms") > exp * F.lit(1000), F.lit("expired"))
        .when(~fake & F.col("jti").isNull(), F.lit("no_jti"))
        .when(~fake & (exp - iat > limit), F.lit("too_long"))
    )
    return uploads.withColumn("reason", reason).withColumn("lifetime_ok", F.col("reason").isNull())


def _use_order() -> Column:
    """(upload_ms, upload_id) as one exact decimal, above every ledger entry (which are 0).

    A single decimal keeps the per-id minimum a hash aggregation; a struct
    minimum would need a sort-based one.
    """
    return (
        F.lit(str(1 << 104)).cast("decimal(38,0)")
        + F.col("upload_ms").cast("decimal(38,0)") * F.lit(str(1 << 63)).cast("decimal(38,0)")
        + F.col("upload_id").cast("decimal(38,0)")
    ).cast("decimal(38,0)")


def redeem_tokens(uses: DataFrame, ledger: DataFrame, batch_id: int | None = None,
                  eligible: Column | None = None) -> DataFrame:
    """Add ``redeemed``: true for the first use of each token id.

    ``uses`` are uploads whose token may be redeemed (``eligible``, default
    all rows); ``ledger`` has ``jti`` (spent ids) and optionally
    ``batch_id``.  Ledger rows written by this same batch are ignored, so a
    retried batch gives the same answer.  Fake tokens are always admitted and
    never consulted; ineligible rows get ``redeemed`` null.

    The earliest use per jti is a grouped ``min`` with map-side partial
    aggregation, so a replayed id costs no single task more than its share;
    the ledger joins the same aggregation as an always-earlier use.
    Eligibility is applied inside the aggregation rather than as a filter,
    so the token-decoding expressions are evaluated once per row.
    """
    if batch_id is not None and "batch_id" in ledger.columns:
        ledger = ledger.filter(F.col("batch_id").isNull() | (F.col("batch_id") != F.lit(batch_id)))
    ok = F.lit(True) if eligible is None else eligible
    fake = rules.token_is_fake("fake")
    df = uses.withColumns({"_elig": F.coalesce(ok, F.lit(False)), "_fake": fake, "_ord": _use_order()})
    candidates = df.select("jti", F.when(F.col("_elig") & ~F.col("_fake") & F.col("jti").isNotNull(), F.col("_ord")).alias("_ord"))
    spent = ledger.select("jti", F.lit(0).cast("decimal(38,0)").alias("_ord"))
    first = candidates.unionByName(spent).groupBy("jti").agg(F.min("_ord").alias("_first"))
    joined = df.join(first, "jti", "left")
    redeemed = F.when(F.col("_elig"), F.col("_fake") | F.coalesce(F.col("_first") == F.col("_ord"), F.lit(False)))
    return joined.withColumn("redeemed", redeemed).drop("_first", "_elig", "_fake", "_ord")


def redeem_over_time(uses: DataFrame, ledger: DataFrame, eligible: Column, s: Settings = DEFAULT) -> DataFrame:
    """``redeem_tokens`` for uses over a long time: spent ids are forgotten as the ledger forgets them.

    A first use is remembered until the midnight after it plus the ledger's retention, a ledger row
    until its own time plus that retention; after that, the id can be used anew.  ``upload_id`` is unique.
    """
    df = uses.withColumns({"_elig": F.coalesce(eligible, F.lit(False)), "_fake": rules.token_is_fake("fake")})
    considered = df.filter(F.col("_elig") & ~F.col("_fake") & F.col("jti").isNotNull()).select("jti", "upload_ms", "upload_id")
    known = ledger.groupBy("jti").agg((F.max("received_at_ms") + F.lit(s.ledger_retention_ms)).alias("_known"))
    fresh = considered.join(known, "jti", "left").filter(F.col("_known").isNull() | (F.col("upload_ms") > F.col("_known")))
    free_from = lambda t: (day_number(t) + 1) * F.lit(DAY_MS) + F.lit(s.ledger_retention_ms + 1)
    first = counted_uses(fresh.drop("_known"), "jti", ["upload_ms", "upload_id"], free_from, gcd(DAY_MS, s.ledger_retention_ms), 1)
    df = df.join(first.select("upload_id", F.lit(True).alias("_first")), "upload_id", "left")
    redeemed = F.when(F.col("_elig"), F.col("_fake") | F.coalesce("_first", F.lit(False)))
    return df.withColumn("redeemed", redeemed).drop("_elig", "_fake", "_first")


def spent_ledger_rows(redeemed: DataFrame, batch_id: int) -> DataFrame:
    """Ledger rows for admitted non-fake uses: the id and the midnight after the use."""
    return redeemed.filter(F.coalesce(F.col("redeemed"), F.lit(False)) & ~rules.token_is_fake("fake")
                           & F.col("jti").isNotNull()).select(
        "jti",
        ((day_number("upload_ms") + 1) * F.lit(DAY_MS)).alias("received_at_ms"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


def check_scope(uploads: DataFrame) -> DataFrame:
    """Add ``scope_ok``: 'exposed' for v1/v2, a delayed-date claim for next-day, device always."""
    ok = (
        F.when(F.col("kind").isin("v1", "v2"), F.coalesce(F.col("scope") == "exposed", F.lit(False)))
        .when(F.col("kind") == "next_day", F.col("claim_delayed_key_date").isNotNull())
        .otherwise(F.lit(True))
    )
    return uploads.withColumn("scope_ok", ok)


def verify_tans(uploads: DataFrame, accepted: DataFrame, enabled: bool = True) -> DataFrame:
    """Add ``tan_ok``: non-fake v1/v2 uploads need a TAN the verification service accepts.

    The accepted list is reduced to distinct TANs and matched with a left
    join on exact text; issue times play no part.
    """
    if not enabled:
        return uploads.withColumn("tan_ok", F.lit(True))
    tans = accepted.select(F.col("tan").alias("_tan")).distinct().withColumn("_hit", F.lit(True))
    exempt = ~F.col("kind").isin("v1", "v2") | rules.token_is_fake("fake")
    joined = uploads.join(tans, uploads["tan"] == tans["_tan"], "left")
    has = F.coalesce(F.col("tan") != "", F.lit(False)) & F.coalesce(F.col("_hit"), F.lit(False))
    return joined.withColumn("tan_ok", exempt | has).drop("_tan", "_hit")


def shape_ok() -> Column:
    n = F.size("keys")
    count_ok = (
        F.when(F.col("kind").isin("v1", "device"), n.between(14, 30))
        .when(F.col("kind") == "v2", n == 30)
        .when(F.col("kind") == "next_day", n == 1)
        .otherwise(F.lit(False))
    )
    fields_ok = F.forall(
        "keys",
        lambda k: k.isNotNull()
        & k["key_data"].isNotNull()
        & k["rolling_start_number"].isNotNull()
        & k["rolling_period"].isNotNull()
        & k["transmission_risk_level"].isNotNull()
        & (F.length(k["key_data"]) == 24),
    )
    ddk_ok = ~F.col("kind").isin("v1", "device") | F.col("delayed_key_date").isNotNull()
    return F.coalesce(count_ok & fields_ok & ddk_ok, F.lit(False))


def validate_upload_shape(uploads: DataFrame) -> DataFrame:
    """Add ``shape_ok`` and ``n_keys`` for parsed, non-malformed bodies."""
    return uploads.withColumn("shape_ok", shape_ok()).withColumn("n_keys", F.size("keys").cast("int"))


def reject_bad_key_format(uploads: DataFrame) -> DataFrame:
    """Add ``format_ok`` (every key strict base64 of 16 bytes) and ``bad_keys``."""
    return uploads.withColumn("format_ok", rules.upload_format_ok()).withColumn(
        "bad_keys", rules.bad_key_count().cast("int")
    )


def drop_fake_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose token does not say fake = '1'; those without a readable, signed token are kept."""
    return uploads.filter(~(rules.token_is_fake("fake") & F.col("token_status").eqNullSafe("ok")))


def delayed_ok() -> Column:
    today = day_number("upload_ms")
    d = F.floor(F.col("delayed_key_date") / F.lit(144)).cast("long")
    return d.between(today - 1, today + 1)


def check_delayed_key_date(uploads: DataFrame) -> DataFrame:
    """v1 uploads with a delayedKeyDate, flagged ``delayed_ok`` when it is yesterday..tomorrow."""
    return uploads.filter((F.col("kind") == "v1") & F.col("delayed_key_date").isNotNull()).withColumn(
        "delayed_ok", delayed_ok()
    )


def judge_uploads(parsed: DataFrame, ledger: DataFrame, accepted_tans: DataFrame, s: Settings = DEFAULT,
                  batch_id: int | None = None, forget: bool = False) -> DataFrame:
    """Every check's column on each parsed upload, plus ``status`` and ``reason``.

    With ``forget``, spent token ids can be used anew once the ledger would have dropped them.
    """
    df = check_token_lifetime(parsed, s).withColumnRenamed("reason", "_lifetime_reason")
    skip_token = (F.col("kind") == "device") & F.col("token").isNull()
    eligible = F.col("lifetime_ok") & ~skip_token
    df = redeem_over_time(df, ledger, eligible, s) if forget else redeem_tokens(df, ledger, batch_id, eligible=eligible)
    df = check_scope(df)
    df = verify_tans(df, accepted_tans, s.tan_check)
    df = df.withColumns({
        "_shape_ok": F.when(~F.col("malformed"), shape_ok()),
        "_format_ok": F.when(~F.col("malformed"), rules.upload_format_ok()),
        "_delayed_ok": F.when((F.col("kind") == "v1") & ~F.col("malformed") & F.col("delayed_key_date").isNotNull(),
                              delayed_ok()),
    })
    first_kind = F.col("kind").isin("v1", "v2")
    onset_bad = first_kind & F.col("onset").isNotNull() & F.col("onset_day").isNull()
    not_skipped = ~skip_token
    status_reason = (
        F.when(not_skipped & (F.col("token_status") != "ok"), _sr(F.lit(401), F.lit("token")))
        .when(not_skipped & ~F.col("lifetime_ok"), _sr(F.lit(401), F.col("_lifetime_reason")))
        .when(not_skipped & ~F.coalesce(F.col("redeemed"), F.lit(False)), _sr(F.lit(401), F.lit("replay")))
        .when(F.col("malformed"), _sr(F.lit(400), F.lit("malformed")))
        .when(~F.col("_shape_ok"), _sr(F.lit(400), F.lit("shape")))
        .when(~F.col("scope_ok"), _sr(F.when(F.col("kind") == "next_day", F.lit(400)).otherwise(F.lit(403)), F.lit("scope")))
        .when(~F.col("tan_ok"), _sr(F.lit(403), F.lit("tan")))
        .when(onset_bad, _sr(F.lit(400), F.lit("onset")))
        .when(~F.col("_format_ok"), _sr(F.lit(400), F.lit("key_format")))
        .when(first_kind & F.col("onset").isNull(), _sr(F.lit(400), F.lit("onset")))
        .when((F.col("kind") == "v1") & ~F.coalesce(F.col("_delayed_ok"), F.lit(True)), _sr(F.lit(400), F.lit("delayed_key_date")))
        .otherwise(_sr(F.lit(200), F.lit(None)))
    )
    return df.withColumn("_sr", status_reason).withColumns(
        {"status": F.col("_sr").getField("s").cast("int"), "reason": F.col("_sr").getField("r")}
    ).drop("_sr")


def _sr(status, reason) -> Column:
    return F.struct(status.cast("int").alias("s"), reason.cast("string").alias("r"))


def _is_accepted() -> Column:
    return (F.col("status") == 200) | F.coalesce(F.col("reason") == "delayed_key_date", F.lit(False))


def accepted_uploads(judged: DataFrame) -> DataFrame:
    """Uploads whose keys go on to the store: success, or only a bad delayed date."""
    return judged.filter(_is_accepted())


def upload_outcomes(judged: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Status, reason and kept key count (before store deduplication) per upload."""
    kept = F.when(_is_accepted() & ~F.col("malformed"), rules.kept_key_count(s)).otherwise(F.lit(0))
    return judged.select("upload_id", "kind", "status", "reason", kept.cast("int").alias("kept_keys"))


def issue_next_day_grants(judged: DataFrame, salt: str = "next-day-grant", s: Settings = DEFAULT) -> DataFrame:
    """One next-day grant per successful v1 upload.

    The grant id is a salted SHA-256 of the upload id and the original token
    id, formatted like a UUID: new, repeatable for the same input, and
    different from every input id in practice.
    """
    ok = judged.filter((F.col("kind") == "v1") & (F.col("status") == 200))
    h = F.sha2(F.concat_ws("|", F.lit(salt), F.col("upload_id").cast("string"), F.coalesce(F.col("jti"), F.lit(""))), 256)
    jti = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
                      F.substring(h, 21, 12))
    return ok.select(
        "upload_id",
        jti.alias("jti"),
        "sub",
        F.lit("currentDayExposed").alias("scope"),
        "delayed_key_date",
        F.col("fake").alias("fake"),
        F.floor(F.col("upload_ms") / F.lit(1000)).cast("long").alias("iat_s"),
        F.floor((F.col("upload_ms") + F.lit(s.next_day_grant_ms)) / F.lit(1000)).cast("long").alias("exp_s"),
    )
