"""Upload bodies and bearer tokens, parsed with fixed schemas.

Bodies are read with ``from_json`` against a schema whose numeric fields are
text, so that a value of the wrong JSON type is seen rather than silently
nulled, then each field is checked and cast here.  Tokens are split and their
header and payload decoded as base64url JSON; claim types are taken from the
payload's VARIANT form, so a number where text belongs is told apart from
text.  Nothing is inferred and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tekflow.functions.timeutil import strict_iso_day
from tekflow.sources.tables import distinct_rows

_KEY_FIELDS = (
    "keyData string, rollingStartNumber string, rollingPeriod string, transmissionRiskLevel string, "
    "fake string, visitedCountries array<string>"
)
BODY_SCHEMA = (
    f"gaenKeys array<struct<{_KEY_FIELDS}>>, delayedKeyDate string, "
    f"delayedKey struct<{_KEY_FIELDS}>, _corrupt string"
)
KEY_TYPE = (
    "struct<key_data:string,rolling_start_number:int,rolling_period:int,transmission_risk_level:int,"
    "fake:int,visited_countries:array<string>>"
)
CLAIM_COLUMNS = ["jti", "sub", "iat", "exp", "scope", "onset", "fake", "tan", "efgs", "delayed_key_date"]

_INT_TEXT = r"^-?[0-9]+\z"


def _int_field(c: Column) -> tuple[Column, Column]:
    """(value, bad): integer text read as int; ``bad`` when present but not an int."""
    ok = c.rlike(_INT_TEXT)
    val = F.when(ok, c.try_cast("int"))
    bad = c.isNotNull() & val.isNull()
    return val, bad


def _convert_key(k: Column) -> Column:
    rsn, _ = _int_field(k["rollingStartNumber"])
    rp, _ = _int_field(k["rollingPeriod"])
    trl, _ = _int_field(k["transmissionRiskLevel"])
    fake, _ = _int_field(k["fake"])
    return F.when(
        k.isNotNull(),
        F.struct(
            k["keyData"].alias("key_data"),
            rsn.alias("rolling_start_number"),
            rp.alias("rolling_period"),
            trl.alias("transmission_risk_level"),
            F.coalesce(fake, F.lit(0)).alias("fake"),
            F.coalesce(k["visitedCountries"], F.array().cast("array<string>")).alias("visited_countries"),
        ),
    )


def _key_bad(k: Column) -> Column:
    bad = F.lit(False)
    for f in ("rollingStartNumber", "rollingPeriod", "transmissionRiskLevel", "fake"):
        bad = bad | _int_field(k[f])[1]
    return F.coalesce(bad, F.lit(False))


def _is_one_object(body: Column) -> Column:
    """True iff the text is one JSON object and nothing else.

    The parser stops after the first value, so the text is read as the first of
    two list items; a digest of the text, which the text can't hold, is the second.
    """
    end = F.md5(body)
    items = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]')), "array<string>",
                        {"allowSingleQuotes": "false"})
    return F.coalesce((F.size(items) == 2) & (F.get(items, 1) == end) & body.rlike(r"^\s*\{"), F.lit(False))


def _text_fields_bad(body: Column, keys: Column, keys_field: str) -> Column:
    """True iff a key's text or one of its countries is an object or a list.

    As text, such a value starts with a bracket; only bodies with one are read again with their types.
    """
    nested = lambda c: F.coalesce(c.rlike(r"^\s*[\[{]"), F.lit(False))
    suspect = F.exists(keys, lambda k: nested(k["keyData"]) | F.coalesce(F.exists(k["visitedCountries"], nested), F.lit(False)))
    typed = F.try_variant_get(F.try_parse_json(body), keys_field, "array<variant>")
    is_nested = lambda v: F.coalesce(F.schema_of_variant(v).rlike("^(OBJECT|ARRAY)"), F.lit(False))
    bad = F.exists(typed, lambda k: is_nested(F.try_variant_get(k, "$.keyData", "variant")) | F.coalesce(
        F.exists(F.try_variant_get(k, "$.visitedCountries", "array<variant>"), is_nested), F.lit(False)))
    return F.when(F.coalesce(suspect, F.lit(False)), F.coalesce(bad, F.lit(True))).otherwise(F.lit(False))


def read_uploads(raw: DataFrame) -> DataFrame:
    """One typed row per distinct upload: ``keys``, ``delayed_key_date`` and ``malformed``.

    v1 and device bodies give ``gaenKeys`` and ``delayedKeyDate``; v2 gives
    ``gaenKeys``; next-day gives a one-key list from ``delayedKey``.  A body
    that is not one JSON object, lacks its list, or has a field of the wrong
    type is kept with ``malformed`` true and null keys.
    """
    up = distinct_rows(raw, "upload_id")
    j = F.from_json(F.col("body"), BODY_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    parsed = up.withColumn("_j", j)
    kind = F.col("kind")
    raw_list = F.when(kind == "next_day", F.when(F.col("_j.delayedKey").isNotNull(), F.array(F.col("_j.delayedKey")))).otherwise(
        F.col("_j.gaenKeys")
    )
    parsed = parsed.withColumn("_raw_keys", raw_list)
    ddk, ddk_bad = _int_field(F.col("_j.delayedKeyDate"))
    uses_ddk = kind.isin("v1", "device")
    next_day_list = F.concat(F.lit("["), F.get_json_object("body", "$.delayedKey"), F.lit("]"))
    texts_bad = F.when(kind == "next_day", _text_fields_bad(next_day_list, F.col("_raw_keys"), "$")).otherwise(
        _text_fields_bad(F.col("body"), F.col("_raw_keys"), "$.gaenKeys"))
    malformed = (
        F.col("_j").isNull()
        | ~_is_one_object(F.col("body"))
        | F.col("_j._corrupt").isNotNull()
        | F.col("_raw_keys").isNull()
        | F.coalesce(F.exists("_raw_keys", _key_bad), F.lit(False))
        | (uses_ddk & ddk_bad)
        | texts_bad
    )
    parsed = parsed.withColumn("malformed", F.coalesce(malformed, F.lit(True)))
    ok = ~F.col("malformed")
    return parsed.select(
        "upload_id",
        "upload_ms",
        "kind",
        "user_agent",
        "device_name",
        "token",
        F.when(ok, F.transform("_raw_keys", _convert_key)).cast(f"array<{KEY_TYPE}>").alias("keys"),
        F.when(ok & uses_ddk, ddk).cast("int").alias("delayed_key_date"),
        "malformed",
    )


# ---------------------------------------------------------------- tokens

_B64URL = r"^[A-Za-z0-9_-]*\z"


def _b64url_json(part: Column) -> Column:
    """Decoded text of an unpadded base64url part, or null if it is not such a part."""
    text = F.translate(part, "-_", "+/")
    padded = F.rpad(text, (F.ceil(F.length(text) / F.lit(4)) * F.lit(4)).cast("int"), "=")
    ok = part.rlike(_B64URL) & (F.pmod(F.length(part), F.lit(4)) != 1)
    return F.when(ok, F.try_to_binary(padded, F.lit("base64")).cast("string"))


def _vtype(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _text_claim(v: Column, name: str) -> Column:
    return F.when(_vtype(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def _numeric(v: Column, name: str) -> Column:
    return _vtype(v, name).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL.*|FLOAT|DOUBLE)$")


def _whole_claim(v: Column, name: str, typ: str) -> Column:
    num = F.try_variant_get(v, f"$.{name}", "decimal(38,6)")
    whole = num == F.floor(num)
    return F.when(_numeric(v, name) & whole, num.try_cast(typ))


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row.

    Spark copies the expression of an ordinary column into each place that uses it, which decodes a token dozens of
    times.  It doesn't do so with the columns of a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def extract_claims(uploads: DataFrame, delayed_claim_col: str = "delayed_key_date") -> DataFrame:
    """Add ``token_status`` and the typed claim columns.

    Status is 'missing' (null or empty), 'malformed' (not three parts whose
    first two are unpadded base64url JSON objects), 'unsigned' (alg 'none' in
    any case, or an empty signature part) or 'ok'.  Claims are read for 'ok'
    and 'unsigned' tokens only.  Signatures are not verified.
    """
    tok = F.col("token")
    parts = F.split(tok, r"\.", -1)
    n_parts = F.size(parts)
    header = _b64url_json(F.get(parts, 0))
    payload = _b64url_json(F.get(parts, 1))
    df = _once(uploads, _h=header, _p=payload, _np=n_parts, _sig=F.get(parts, 2))
    well_formed = (F.col("_np") == 3) & _is_one_object(F.col("_h")) & _is_one_object(F.col("_p"))
    alg = F.get_json_object(F.col("_h"), "$.alg")
    status = (
        F.when(tok.isNull() | (tok == ""), F.lit("missing"))
        .when(~F.coalesce(well_formed, F.lit(False)), F.lit("malformed"))
        .when(F.coalesce(F.lower(alg) == "none", F.lit(False)) | (F.col("_sig") == ""), F.lit("unsigned"))
        .otherwise(F.lit("ok"))
    )
    df = _once(df, token_status=status)
    readable = F.col("token_status").isin("ok", "unsigned")
    df = _once(df, _v=F.when(readable, F.try_parse_json(F.col("_p"))))
    v = F.col("_v")
    fake = F.when(_vtype(v, "fake") == "STRING", F.try_variant_get(v, "$.fake", "string")).when(
        _numeric(v, "fake"), F.try_variant_get(v, "$.fake", "string")
    )
    claims = {
        "jti": _text_claim(v, "jti"),
        "sub": _text_claim(v, "sub"),
        "iat": _whole_claim(v, "iat", "bigint"),
        "exp": _whole_claim(v, "exp", "bigint"),
        "scope": _text_claim(v, "scope"),
        "onset": _text_claim(v, "onset"),
        "fake": fake,
        "tan": _text_claim(v, "tan"),
        "efgs": F.when(_vtype(v, "efgs") == "BOOLEAN", F.try_variant_get(v, "$.efgs", "boolean")),
        delayed_claim_col: _whole_claim(v, "delayedKeyDate", "int"),
    }
    return _once(df, **claims).withColumn("onset_day", strict_iso_day(F.col("onset"))).drop(
        "_h", "_p", "_np", "_sig", "_v")


def parse_uploads(raw: DataFrame) -> DataFrame:
    """Distinct uploads with parsed bodies and token claims side by side.

    The body's delayedKeyDate is ``delayed_key_date``; the token's is
    ``claim_delayed_key_date``.  Both parsers are per-row projections, so this
    is one pass after the deduplicating shuffle.
    """
    return extract_claims(read_uploads(raw), delayed_claim_col="claim_delayed_key_date")
