"""Replays over a long time against a plain row-by-row replay, on uses made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from builders import D, DAY, HOUR, body, day_of, key, key_text, padded_keys, token, upload_row, uploads_df
from tekflow.config import DEFAULT
from tekflow.operators import admission as A
from tekflow.operators import rules as R
from tekflow.operators import store as S
from tekflow.sources import uploads as U


@pytest.mark.parametrize("retention", [2 * DAY, 36 * HOUR])
def test_token_ids_are_forgotten_in_time(spark, retention):
    random.seed(retention)
    s = DEFAULT.with_(ledger_retention_ms=retention)
    times = [D, D + 1, D + DAY, D + DAY - 1] + [D + random.randrange(20 * DAY) for _ in range(300)]
    times += [D + n * HOUR + d for n in range(0, 400, 12) for d in (0, 1)]
    uses = [(n, t, f"id-{n % 3}", "0", True) for n, t in enumerate(times)] + [(9001, D, "id-0", "1", True), (9002, D, "id-0", "0", False)]
    ledger = {"id-1": D + 5 * HOUR + 7}
    limits, want = {i: t + retention for i, t in ledger.items()}, {9001: True, 9002: None}
    for t, n, i in sorted((t, n, i) for n, t, i, fake, ok in uses if n < 9001):
        want[n] = limits.get(i, -1) < t
        if want[n]:
            limits[i] = (t // DAY + 1) * DAY + retention
    df = spark.createDataFrame(uses, "upload_id long, upload_ms long, jti string, fake string, ok boolean").repartition(3)
    spent = spark.createDataFrame(list(ledger.items()), "jti string, received_at_ms long")
    got = {r.upload_id: r.redeemed for r in A.redeem_over_time(df, spent, F.col("ok"), s).collect()}
    assert got == want


def test_rebuilt_store_equals_a_replay(spark):
    random.seed(4)
    record = "key_data string, rolling_start_number int, rolling_period int, transmission_risk_level int, country_origin string, " \
        "report_type int, days_since_onset long, efgs_sharing boolean, visited_countries array<string>, "
    rest = (19000 * 144, 144, 0, "ES", 1, 0, False, ["ES"])
    base = [(f"k{n}", *rest, D + n * DAY, 5) for n in range(5)]
    kept = [(f"k{random.randrange(8)}", *rest, D + random.randrange(40 * 12) * 2 * HOUR + random.choice([0, 1, HOUR]), n % 50, n)
            for n in range(400)]
    now = D + 38 * DAY
    kept = [k for k in kept if k[9] <= now]
    stored = {k[0]: (k[9], None) for k in base}
    for k in sorted(kept, key=lambda k: k[9:]):
        if k[0] not in stored or stored[k[0]][0] < k[9] - DEFAULT.retention_ms:
            stored[k[0]] = (k[9] - k[9] % (2 * HOUR) + 2 * HOUR - 1, k[10])
    want = {k: v for k, v in stored.items() if v[0] >= now - DEFAULT.retention_ms}
    got = S.rebuild(spark.createDataFrame(base, record + "received_at_ms long, expiry_ms long"),
                    spark.createDataFrame(kept, record + "upload_ms long, upload_id long, position int"), now).collect()
    assert len(got) == len(want) > 3 and {r.key_data: (r.received_at_ms, r.upload_id) for r in got} == want


def test_a_key_past_retention_is_stored_anew_from_real_uploads(spark):
    """The same token id and key text a month apart: both count again."""
    rows = []
    for n, at in enumerate((D + HOUR, D + 2 * HOUR, D + 30 * DAY)):
        keys = padded_keys([key(7, day_of(at) - 1)], day_of(at) - 1)
        rows.append(upload_row(n, at, "v1", token(at, jti="again", onset="2024-03-01"), body(keys, day_of(at) * 144)))
    tans = spark.createDataFrame([("TAN000000001", 0)], "tan string, issued_ms bigint")
    spent = spark.createDataFrame([], "jti string, received_at_ms long, batch_id long")
    judged = A.judge_uploads(U.parse_uploads(uploads_df(spark, rows)), spent, tans, forget=True)
    assert {r.upload_id: r.reason for r in judged.collect()} == {0: None, 1: "replay", 2: None}
    keys = R.ingest(A.accepted_uploads(judged))
    none = spark.createDataFrame([], keys.select(*S.REBUILT_COLUMNS[:9]).schema).withColumns(
        {"received_at_ms": F.lit(0).cast("long"), "expiry_ms": F.lit(0).cast("long")})
    assert [(r.key_data, r.upload_id) for r in S.rebuild(none, keys, D + 30 * DAY).collect()] == [(key_text(7), 2)]


@pytest.mark.parametrize("payload, status", [
    (b'{"jti":"a"}', "ok"), (b' {"jti":"a"} ', "ok"), (b'{"jti":"a"} trailing', "malformed"), (b'{"jti":"a"}{"jti":"b"}', "malformed"),
    (b"{'jti':'a'}", "malformed"), (b'["jti"]', "malformed"), (b"", "malformed"), (b'{"jti":"a"', "malformed")])
def test_a_token_part_is_one_json_object(spark, payload, status):
    from builders import b64url

    head = b64url({"alg": "ES256"})
    rows = [upload_row(1, D, "v1", f"{head}.{b64url(payload)}.c2ln", "{}"), upload_row(2, D, "v1", f"{b64url(payload)}.{head}.c2ln", "{}")]
    got = U.extract_claims(uploads_df(spark, rows)).collect()
    assert [r.token_status for r in got] == [status, status]
