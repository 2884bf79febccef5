"""Scenarios of the upload service, restated on small hand-built inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import D, DAY, HOUR, MIN, body, day_of, key, padded_keys, token, upload_row, uploads_df
from tekflow.config import DEFAULT
from tekflow.functions.timeutil import floor_to, next_bucket
from tekflow.functions.versions import finish_version, version_groups, version_order_key
from tekflow.operators import admission as A
from tekflow.operators import clients as C
from tekflow.operators import retrieval as R
from tekflow.operators import rules as RU
from tekflow.operators import store as S
from tekflow.sources import uploads as U


def _outcomes(spark, rows, ledger=None, tans=("TAN000000001",)):
    raw = uploads_df(spark, rows)
    led = ledger if ledger is not None else spark.createDataFrame([], "jti string, received_at_ms bigint, batch_id bigint")
    tan_df = spark.createDataFrame([(t, 0) for t in tans], "tan string, issued_ms bigint")
    judged = A.judge_uploads(U.parse_uploads(raw), led, tan_df)
    return {r.upload_id: r for r in A.upload_outcomes(judged).collect()}


def test_rounding(spark):
    df = spark.createDataFrame([(100,)], "t long")
    got = [df.select(floor_to("t", b), next_bucket("t", b)).first() for b in (100, 101, 99)]
    assert [tuple(r) for r in got] == [(100, 200), (0, 101), (99, 198)]


def test_user_agent_profile(spark):
    rows = [upload_row(1, D, "v1", None, "{}", agent="app;1.0.0;1;iOS;29"),
            upload_row(2, D, "v1", None, "{}", agent="app;1.0.0;;"),
            upload_row(3, D, "v1", None, "{}", agent="app;android-1.2.9;163;Android;31")]
    got = {r.upload_id: (r.os, r.os_version, r.app_version) for r in C.profile_clients(uploads_df(spark, rows)).collect()}
    assert got[1] == ("ios", "29.0.0", "1.0.0+1")
    assert got[2] == ("android", "29.0.0", "1.0.0+0")  # short agent: default descriptor
    assert got[3] == ("android", "31.0.0", "1.2.9+163")


def test_version_order_strictly_rising(spark):
    texts = ["ios-0.1.0", "android-0.1.1", "0.2.0", "1.0.0-prerelease", "1.0.0", "1.0.1+ios"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    df = df.withColumn("g", version_groups(F.col("t"))).withColumn("v", finish_version(F.col("g")))
    ordered = [r.i for r in df.orderBy(version_order_key(F.col("v"))).collect()]
    assert ordered == list(range(len(texts)))
    bad = spark.createDataFrame([("1.02.0",), ("x",)], "t string").select(
        finish_version(version_groups(F.col("t"))).alias("v")).collect()
    assert all((r.v.major, r.v.minor, r.v.patch) == (-1, -1, -1) for r in bad)


def test_upload_sizes(spark):
    now = D + 12 * HOUR
    rows = []
    for i, n in enumerate([14, 30, 31, 100, 1000]):
        keys = [key(i * 10_000 + j, day_of(D) - 1, fake=0 if j == 0 else 1) for j in range(n)]
        rows.append(upload_row(i, now, "v1", token(now), body(keys, delayed=day_of(D) * 144)))
    out = _outcomes(spark, rows)
    assert [out[i].status for i in range(5)] == [200, 200, 400, 400, 400]
    assert [out[i].reason for i in range(2, 5)] == ["shape"] * 3


def test_bad_periods_store_nothing(spark):
    now = D + 12 * HOUR
    rows = [upload_row(1, now, "v1", token(now), body(padded_keys([key(1, day_of(D) - 1, rp=0)], day_of(D) - 1), day_of(D) * 144)),
            upload_row(2, now, "v1", token(now), body(padded_keys([key(2, day_of(D) - 1, rp=-10)], day_of(D) - 1), day_of(D) * 144))]
    out = _outcomes(spark, rows)
    assert (out[1].status, out[1].kept_keys) == (200, 0)
    assert (out[2].status, out[2].kept_keys) == (200, 0)


def test_bad_base64_rejects_upload(spark):
    now = D + 12 * HOUR
    bad = key(1, day_of(D) - 1, text="A" * 22 + "--")
    rows = [upload_row(1, now, "v1", token(now), body(padded_keys([bad], day_of(D) - 1), day_of(D) * 144))]
    assert (_outcomes(spark, rows)[1].status, _outcomes(spark, rows)[1].reason) == (400, "key_format")


def test_before_onset_future_and_stale_keys_dropped(spark):
    now = D + 12 * HOUR
    onset = "2024-03-05"  # the day D
    rows = [
        upload_row(1, now, "v1", token(now, onset=onset), body(padded_keys([key(1, day_of(D) - 2)], day_of(D)), day_of(D) * 144)),
        upload_row(2, now, "v1", token(now, onset="2024-02-01"), body(padded_keys([key(2, day_of(D) + 2)], day_of(D)), day_of(D) * 144)),
        upload_row(3, now, "v1", token(now, onset="2024-02-01"), body(padded_keys([key(3, day_of(D) - 22)], day_of(D)), day_of(D) * 144)),
    ]
    out = _outcomes(spark, rows)
    assert [(out[i].status, out[i].kept_keys) for i in (1, 2, 3)] == [(200, 0)] * 3


def test_wrong_scope_then_replay(spark):
    now = D + 12 * HOUR
    tok = token(now, scope="wrong", jti="same-id")
    b = body(padded_keys([key(1, day_of(D) - 1)], day_of(D) - 1), day_of(D) * 144)
    out = _outcomes(spark, [upload_row(1, now, "v1", tok, b), upload_row(2, now + MIN, "v1", tok, b)])
    assert (out[1].status, out[1].reason) == (403, "scope")
    assert (out[2].status, out[2].reason) == (401, "replay")


def test_delayed_key_date_offsets(spark):
    now = D + 12 * HOUR
    rows = []
    for i, off in enumerate([-2, -1, 0, 1, 2]):
        b = body(padded_keys([key(i, day_of(D) - 1)], day_of(D) - 1), (day_of(D) + off) * 144)
        rows.append(upload_row(i, now, "v1", token(now), b))
    out = _outcomes(spark, rows)
    assert [out[i].status for i in range(5)] == [400, 200, 200, 200, 400]
    assert out[0].reason == "delayed_key_date" and out[0].kept_keys == 1  # keys are kept anyway


def test_long_token_rejected(spark):
    now = D + 12 * HOUR
    b = body(padded_keys([key(1, day_of(D) - 1)], day_of(D) - 1), day_of(D) * 144)
    out = _outcomes(spark, [upload_row(1, now, "v1", token(now, life_s=61 * 60), b),
                            upload_row(2, now, "v1", token(now, life_s=60 * 60), b)])
    assert (out[1].status, out[1].reason) == (401, "too_long")
    assert out[2].status == 200


def test_ledger_a_a_b(spark):
    now = D + 12 * HOUR
    b = body(padded_keys([key(1, day_of(D) - 1)], day_of(D) - 1), day_of(D) * 144)
    rows = [upload_row(1, now, "v1", token(now, jti="a"), b), upload_row(2, now + 1, "v1", token(now, jti="a"), b),
            upload_row(3, now + 2, "v1", token(now, jti="b"), b)]
    out = _outcomes(spark, rows)
    assert [out[i].status for i in (1, 2, 3)] == [200, 401, 200]


def test_ledger_purge_makes_id_usable_again(spark):
    used = D + 23 * HOUR + 58 * MIN
    entry = spark.createDataFrame([("x", (day_of(used) + 1) * DAY, None)], "jti string, received_at_ms bigint, batch_id bigint")
    for when, purge_day, ok in ((D + DAY + 2 * MIN, D + DAY, False), (D + 2 * DAY + 2 * MIN, D + 2 * DAY, True)):
        kept = S.purge_tokens(entry, when, retention_ms=DAY)
        b = body(padded_keys([key(1, day_of(when) - 1)], day_of(when) - 1), day_of(when) * 144)
        out = _outcomes(spark, [upload_row(1, when, "v1", token(when, jti="x"), b)], ledger=kept)
        assert (out[1].status == 200) is ok


def test_key_purge_keeps_bound(spark):
    now = D
    keys = spark.createDataFrame([(1, now - 21 * DAY - 1), (2, now - 21 * DAY), (3, now)], "id long, received_at_ms long")
    kept = sorted(r.id for r in S.purge_keys(keys, now, retention_ms=21 * DAY).collect())
    assert kept == [2, 3]


def _ingested_store(spark, rows, s=DEFAULT):
    raw = uploads_df(spark, rows)
    parsed = U.parse_uploads(raw)
    keys = RU.ingest(parsed.filter(~F.col("malformed")), s)
    return S.stamp(keys, s).withColumn("exposed_id", F.col("upload_id") * 100 + F.col("position"))


def test_cursor_walk(spark):
    now = D + 12 * HOUR
    keys = [key(i, day_of(D) - i) for i in range(30)]
    rows = [upload_row(1, now, "v2", token(now, onset="2024-01-01"), body(keys, kind="v2"))]
    store = _ingested_store(spark, rows).cache()

    def count(since, at):
        return R.keys_since(store, since, at).count()

    assert count(D + 12 * HOUR - 14 * DAY, now) == 0
    first = D + DAY + HOUR
    since0 = (first - 14 * DAY) - (first - 14 * DAY) % (2 * HOUR) + 2 * HOUR
    assert count(since0, first) == 14
    assert count(D + DAY, D + DAY + 4 * HOUR) == 1
    assert count(D + DAY + 4 * HOUR, D + DAY + 8 * HOUR) == 0


def test_no_early_release(spark):
    up = D + 2 * HOUR
    rows = [upload_row(1, up, "v2", token(up, onset="2024-01-01"),
                       body([key(1, day_of(D), rp=60)] + [key(i, day_of(D) - 1, fake=1) for i in range(2, 31)], kind="v2"))]
    store = _ingested_store(spark, rows).cache()
    for at, want in ((D + 11 * HOUR, 0), (D + 14 * HOUR, 1)):
        assert R.keys_since(store, D - 13 * DAY, at).count() == want
        assert R.keys_for_day(store, D, None, None, at).count() == want


def test_batch_bounds(spark):
    keys = spark.createDataFrame([(1, day_of(D) * 144, 144, 0, D)],
                                 "exposed_id long, rolling_start_number int, rolling_period int, transmission_risk_level int, received_at_ms long")
    now = D + 3 * DAY
    assert R.keys_for_day(keys, D, None, D + 2 * HOUR, now).count() == 1
    assert R.keys_for_day(keys, D, D + 2 * HOUR, D + 4 * HOUR, now).count() == 0


def test_padding_with_decoys(spark):
    now = D + 4 * HOUR
    day = day_of(D) - 8
    rows = [(i, f"real{i:04d}AAAAAAAAAAAAAAA==", day * 144, 144, 0, D - DAY if i < 5 else D - 12 * HOUR) for i in range(10)]
    keys = spark.createDataFrame(rows, "exposed_id long, key_data string, rolling_start_number int, rolling_period int, "
                                       "transmission_risk_level int, received_at_ms long")
    days = spark.createDataFrame([(D,)], "today_ms long")
    decoys = R.generate_decoys(days, 10, "secret")
    assert R.pad_with_decoys(keys, decoys, day * DAY, None, now).count() == 20
    assert R.pad_with_decoys(keys, decoys, day * DAY, D - 12 * HOUR, now).count() == 15
    assert R.pad_with_decoys(keys, decoys, D, None, now).filter("is_decoy").count() == 0  # never for today


def test_decoy_range(spark):
    s = DEFAULT.with_(retention_ms=21 * DAY)
    decoys = R.generate_decoys(spark.createDataFrame([(D,)], "today_ms long"), 10, "secret", s)
    per_day = {r.d: r.n for r in decoys.groupBy((F.col("rolling_start_number") / 144).cast("long").alias("d")).count()
               .withColumnRenamed("count", "n").collect()}
    assert per_day == {day_of(D) - k: 10 for k in range(1, 22)}
    assert decoys.select("key_data").distinct().count() == 210


def test_order_newest_first(spark):
    from tekflow.functions.ordering import number_rows

    df = spark.createDataFrame([(7, 1), (7, 2)], "g int, seq long")
    got = {r.seq: r.position for r in number_rows(df, ["g"], "seq", descending=True).collect()}
    assert got == {2: 1, 1: 2}
