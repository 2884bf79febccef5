"""Rule chains, strict bodies, store audits, decoys and signed statements, on rows made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from builders import D, DAY, HOUR, body, day_of, key, key_text, padded_keys, token, upload_row, uploads_df
from tekflow.functions.signing import Signer
from tekflow.operators import admission as A
from tekflow.operators import archive as X
from tekflow.operators import chains
from tekflow.operators import clients as C
from tekflow.operators import retrieval as R
from tekflow.operators import rules as RU
from tekflow.operators import store as S
from tekflow.plans import uploads as plans
from tekflow.sources import uploads as U

TODAY = day_of(D)


def test_only_one_json_object_with_fields_of_their_types_is_well_formed(spark):
    good = json.dumps({"gaenKeys": [key(1, TODAY, visited=["IT"])]})
    nested = lambda **field: json.dumps({"gaenKeys": [key(1, TODAY), key(2, TODAY) | field]})
    cases = {
        good: False, f"\n\t{good} \n": False, '{"gaenKeys": []}': False, nested(keyData="{not an object}"): False,
        f"{good} x": True, good + good: True, f"{good},{good}": True, f"{good}] x": True, good.replace('"', "'"): True,
        nested(keyData={"a": 1}): True, nested(visitedCountries=[["IT"]]): True, nested(visitedCountries=[{"a": 1}]): True,
        nested(rollingPeriod={"a": 1}): True, f"[{good}]": True, "": True, "null": True,
    }
    rows = [upload_row(i, D, "v2", None, text) for i, text in enumerate(cases)]
    got = {r.upload_id: r.malformed for r in U.read_uploads(uploads_df(spark, rows)).collect()}
    assert [got[i] for i in range(len(cases))] == [*cases.values()]
    # The single key of a next-day body is checked in the same way.
    rows = [upload_row(i, D, "next_day", None, json.dumps({"delayedKey": key(1, TODAY) | f}))
            for i, f in enumerate([{}, {"keyData": ["x"]}])]
    assert {r.upload_id: r.malformed for r in U.read_uploads(uploads_df(spark, rows)).collect()} == {0: False, 1: True}


def _client_uploads(spark, rows):
    return C.profile_clients(U.parse_uploads(uploads_df(spark, rows)))


def test_own_chain_rewrites_drops_and_rejects(spark):
    android, ios = "app;1.0.0;1;Android;30", "app;1.0.0;1;iOS;17.0"
    lists = {
        1: (android, [key(1, TODAY, rp=0), key(2, TODAY, rp=0, fake=1), key(3, TODAY + 2)]),
        2: (android, [key(1, TODAY, rp=145)]),
        3: (ios, [key(1, TODAY, rp=145)]),
        4: (android, [key(1, TODAY, rp=145, fake=1)]),
        5: (android, []),
    }
    up = _client_uploads(spark, [upload_row(i, D, "v2", None, body(k), agent=a) for i, (a, k) in lists.items()])
    got = {r.upload_id: (r.rejected_by, r["keys"] and [(k.key_data, k.rolling_period) for k in r["keys"]])
           for r in chains.apply_rules(up).collect()}
    assert got == {1: (None, [(key_text(1), 144)]), 2: ("strict_period", None), 3: (None, [(key_text(1), 144)]),
                   4: (None, []), 5: (None, [])}
    unchanged = {r.upload_id: len(r["keys"]) for r in chains.apply_rules(up, [], []).collect()}
    assert unchanged == {i: len(k) for i, (_, k) in lists.items()}


def test_rule_as_a_table_function(spark):
    def no_overlap(upload):
        # Cuts a key short where the next one starts, drops one of the same start, and refuses keys out of order.
        keys = upload["keys"]
        for one, two in zip(keys, [*keys[1:], None]):
            gap = one.rolling_period if two is None else two.rolling_start_number - one.rolling_start_number
            if gap < 0:
                raise chains.Refused
            if gap:
                yield one.asDict() | {"rolling_period": min(gap, one.rolling_period)}

    lists = {
        1: [key(1, TODAY - 2, rp=144), key(2, TODAY - 2, rp=144), key(3, TODAY - 1, rp=200), key(4, TODAY, rp=7)],
        2: [key(1, TODAY), key(2, TODAY - 1)],
        3: [],
        4: [key(1, TODAY), key(2, TODAY - 1, rp=145)],
    }
    up = _client_uploads(spark, [upload_row(i, D, "v2", None, body(k)) for i, k in lists.items()])
    rule = chains.UploadRule("no_overlap", table=no_overlap)
    short = chains.UploadRule("too_short", rejects=lambda keys: F.exists(keys, lambda k: k["rolling_period"] < 7))
    done = chains.apply_rules(up, [], [chains.STRICT_PERIOD, rule, short])
    assert done.columns == [*up.columns, "rejected_by"]
    got = {r.upload_id: (r.rejected_by, r["keys"] and [(k.key_data, k.rolling_period) for k in r["keys"]]) for r in done.collect()}
    assert got == {1: ("strict_period", None), 2: ("no_overlap", None), 3: (None, []), 4: ("strict_period", None)}
    (first,) = chains.apply_rules(up.where("upload_id = 1"), [rule], [short]).collect()
    assert first.rejected_by is None
    assert [(k.key_data, k.rolling_period) for k in first["keys"]] == [(key_text(2), 144), (key_text(3), 144), (key_text(4), 7)]


def test_counting_in_lists_agrees_with_the_exploded_chains(spark, sf0001):
    parsed = plans.parsed(spark, sf0001).filter(~F.col("malformed"))
    kept = RU.ingest(parsed).select("upload_id").union(RU.ingest_next_day(parsed).select("upload_id")).union(
        RU.ingest_device(parsed).select("upload_id")).groupBy("upload_id").count()
    both = parsed.withColumn("n", RU.kept_key_count()).join(kept, "upload_id", "left")
    assert both.filter(F.col("n") != F.coalesce("count", F.lit(0))).count() == 0
    assert both.agg(F.sum("n")).first()[0] > 0
    impact = plans.repair_impact(spark, sf0001)
    assert impact.filter("later_released > kept_standard OR kept_standard > kept_zero_repair OR kept_zero_repair > kept_full_period").count() == 0
    sums = impact.agg(F.sum("kept_standard"), F.sum("kept_zero_repair"), F.sum("kept_full_period")).first()
    assert tuple(sums) == tuple(RU.ingest(parsed, repair_zero=z, force_full=f).count() for z, f in ((0, 0), (1, 0), (0, 1)))


def test_key_rules_one_by_one(spark):
    keys = [key(1, TODAY - 1, rp=0), key(2, TODAY - 3, rp=100)]
    rows = [upload_row(1, D, "v1", token(D, onset="2024-03-01"), body(keys, TODAY * 144)),
            upload_row(2, D, "v1", token(D, onset="2024-3-1"), body(keys, TODAY * 144)),
            upload_row(3, D, "v1", token(D, onset=None), body(keys, TODAY * 144)),
            upload_row(4, D, "next_day", token(D, extra={"delayedKeyDate": (TODAY - 1) * 144}), body(keys[:1], kind="next_day")),
            upload_row(5, D, "next_day", token(D, extra={"delayedKeyDate": TODAY * 144}), body(keys[:1], kind="next_day"))]
    flat = RU.explode_keys(U.parse_uploads(uploads_df(spark, rows)))
    onset = flat.filter("upload_id < 4")
    got = {(r.upload_id, r.position): r.days_since_onset for r in RU.days_since_onset(onset).collect()}
    assert got == {(1, 0): -3, (1, 1): -1, (3, 0): 1, (3, 1): 3}  # The odd date drops out; none means today.
    first = flat.filter("upload_id = 1")
    assert [r.rolling_period for r in RU.repair_zero_period(first).orderBy("position").collect()] == [144, 100]
    assert [r.rolling_period for r in RU.force_full_period(first).orderBy("position").collect()] == [144, 144]
    assert [r.upload_id for r in RU.enforce_delayed_claim(flat.filter("kind = 'next_day'")).collect()] == [4]


def test_next_day_and_device_chains(spark):
    claim = {"delayedKeyDate": TODAY * 144}
    rows = [upload_row(1, D, "next_day", token(D, onset=None, extra=claim), body([key(1, TODAY, visited=["IT"])], kind="next_day")),
            upload_row(2, D, "next_day", token(D, onset=None, fake="1", extra=claim), body([key(2, TODAY)], kind="next_day")),
            upload_row(3, D, "device", None, body([key(3, TODAY), key(4, TODAY, fake=1), key(5, TODAY - 15)], TODAY * 144), device="phone")]
    parsed = U.parse_uploads(uploads_df(spark, rows))
    next_day = RU.ingest_next_day(parsed).collect()
    assert [(r.key_data, r.country_origin, sorted(r.visited_countries), r.days_since_onset) for r in next_day] == [
        (key_text(1), "ES", ["ES", "IT"], 0)]
    assert [(r.key_data, r.device_name) for r in RU.ingest_device(parsed).collect()] == [(key_text(3), "phone")]


def test_only_signed_fake_tokens_are_dropped_and_unknown_tans_refused(spark):
    keys = padded_keys([key(1, TODAY)], TODAY)
    rows = [upload_row(1, D, "v1", token(D, fake="1"), body(keys, TODAY * 144)),
            upload_row(2, D, "v1", token(D, fake="1", signature=""), body(keys, TODAY * 144)),
            upload_row(3, D, "v1", token(D, tan="UNKNOWN"), body(keys, TODAY * 144)),
            upload_row(4, D, "v1", token(D), body(keys, TODAY * 144))]
    parsed = U.parse_uploads(uploads_df(spark, rows))
    assert sorted(r.upload_id for r in A.drop_fake_uploads(parsed).collect()) == [2, 3, 4]
    ledger = spark.createDataFrame([], "jti string, received_at_ms bigint, batch_id bigint")
    tans = spark.createDataFrame([("TAN000000001", 0)], "tan string, issued_ms bigint")
    judged = A.judge_uploads(parsed, ledger, tans)
    assert {r.upload_id: (r.status, r.reason, r.kept_keys) for r in A.upload_outcomes(judged).collect()} == {
        1: (200, None, 0), 2: (401, "token", 0), 3: (403, "tan", 0), 4: (200, None, 1)}
    grants = {r.upload_id: r for r in A.issue_next_day_grants(judged).collect()}
    assert set(grants) == {1, 4} and grants[4].exp_s - grants[4].iat_s == 2 * 86_400
    assert grants[4].scope == "currentDayExposed" and grants[4].delayed_key_date == TODAY * 144


def test_store_faults(spark):
    good, respelled = "AAAAAAAAAAAAAAAAAAAAAA==", "AAAAAAAAAAAAAAAAAAAAAB=="  # The last symbol's low bits are unused.
    end = (144 + 144) * 600_000 + 7_200_000
    rows = [(1, good, 144, 144, end), (2, respelled, 144, 144, end), (3, "short", 144, 144, end), (4, key_text(4), 144, 0, end),
            (5, key_text(5), 144, 144, end), (6, good, 144, 144, end)]
    store = spark.createDataFrame(rows, "seq long, key_data string, rolling_start_number int, rolling_period int, expiry_ms long")
    visits = spark.createDataFrame([(1, "ES"), (9, "IT ")], "seq long, country string")
    got = sorted(tuple(r) for r in S.store_faults(store, visits).collect())
    assert got == sorted([("respelled", respelled, good), ("respelled", good, respelled), ("format", "short", ""),
                          ("period", key_text(4), "0"), ("expiry", key_text(4), str(end - 144 * 600_000)), ("orphan_visit", "9", "IT ")])


def test_missed_keys_against_polling(spark):
    bucket, start = 2 * HOUR, TODAY * 144
    rows = [(i, key_text(i), start - 144 + 12 * i, period, 0, D + HOUR * i // 2, 0)
            for i, period in enumerate([144, 72, 12, 1, 144, 60, 6, 30, 144, 90])]
    keys = spark.createDataFrame(rows, "exposed_id long, key_data string, rolling_start_number int, rolling_period int, "
                                 "transmission_risk_level int, received_at_ms long, expiry_ms long").cache()
    now, seen, free = D + 8 * HOUR, set(), {}
    for t in range(D, D + 3 * DAY, bucket):
        for day in (D - DAY, D):
            if t <= now:
                seen |= {r.exposed_id for r in R.keys_for_day(keys, day, t - bucket, t, t).collect()}
    got = {r.exposed_id: r for r in R.missed_by_daily_polls(keys, now).collect()}
    polled = {r[0]: r[5] - r[5] % bucket + bucket for r in rows}
    assert set(got) == {i for i, t in polled.items() if t <= now} - seen and got and seen
    for i, r in got.items():
        day = r.key_day * DAY
        returned = lambda t: R.keys_for_day(keys, day, None, t, t).filter(F.col("exposed_id") == i).count()
        assert r.polled_ms == polled[i] < r.free_ms and returned(r.free_ms) == 1 and returned(r.free_ms - bucket) == 0


def test_decoys_depend_on_the_secret_and_differ_from_stored_keys(spark):
    days = spark.createDataFrame([(D,)], "today_ms long")
    one, again, other = ({r.key_data for r in R.generate_decoys(days, 3, secret).collect()} for secret in ("a", "a", "b"))
    assert one == again and not one & other and len(one) == 3 * 14
    taken = spark.createDataFrame([(min(one),)], "key_data string")
    changed = {r.key_data for r in R.differ_from(R.generate_decoys(days, 3, "a"), taken, "a").collect()}
    assert len(changed) == len(one) and one - changed == {min(one)}


@pytest.mark.parametrize("protected", [X.PUBLICATION_NAMES, ("x-key-bundle-tag",), ()])
def test_every_bucket_has_a_signed_statement(spark, protected):
    bucket, signer = 2 * HOUR, Signer.generate()
    written = spark.createDataFrame([(D, "a.zip", "aGFzaA=="), (D + 2 * bucket, "b.zip", "aGFzaDI=")],
                                    "release_ms long, path string, content_hash string")
    now = D + 3 * bucket + 5
    rows = X.publication_statements(written, D, now, signer, "issuer", protected).orderBy("release_ms").collect()
    assert [(r.release_ms, r.status) for r in rows] == [(D + i * bucket, s) for i, s in enumerate((200, 204, 200, 204))]
    names = {n.lower()[2:] for n in protected}
    for r in rows:
        claims = signer.verifier().read_token(r.signature)
        assert r.attributes == {n: str(r.release_ms) for n in names}
        assert r.issued_s == (r.release_ms if "batch-release-time" in names else now) // 1000
        assert claims == {"content-hash": r.content_hash, "hash-alg": "sha-256", "iss": "issuer", "iat": r.issued_s,
                          "exp": r.issued_s + 1_209_600} | r.attributes
    head, _, tail = rows[0].signature.split(".")
    assert signer.read_token(f"{head}.{rows[1].signature.split('.')[1]}.{tail}") is None
    assert X.publication_statements(written.limit(0), None, now, signer, "issuer").count() == 0


def test_orphans_are_sought_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(S, "ROWS_IN_PART", 100)
    store = spark.range(900).select(F.col("id").alias("seq"))
    visits = spark.range(800, 1000).select(F.col("id").alias("seq"), F.lit("ES").alias("country"))
    found = S.orphans(visits, store)
    assert found.rdd.getNumPartitions() == 12
    assert sorted(r.seq for r in found.collect()) == list(range(900, 1000))
