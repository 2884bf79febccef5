"""Body and token parsing on hand-built edge cases."""

from __future__ import annotations

import json

from builders import D, b64url, key, token, upload_row, uploads_df
from tekflow.operators import clients as C
from tekflow.sources import uploads as U


def _parse(spark, bodies, kind="v1"):
    rows = [upload_row(i, D, kind, None, b) for i, b in enumerate(bodies)]
    return {r.upload_id: r for r in U.read_uploads(uploads_df(spark, rows)).collect()}


def test_bodies_flagged_not_dropped(spark):
    k = key(1, 19000)
    bodies = [
        json.dumps({"gaenKeys": [k], "delayedKeyDate": 5}),              # 0 fine
        json.dumps({"gaenKeys": [dict(k, rollingPeriod="144")]}),          # 1 integer text reads as number
        json.dumps({"gaenKeys": [dict(k, rollingPeriod="abc")]}),          # 2 text where a number belongs
        json.dumps({"gaenKeys": [dict(k, rollingPeriod={"x": 1})]}),       # 3 object where a number belongs
        json.dumps({"gaenKeys": [dict(k, rollingPeriod=99999999999)]}),    # 4 beyond int range
        json.dumps({"gaenkeys": [k]}),                                     # 5 mis-keyed list
        '{"gaenKeys": [{"keyData": "x"',                                   # 6 truncated
        json.dumps([{"gaenKeys": [k]}]),                                   # 7 not one object
        json.dumps({"gaenKeys": []}),                                      # 8 empty list is fine
        json.dumps({"delayedKeyDate": 1, "gaenKeys": [dict(k, extra=1, fake=None)]}),  # 9 unknown field, null fake
    ]
    got = _parse(spark, bodies)
    assert [got[i].malformed for i in range(10)] == [False, False, True, True, True, True, True, True, False, False]
    assert got[1].keys[0].rolling_period == 144
    assert got[0].delayed_key_date == 5
    assert got[8].keys == []
    assert got[9].keys[0].fake == 0 and got[9].keys[0].visited_countries == []
    assert got[2].keys is None and got[2].delayed_key_date is None


def test_next_day_body_is_one_key(spark):
    got = _parse(spark, [json.dumps({"delayedKey": key(1, 19000)}), json.dumps({"gaenKeys": [key(1, 19000)]})],
                 kind="next_day")
    assert len(got[0].keys) == 1 and not got[0].malformed
    assert got[1].malformed


def test_token_statuses_and_claim_types(spark):
    now = D
    ok = token(now, extra={"delayedKeyDate": 2_848_608}, fake=1)
    unsigned_alg = token(now, alg="NONE")
    unsigned_sig = token(now, signature="")
    payload = {"jti": 5, "iat": 1, "exp": 2, "scope": "exposed ", "efgs": "yes", "onset": "2024-3-1"}
    odd_types = f"{b64url({'alg': 'ES256'})}.{b64url(payload)}.sig"
    not_json = f"{b64url({'alg': 'ES256'})}.{b64url(b'not json')}.sig"
    padded = f"{b64url({'alg': 'ES256'})}=.{b64url({'jti': 'a'})}.sig"
    rows = [upload_row(i, now, "v1", t, "{}") for i, t in enumerate(
        [ok, unsigned_alg, unsigned_sig, odd_types, not_json, padded, "Bearer " + ok, None, "", "a.b"])]
    got = {r.upload_id: r for r in U.extract_claims(uploads_df(spark, rows)).collect()}
    assert [got[i].token_status for i in range(10)] == [
        "ok", "unsigned", "unsigned", "ok", "malformed", "malformed", "malformed", "missing", "missing", "malformed"]
    assert got[0].fake == "1" and got[0].delayed_key_date == 2_848_608 and got[0].efgs is True
    assert got[3].jti is None and got[3].scope == "exposed " and got[3].efgs is None
    assert got[3].onset == "2024-3-1" and got[3].onset_day is None  # not a strict date
    assert got[1].jti is not None  # claims are read for unsigned tokens
    assert got[4].jti is None


def test_user_agent_edge_cases(spark):
    agents = ["a;1.2.3;7;ios ;16", "a;1.2.3-rc.10;7;Android;16;", "a;01.2.3;7;iOS;16", "a;1.2;7;IOS;x"]
    rows = [upload_row(i, D, "v1", None, "{}", agent=a) for i, a in enumerate(agents)]
    got = {r.upload_id: (r.os, r.os_version, r.app_version) for r in C.profile_clients(uploads_df(spark, rows)).collect()}
    assert got[0] == ("android", "16.0.0", "1.2.3+7")       # 'ios ' is not 'ios'
    assert got[1] == ("android", "16.0.0", "1.2.3-rc.10+7")  # trailing ';' dropped
    assert got[2][2] == "-1.-1.-1"                          # leading zero is invalid
    assert got[3] == ("ios", "-1.-1.-1", "1.2.0+7")
