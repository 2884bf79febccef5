"""Results of inserts, exports and client selection against plain versions, on small inputs made up for the tests."""

from __future__ import annotations

import base64
import io
import random
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import D, DAY, HOUR, body, day_of, key, key_text, padded_keys, token, upload_row, uploads_df
from tekflow.functions import proto
from tekflow.functions.signing import Signer
from tekflow.operators import archive as X
from tekflow.operators import clients as C
from tekflow.operators import rules as R
from tekflow.plans import service as V
from tekflow.sources import uploads as U
from tekflow.sources.archives import decode_archive


def test_keys_are_encoded_by_columns_as_one_by_one():
    made = random.Random(2)
    ints = [0, 1, 127, 128, 144, 2_848_032, 2**31 - 1, -1, -14, -(2**31), 2**40]
    rows = [(bytes(made.randrange(256) for _ in range(made.choice([16, 16, 0, 200]))), *made.choices(ints, k=4)) for _ in range(500)]
    data, *columns = zip(*rows)
    numbers = [np.array(c, dtype=np.int64) for c in columns]
    assert proto.encode_keys(list(data), dict(zip((2, 3, 4), numbers))) == proto.export_keys([proto.key_v1(*r[:4]) for r in rows])
    small = [r for r in rows if abs(r[4]) < 2**30]
    days = np.array([r[4] for r in small], dtype=np.int64)
    fields = {n: np.array([r[k] for r in small], dtype=np.int64) for k, n in ((1, 3), (2, 4), (3, 5))} | {6: (days << 1) ^ (days >> 31)}
    assert proto.encode_keys([r[0] for r in small], fields) == proto.export_keys([proto.key_v2(*r) for r in small])


def test_day_archives_hold_the_keys_of_their_day(spark):
    rows = [(key_text(n), (19000 + n % 3) * 144 + n % 5, 144 - n, n % 8) for n in range(60)]
    keys = spark.createDataFrame(rows, "key_data string, rolling_start_number int, rolling_period int, transmission_risk_level int")
    signer, found = Signer.generate(), []
    for r in X.sign_archives(X.export_day_archives(keys, "salt"), signer).collect():
        got = decode_archive("p", bytes(r.archive), signer.verifier())
        assert len(got) == r.n_keys == 20
        found += [(k["key_data"], k["rolling_start_number"], k["rolling_period"], k["transmission_risk_level"]) for k in got]
        assert {k["rolling_start_number"] // 144 for k in got} == {r.key_day} and r.start_s == got[0]["rolling_start_number"] * 600
    assert sorted(found) == sorted(rows)


def test_grouped_archives_hold_one_archive_per_device(spark):
    rows = [(n, f"phone {n % 3}", key_text(n), 19000 * 144, 144, 0, D + n % 2 * DAY) for n in range(24)]
    keys = spark.createDataFrame(rows, "exposed_id long, device_name string, key_data string, rolling_start_number long, "
                                       "rolling_period long, transmission_risk_level int, received_at_ms long")
    signer = Signer.generate()
    for r in X.export_grouped_archives(keys, signer).collect():
        inner = zipfile.ZipFile(io.BytesIO(bytes(r.archive)))
        assert inner.namelist() == [f"key_export_phone {n}" for n in range(3)] and (r.n_groups, r.n_keys) == (3, 12)
        for n, name in enumerate(inner.namelist()):
            got = [k["key_data"] for k in decode_archive("p", inner.read(name), signer.verifier())]
            assert got == [k[2] for k in reversed(rows) if k[0] % 3 == n and k[6] + DAY == r.batch_ms]


@pytest.fixture(scope="module")
def device_uploads(spark):
    rows = []
    for n, numbers in enumerate(([1, 2], [2, 3], [4])):
        at = D + n * HOUR + 17
        rows.append(upload_row(n, at, "device", None, body(padded_keys([key(k, day_of(D) - 1) for k in numbers], day_of(D) - 1), day_of(D) * 144),
                               device=f"phone {n}"))
    return U.parse_uploads(uploads_df(spark, rows))


def test_device_keys_keep_their_time_and_first_device(spark, device_uploads):
    svc = V.new_service(spark, "test-device-keys")
    svc.device.rewrite(spark.createDataFrame([(70, "old", key_text(4), 1, 1, 0, 5, None)], V.DEVICE_SCHEMA))
    got = V.insert_device_keys(svc, R.ingest_device(device_uploads), batch_id=1).collect()
    want = {key_text(1): ("phone 0", D + 17), key_text(2): ("phone 0", D + 17), key_text(3): ("phone 1", D + HOUR + 17)}
    assert {r.key_data: (r.device_name, r.received_at_ms) for r in got} == want
    assert sorted(r.exposed_id for r in got) == [71, 72, 73]
    assert not V.insert_device_keys(svc, R.ingest_device(device_uploads), batch_id=2).collect() and svc.device.read().count() == 4


@pytest.mark.parametrize("received_at", [None, D + 40 * HOUR + 3])
def test_delayed_inserts_take_the_given_time(spark, received_at):
    svc = V.new_service(spark, "test-delayed")
    rows = [upload_row(n, D + n * HOUR, "v1", token(D + n * HOUR), body(padded_keys([key(n, day_of(D) - 1)], day_of(D) - 1), 0)) for n in range(4)]
    keys = R.ingest(U.parse_uploads(uploads_df(spark, rows)))
    got = {r.key_data: r for r in V.insert_new_keys(svc, keys, batch_id=1, received_at=received_at).collect()}
    for n in range(4):
        r, bucket = got[key_text(n)], 2 * HOUR
        assert r.received_at_ms == (received_at or (D + n * HOUR) // bucket * bucket + bucket - 1)
        assert r.release_ms == max(r.expiry_ms, r.received_at_ms) // bucket * bucket + bucket


def test_clients_are_selected_by_version_and_platform(spark):
    agents = {"1.4.0": "ios", "1.5.0": "ios", "1.5.0-rc.2": "ios", "1.10.2": "ios", "2.0.0": "ios", "1.7.0": "Android", "junk": "ios"}
    rows = [upload_row(n, D, "v1", None, "{}", agent=f"app;{v};7;{os};17") for n, (v, os) in enumerate(agents.items())]
    profiled = C.profile_clients(uploads_df(spark, rows))
    chosen = lambda platform: {[*agents][r.upload_id] for r in C.filter_by_client_version(profiled, "1.5.0", "1.99.0", platform).collect()}
    assert chosen(None) == {"1.5.0", "1.10.2", "1.7.0"}
    assert chosen(profiled.filter("upload_id = 0").first().os) == {"1.5.0", "1.10.2"}
