"""Keys stored while no transaction number was needed are withdrawn as if the check had been on."""

from __future__ import annotations

import glob
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from builders import D, DAY, HOUR, body, day_of, key, key_text, padded_keys, token, upload_row, uploads_df
from tekflow.functions import proto
from tekflow.functions.signing import Signer
from tekflow.plans import revocation, service as V
from tekflow.sources.tables import load

NOON = D + 12 * HOUR


def _upload(upload_id: int, numbers: list[int], tan: str | None) -> tuple:
    """A made-up upload of the given keys, two days old."""
    day = day_of(D) - 2
    keys = padded_keys([key(n, day, visited=["IT"]) for n in numbers], day)
    return upload_row(upload_id, NOON + upload_id, "v1", token(NOON, jti=f"id-{upload_id}", tan=tan), body(keys, day_of(D) * 144))


@pytest.fixture
def batch(spark):
    # Keys 3 and 4 come with an accepted number too, after and before their unverified copy.
    rows = [_upload(1, [1, 2, 3], "TANUNKNOWN01"), _upload(2, [3, 5], "TAN000000001"), _upload(3, [4, 6], "TAN000000001"),
            _upload(4, [4, 7], None)]
    return uploads_df(spark, rows + rows[:1]), spark.createDataFrame([("TAN000000001", 0)] * 2, "tan string, issued_ms bigint")


def _texts(svc) -> list[str]:
    return sorted(r.key_data for r in svc.store_rows().select("key_data").collect())


def _archives(svc) -> list[str]:
    return glob.glob(f"{svc.root.removeprefix('file:')}/revoked_archives/**/*.zip", recursive=True)


def test_store_ends_as_with_the_check_on(spark, batch):
    raw, tans = batch
    signer = Signer.generate()
    svc, strict = V.new_service(spark, "test-revoke"), V.new_service(spark, "test-strict")
    V.admit_upload_batch(svc, raw, None, batch_id=1)
    V.admit_upload_batch(strict, raw, tans, batch_id=1)
    assert len(_texts(svc)) == 7
    got = revocation.revoke_unverified(svc, raw, tans, 1, D + 2 * DAY, signer, "salt").collect()
    assert {(r.key_data, r.upload_id, r.published) for r in got} == {
        (key_text(1), 1, True), (key_text(2), 1, True), (key_text(7), 4, True)}
    assert _texts(svc) == _texts(strict) == sorted(map(key_text, (3, 4, 5, 6)))
    assert {r.key_data for r in svc.visited.read().collect()} == set(_texts(strict))

    (path,) = _archives(svc)
    with zipfile.ZipFile(io.BytesIO(open(path, "rb").read())) as z:
        export, signature = z.read("export.bin"), z.read("export.sig")
    assert signer.verifier().verify(export, proto.parse_signature(signature))
    assert proto.split_export(export)[1] == []
    (part,) = proto.split_export(export, proto.REVISED_KEYS)[1]
    revised, numbers = proto.decode_keys(*part)
    assert set(revised) == {f"testkey-{n:08d}".encode() for n in (1, 2, 7)}
    for name, value in {"report_type": 5, "rolling_start_number": (day_of(D) - 2) * 144, "rolling_period": 144}.items():
        assert numbers[name].tolist() == [value] * 3


def test_rerun_after_a_failure_ends_the_same_way(spark, batch, monkeypatch):
    raw, tans = batch
    svc = V.new_service(spark, "test-revoke-rerun")
    V.admit_upload_batch(svc, raw, None, batch_id=1)
    run = lambda: sorted(revocation.revoke_unverified(svc, raw, tans, 1, NOON + DAY, Signer.generate(), "salt").collect())
    with monkeypatch.context() as patch:
        def fail_at_store(table, keys, withdraw=revocation.withdraw):
            if table is svc.store:
                raise OSError("made to fail for the test")
            withdraw(table, keys)
        patch.setattr(revocation, "withdraw", fail_at_store)
        with pytest.raises(OSError):
            run()
    first = run()
    assert len(first) == 3 and _texts(svc) == sorted(map(key_text, (3, 4, 5, 6)))
    # A withdrawn key that a verified upload brings later stays stored, even if the job runs again.
    V.admit_upload_batch(svc, uploads_df(spark, [_upload(9, [1], "TAN000000001")]), tans, batch_id=2)
    assert run() == first and len(_archives(svc)) == 1
    assert key_text(1) in _texts(svc)


def test_nothing_published_means_no_archive(spark, batch):
    raw, tans = batch
    svc = V.new_service(spark, "test-revoke-early")
    V.admit_upload_batch(svc, raw, None, batch_id=1)
    got = revocation.revoke_unverified(svc, raw, tans, 1, NOON, Signer.generate(), "salt").collect()
    assert [r.published for r in got] == [False] * 3 and _archives(svc) == []


def test_tables_keep_what_the_check_admits(spark, sf0001):
    raw = load(spark, sf0001, "upload_requests").filter(F.col("kind").isin("v1", "v2"))
    tans = load(spark, sf0001, "accepted_tans")
    services = [V.import_tables(V.new_service(spark, "test-revoke-tables"), sf0001, device=False) for _ in range(2)]
    V.admit_upload_batch(services[0], raw, None, batch_id=1)
    V.admit_upload_batch(services[1], raw, tans, batch_id=1)
    assert _texts(services[0]) != _texts(services[1])
    revocation.revoke_unverified(services[0], raw, tans, 1, revocation.REVOKE_NOW_MS, Signer.generate(), "salt")
    assert _texts(services[0]) == _texts(services[1])
