"""Store writes are idempotent; archives round-trip, verify and catch tampering."""

from __future__ import annotations

import base64
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import D, DAY, HOUR, body, day_of, key, key_text, padded_keys, token, upload_row, uploads_df
from tekflow.functions import proto
from tekflow.functions.signing import Signer, content_hash_b64
from tekflow.operators import archive as X
from tekflow.plans import publishing, service as V
from tekflow.sources import archives as AR
from tekflow.sources.tables import load


def _batch(spark):
    now = D + 12 * HOUR
    rows = []
    for u in range(4):
        real = [key(u * 100 + j, day_of(D) - 1 - j, visited=["IT", "it", "IT"]) for j in range(3)]
        rows.append(upload_row(u, now + u, "v1", token(now, jti=f"id-{u}"), body(padded_keys(real, day_of(D) - 1), day_of(D) * 144)))
    # A client retry: same token, same body, a later id.
    rows.append(upload_row(10, now + 10, "v1", rows[0][5], rows[0][6]))
    # A landed copy of one row.
    rows.append(rows[1])
    tans = spark.createDataFrame([("TAN000000001", 0)], "tan string, issued_ms bigint")
    return uploads_df(spark, rows), tans


def test_admit_batch_is_idempotent(spark):
    svc = V.new_service(spark, "test-admit")
    raw, tans = _batch(spark)
    first = V.admit_upload_batch(svc, raw, tans)
    assert first.count() == 12  # 4 uploads x 3 real keys; the retry is a replay
    assert first.select("key_data").distinct().count() == 12
    seqs = [r.seq for r in first.orderBy("seq").collect()]
    assert len(set(seqs)) == 12
    ledger_before = svc.ledger.read().count()
    outcomes_before = sorted(tuple(r) for r in svc.outcomes.read().collect())
    again = V.admit_upload_batch(svc, raw, tans)
    assert again.count() == 0
    assert svc.store.read().count() == 12
    assert svc.ledger.read().count() == ledger_before == 4
    assert sorted(tuple(r) for r in svc.outcomes.read().collect()) == outcomes_before
    bridge = svc.visited.read()
    assert bridge.count() == 12 * 3  # 'IT', 'it' and the origin 'ES'
    assert bridge.select("country").distinct().count() == 3


def test_insert_first_copy_wins_and_text_equality(spark):
    svc = V.new_service(spark, "test-insert")
    svc.store.rewrite(spark.createDataFrame([], V.STORE_SCHEMA))
    text = base64.b64encode(b"0123456789abcdef").decode()
    cands = spark.createDataFrame(
        [(text, 2, 5, 0, 19000 * 144, 144, 3), (text, 1, 5, 1, 19000 * 144, 144, 4),
         (text.replace("=", "") + "==", 3, 6, 0, 19000 * 144, 144, 5)],
        "key_data string, upload_id long, upload_ms long, position int, rolling_start_number int, rolling_period int, "
        "transmission_risk_level int").withColumns({
            "country_origin": F.lit("ES"), "report_type": F.lit(1), "days_since_onset": F.lit(0).cast("long"),
            "efgs_sharing": F.lit(False), "visited_countries": F.array(F.lit("ES"))})
    out = {r.transmission_risk_level for r in V.insert_new_keys(svc, cands, batch_id=7).collect()}
    assert out == {4}  # (upload_ms 5, upload_id 1) is first; the other spelling is the same text here


def test_backfill_restart_lands_each_row_once(spark, sf0001):
    svc = V.new_service(spark, "test-backfill")
    ek, kv = load(spark, sf0001, "exposed_keys"), load(spark, sf0001, "key_visits")
    V.backfill_store(svc, ek, kv, chunk_ms=3 * 86_400_000)
    V.backfill_store(svc, ek, kv, chunk_ms=3 * 86_400_000)  # a restart after completion redoes nothing
    store = svc.store.read()
    assert store.count() == ek.count()
    assert store.select("seq").distinct().count() == ek.count()


def test_proto_key_bytes_by_hand():
    data = bytes(range(16))
    got = proto.key_v2(data, rsn=2_848_032, rp=144, report_type=1, days_since_onset=-3)
    want = (b"\x0a\x10" + data + b"\x18" + bytes([0xA0, 0xEA, 0xAD, 0x01]) + b"\x20" + bytes([0x90, 0x01])
            + b"\x28\x01" + b"\x30\x05")
    assert got == want
    assert proto.varint(-1) == b"\xff" * 9 + b"\x01"


def test_archive_round_trip_and_tamper(spark, sf0001):
    signer = Signer.generate()
    keys = publishing.store_keys(spark, sf0001)
    bodies = X.export_bundle_archives(keys, "salt-a", "release_ms")
    signed = X.sign_archives(bodies, signer).collect()
    out = tempfile.mkdtemp(prefix="archives-")
    for r in signed:
        with open(os.path.join(out, f"b{r.release_ms}.zip"), "wb") as f:
            f.write(r.archive)
    rows = AR.read_archives(spark, out, signer.verifier())
    assert rows.filter(~F.col("signature_ok")).count() == 0
    got = sorted(r.key_data for r in rows.collect())
    assert got == sorted(r.key_data for r in keys.collect())
    victim = os.path.join(out, f"b{signed[0].release_ms}.zip")
    entries = proto.unzip(open(victim, "rb").read())
    body = bytearray(entries[0][1])
    body[-1] ^= 0x01
    with open(victim, "wb") as f:
        f.write(proto.zip_entries([("export.bin", bytes(body)), entries[1]]))
    bad = AR.read_archives(spark, out, signer.verifier()).filter(F.col("path").endswith(os.path.basename(victim)))
    assert bad.filter(F.col("signature_ok")).count() == 0
    with open(os.path.join(out, "junk.zip"), "wb") as f:
        f.write(b"not a zip")
    junk = AR.read_archives(spark, out, signer.verifier()).filter(F.col("path").endswith("junk.zip")).collect()
    assert len(junk) == 1 and junk[0].key_data is None and junk[0].signature_ok is False


def test_shuffle_depends_on_salt_only(spark, sf0001):
    keys = publishing.store_keys(spark, sf0001).select("release_ms", "exposed_id", "key_data")
    a = {r.exposed_id: r.position for r in X.shuffle_keys(keys, ["release_ms"], "one").collect()}
    a2 = {r.exposed_id: r.position for r in X.shuffle_keys(keys.repartition(3), ["release_ms"], "one").collect()}
    b = {r.exposed_id: r.position for r in X.shuffle_keys(keys, ["release_ms"], "two").collect()}
    assert a == a2
    assert a != b
    sizes = {r.release_ms: r.n for r in keys.groupBy("release_ms").agg(F.count("*").alias("n")).collect()}
    pos = X.shuffle_keys(keys, ["release_ms"], "one").groupBy("release_ms").agg(
        F.sort_array(F.collect_list("position")).alias("p")).collect()
    assert all(list(r.p) == list(range(1, sizes[r.release_ms] + 1)) for r in pos)


def test_archive_encoded_in_ranges_is_the_same_single_archive(spark, sf0001):
    keys = publishing.store_keys(spark, sf0001)
    small = V.DEFAULT.with_(keys_per_encoding_task=7)
    bodies = {r.release_ms: bytes(r.export_bin) for r in X.export_bundle_archives(keys, "salt", "release_ms").collect()}
    parts = X.export_bundle_archives(keys, "salt", "release_ms", s=small).collect()
    assert len(parts) == len(bodies) == keys.select("release_ms").distinct().count()
    assert all(bytes(r.export_bin) == bodies[r.release_ms] for r in parts)


def test_purge_over_a_base_store(spark, sf0001):
    svc = V.import_tables(V.new_service(spark, "test-purge-base"), sf0001, device=False)
    now = 1_709_251_200_000
    report = {r.table_name: (r.removed, r.remaining) for r in V.purge_service(svc, now).collect()}
    ek = load(spark, sf0001, "exposed_keys")
    kept = ek.filter(F.col("received_at_ms") >= now - 14 * 86_400_000)
    assert report["exposed_keys"] == (ek.count() - kept.count(), kept.count())
    assert svc.store_rows().count() == kept.count()
    kv = load(spark, sf0001, "key_visits")
    assert report["key_visits"][1] == kv.join(kept.select("exposed_id"), "exposed_id", "left_semi").count()
    again = {r.table_name: r.removed for r in V.purge_service(svc, now).collect()}
    assert again == {"exposed_keys": 0, "key_visits": 0, "token_ledger": 0}


def test_a_batch_and_a_purge_at_the_same_time(spark):
    """Keys and token ids that the purge frees count anew for a batch stored before it ends; nothing of the batch is lost."""
    svc = V.new_service(spark, "test-purge-meanwhile")
    raw, tans = _batch(spark)
    V.admit_upload_batch(svc, raw, tans, batch_id=1)
    fresh = V.admit_upload_batch(svc, uploads_df(spark, [_upload_at(20, D + 14 * DAY, "young", [10, 11, 12])]), tans, batch_id=2)
    now = D + 15 * DAY
    purges = V.start_purge(svc, now)
    assert V.start_purge(svc, now + 60_000) is None and V.purge_service(svc, now).isEmpty()
    assert svc.store_rows().count() == fresh.count() == 3
    # An old token id and old key texts come back, made up for the test, with one text that is still stored.
    again = V.admit_upload_batch(svc, uploads_df(spark, [_upload_at(21, now, "id-0", [0, 1, 12, 300])]), tans, batch_id=3)
    assert sorted(r.key_data for r in again.collect()) == sorted(map(key_text, (0, 1, 300)))
    V.finish_purge(svc, now, purges)
    rows = svc.store.read().groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in rows} == {2: 3, 3: 3}
    assert {r.batch_id for r in svc.visited.read().select("batch_id").distinct().collect()} == {2, 3}
    assert sorted(r.jti for r in svc.ledger.read().collect()) == ["id-0", "young"]
    assert {r.removed for r in V.purge_service(svc, now).collect()} == {0}


def _upload_at(upload_id, at, jti, numbers):
    keys = [key(n, day_of(at) - 1) for n in numbers]
    return upload_row(upload_id, at, "v1", token(at, jti=jti), body(padded_keys(keys, day_of(at) - 1), day_of(at) * 144))


def test_purge_leaves_other_partitions_and_a_late_one_gives_up(spark, tmp_path):
    table = V.ManagedTable(spark, str(tmp_path / "t"), "n bigint, part bigint", "part")
    table.rewrite(spark.range(100).selectExpr("id as n", "id div 25 as part"))
    files = lambda: set(table._newest()[1])
    before = files()
    first, second = (table.prepare_purge(lambda rows: rows.filter("n >= 30")) for _ in range(2))
    table.append(spark.createDataFrame([(7, None)], "n bigint, part bigint"))
    assert (first.removed, first.remaining) == (30, 70) and first.finish() and not second.finish()
    assert len(before & files()) == 2 and sorted(r.n for r in table.read().collect()) == [7, *range(30, 100)]


def test_small_inserts_do_not_shuffle_the_store(spark, sf0001, tmp_path):
    store = load(spark, sf0001, "exposed_keys")
    store.limit(5).select("key_data").union(spark.createDataFrame([("new",)], "key_data string")).write.parquet(str(tmp_path / "few"))
    fresh = V.S.not_stored(spark.read.parquet(str(tmp_path / "few")), store)
    assert [r.key_data for r in fresh.collect()] == ["new"]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    final = plan[: plan.index("Initial Plan")] if "Initial Plan" in plan else plan
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_damaged_archive_gives_a_row_and_never_stops_the_job():
    from tekflow.functions.signing import Signer
    from tekflow.sources.archives import decode_archive

    signer = Signer.generate()
    info = proto.signature_info("v1", "1", "x")
    body = proto.export_body(0, 7200, "es", info, [proto.key_v2(b"k" * 16, 10, 144, 1, 2)])
    data = proto.zip_entries([("export.bin", body), ("export.sig", proto.signature_list(info, signer.sign(body)))])
    # Every byte is altered in turn, made up for the test.
    for at in range(len(data)):
        assert decode_archive("p", data[:at] + bytes([data[at] ^ 255]) + data[at + 1 :], signer)
    # Damage to one inner archive, in its place in the outer one or before that, leaves the keys of the others.
    outer = proto.zip_entries([("a.zip", data), ("b.zip", data)])
    for at in range(200, len(outer) // 2 - 200):
        rows = decode_archive("p", outer[:at] + bytes([outer[at] ^ 255]) + outer[at + 1 :], signer)
        assert [r["key_data"] is not None for r in rows if r["entry"] == "b.zip"] == [True]
    far = proto.export_body(0, 7200, "es", info, [proto.key_v2(b"k" * 16, 1 << 40, 144, 1, 2)])
    for broken in (b"", b"no archive", data[:-30], proto.zip_entries([("export.bin", far)])):
        rows = decode_archive("p", proto.zip_entries([("a.zip", broken), ("b.zip", data)]), signer)
        assert [(r["entry"], r["key_data"] is not None) for r in rows] == [("a.zip", False), ("b.zip", True)]


def test_keys_read_back_by_columns():
    # Numbers at their limits; the last message has fields of other kinds, a repeated one and no key.
    rows = [(bytes(range(n)), n * 7, (-1) ** n * (2**31 - 1 - n), -n, (-3) ** n) for n in range(20)]
    odd = (proto.f_fixed64(9, 5) + proto.f_varint(3, 1) + proto.f_bytes(12, b"x" * 200) + proto.tag(10, proto.FIXED32) + b"abcd"
           + proto.f_varint(3, 2) + proto.f_varint(20, 2**63))
    info = proto.signature_info("v1", "1", "x")
    export = proto.export_body(1, 2, "es", info, [*(proto.key_v2(*r) for r in rows), odd])
    head, parts = proto.split_export(export, part_keys=8)
    assert head == {"start_s": 1, "end_s": 2, "region": "es"} and len(parts) == 3
    got = []
    for part in parts:
        keys, numbers = proto.decode_keys(*part)
        names = ("rolling_start_number", "rolling_period", "report_type", "days_since_onset", "transmission_risk_level")
        got += zip(keys, *(numbers[n].tolist() for n in names))
    assert got == [(*r, None) for r in rows] + [(None, 2, None, None, None, None)]
    # Too large, too small, cut short, without an end, and of an unknown kind.
    for broken in (proto.f_varint(3, 2**31), proto.f_varint(3, -(2**31) - 1), proto.f_bytes(1, b"key")[:-1], b"\x18" + b"\xff" * 12, b"\x0b"):
        with pytest.raises(ValueError):
            proto.decode_keys(broken, np.array([len(broken)], np.int32).tobytes())


def test_large_archive_is_decoded_in_parts(spark, tmp_path):
    signer = Signer.generate()
    info = proto.signature_info("v1", "1", "x")
    export = proto.export_body(0, 7200, "es", info, [proto.key_v2(b"%016d" % n, n, 144, 1, -n) for n in range(2500)])
    inner = proto.zip_entries([("export.bin", export), ("export.sig", proto.signature_list(info, signer.sign(export)))])
    (tmp_path / "plain one.zip").write_bytes(inner)
    (tmp_path / "outer.zip").write_bytes(proto.zip_entries([("a", inner), ("b", inner)]))
    # Spark would put the few rows of this test into one task.
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    rows = AR.read_archives(spark, str(tmp_path), signer.verifier(), part_keys=100).withColumn("task", F.spark_partition_id())
    spark.conf.set(merge, "false")
    found = rows.groupBy("path", "entry").agg(
        F.count("key_data").alias("n"), F.countDistinct("key_data", "rolling_start_number").alias("different"),
        F.bool_and("signature_ok").alias("ok"), F.sum(F.expr("rolling_start_number + days_since_onset")).alias("zero"),
        F.countDistinct("task").alias("tasks")).collect()
    spark.conf.set(merge, "true")
    assert sorted(r.entry for r in found) == ["", "a", "b"]
    assert {(r.n, r.different, r.ok, r.zero) for r in found} == {(2500, 2500, True, 0)}
    assert min(r.tasks for r in found) > 1


@pytest.mark.parametrize("version", ["day", "bundle"])
def test_no_row_holds_a_whole_archive_on_its_way_to_a_file(spark, tmp_path, version):
    """Three archives, two of them of many pieces and ranges, are the same as those made in one piece."""
    # The keys are made up for the test.
    keys = spark.range(3001).select(
        F.base64(F.unhex(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 32))).alias("key_data"),
        F.when(F.col("id") == 3000, 2_848_320).otherwise(2_848_032 + 144 * (F.col("id") % 2)).cast("int").alias("rolling_start_number"),
        F.lit(144).alias("rolling_period"), F.lit(3).alias("transmission_risk_level"), F.lit(1).alias("report_type"),
        F.lit(2).cast("long").alias("days_since_onset"))
    keys = keys.withColumn("key_day", F.floor(F.col("rolling_start_number") / 144).cast("int"))
    few, signer = V.DEFAULT.with_(keys_per_encoding_task=400), Signer.generate()
    if version == "day":
        export = lambda s, **how: X.export_day_archives(keys, "salt", s, **how)
    else:
        export = lambda s, **how: X.export_bundle_archives(keys.withColumn("key_day", F.col("key_day").cast("long")), "salt", "key_day", s, **how)
    whole = {r.key_day: r for r in export(V.DEFAULT).collect()}
    signed = X.sign_archives(export(few, in_pieces=True), signer)
    assert signed.agg(F.max(F.length("archive"))).first()[0] <= AR.PIECE_BYTES < len(whole[19778].export_bin)
    named = signed.withColumn("name", F.concat(F.col("key_day").cast("string"), F.lit("/export.zip"))).drop("public_key_hash")
    written = AR.write_files(named, str(tmp_path), "name", "archive").collect()
    assert {r.key_day: r.n_keys for r in written} == {19778: 1500, 19779: 1500, 19780: 1}
    for r in written:
        data = open(r.path, "rb").read()
        body, signature = (content for _, content in proto.unzip(data))
        assert body == bytes(whole[r.key_day].export_bin) and (r.start_s, r.end_s) == (whole[r.key_day].start_s, whole[r.key_day].end_s)
        assert signer.verify(body, proto.parse_signature(signature)) and r.content_hash == content_hash_b64(data)


def test_an_admitted_batch_carries_no_token_texts(spark):
    """They would be written and shuffled with every step; only the quarantined uploads keep theirs."""
    svc = V.new_service(spark, "test-no-token-texts")
    rows = [upload_row(1, D + HOUR, "v1", token(D + HOUR), "{}"), upload_row(2, D + HOUR, "device", None, "{}")]
    judged = V._judge_batch(svc, uploads_df(spark, rows), None, 1)
    assert {r.upload_id: r.token for r in judged.collect()} == {1: "", 2: None}
    assert {r.upload_id: r.token for r in svc.quarantine.read().collect()} == {1: rows[0][5], 2: None}
