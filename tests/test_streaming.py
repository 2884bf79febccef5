"""Streams equal their batch jobs, across a stop and restart."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from builders import D, HOUR, MIN, body, day_of, key, padded_keys, token, upload_row, uploads_df
from tekflow.operators import admission as A
from tekflow.plans import service as V
from tekflow.sources import uploads as U
from tekflow.streaming import jobs as J


def _rows():
    rows = []
    base = D + 10 * HOUR
    for u in range(9):
        now = base + u * 30 * MIN
        real = [key(u * 100 + j, day_of(D) - 1 - j) for j in range(2)]
        rows.append(upload_row(u, now, "v1", token(now, jti=f"jti-{u % 6}"), body(padded_keys(real, day_of(D) - 1), day_of(D) * 144)))
    return rows


def _write_parts(spark, rows, folder, parts):
    """Write the given row groups as separate files, in order (input made up for the test)."""
    for i, group in enumerate(parts):
        uploads_df(spark, [rows[k] for k in group]).coalesce(1).write.mode("append").parquet(
            os.path.join(folder, f"part{i}"))


def test_stream_ingest_restart_equals_batch(spark):
    rows = _rows()
    tans = spark.createDataFrame([("TAN000000001", 0)], "tan string, issued_ms bigint")
    src = tempfile.mkdtemp(prefix="uploads-")
    svc = V.new_service(spark, "test-stream-ingest")
    svc.store.rewrite(spark.createDataFrame([], V.STORE_SCHEMA))
    ckpt = os.path.join(svc.root, "_ck")

    def run():
        stream = spark.readStream.schema(uploads_df(spark, rows).schema).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", 1).parquet(src)
        J.stream_ingest(svc, stream, tans, ckpt).awaitTermination()

    # Upload 8 arrives late, with the second file.
    _write_parts(spark, rows, src, [[0, 1, 2, 3], [4, 5, 6, 7]])
    run()
    _write_parts(spark, rows, src, [[], [], [8]])
    run()
    streamed = svc.store.read()
    batch_svc = V.new_service(spark, "test-batch-ingest")
    batch_svc.store.rewrite(spark.createDataFrame([], V.STORE_SCHEMA))
    batch = V.admit_upload_batch(batch_svc, uploads_df(spark, rows), tans)
    assert sorted(r.key_data for r in streamed.collect()) == sorted(r.key_data for r in batch.collect())
    assert streamed.select("key_data").distinct().count() == streamed.count()


def test_an_upload_landed_again_keeps_its_outcome(spark):
    rows = _rows()
    tans = spark.createDataFrame([("TAN000000001", 0)], "tan string, issued_ms bigint")
    src, svc = tempfile.mkdtemp(prefix="uploads-"), V.new_service(spark, "test-landed-again")
    _write_parts(spark, rows, src, [[0, 1], [2, 0], [1]])
    stream = spark.readStream.schema(uploads_df(spark, rows).schema).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(src)
    J.stream_ingest(svc, stream, tans, os.path.join(svc.root, "_ck")).awaitTermination()
    assert sorted((r.upload_id, r.status) for r in svc.outcomes.read().collect()) == [(0, 200), (1, 200), (2, 200)]


def test_stream_redeem_out_of_order_equals_event_time_order(spark):
    rows = _rows()
    src = tempfile.mkdtemp(prefix="uploads-")
    # Later uses of some ids arrive first.
    _write_parts(spark, rows, src, [[6, 7, 8], [0, 1, 2], [3, 4, 5]])
    out = tempfile.mkdtemp(prefix="redeem-")
    ledger = spark.createDataFrame([("jti-5", D)], "jti string, received_at_ms bigint")
    stream = spark.readStream.schema(uploads_df(spark, rows).schema).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(src)
    J.stream_redeem_tokens(spark, stream, ledger, os.path.join(out, "log"), os.path.join(out, "ck")).awaitTermination()
    got = {r.upload_id: r.first_use for r in J.redemption_result(spark, os.path.join(out, "log")).collect()}
    checked = A.check_token_lifetime(U.extract_claims(uploads_df(spark, rows)))
    want = {r.upload_id: r.redeemed for r in A.redeem_tokens(
        checked, ledger.withColumn("batch_id", F.lit(None).cast("long")), eligible=F.col("lifetime_ok")).collect()}
    assert got == want
    assert sum(got.values()) == 5  # six ids, one already in the ledger


def test_no_token_use_is_lost_however_late(spark):
    """Uses of three ids over two months in random order, some landed twice, and a restart half way."""
    import random

    random.seed(8)
    times = [D + HOUR + random.randrange(60 * 24) * HOUR for _ in range(60)] + [D + 50 * 24 * HOUR, D + HOUR]
    rows = [upload_row(u, at, "v1", token(at, jti=f"jti-{u % 3}"), "{}") for u, at in enumerate(times)]
    order = list(range(len(rows)))
    random.shuffle(order)
    src, out = tempfile.mkdtemp(prefix="uploads-"), tempfile.mkdtemp(prefix="redeem-")
    ledger = spark.createDataFrame([("jti-1", D + 5 * HOUR)], "jti string, received_at_ms bigint")

    def run():
        stream = spark.readStream.schema(uploads_df(spark, rows).schema).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", 1).parquet(src)
        J.stream_redeem_tokens(spark, stream, ledger, os.path.join(out, "log"), os.path.join(out, "ck")).awaitTermination()

    _write_parts(spark, rows, src, [order[:20], order[15:40]])
    run()
    _write_parts(spark, rows, src, [[], [], order[40:], order[:5]])
    run()
    got = {r.upload_id: r.first_use for r in J.redemption_result(spark, os.path.join(out, "log")).collect()}
    checked = A.check_token_lifetime(U.extract_claims(uploads_df(spark, rows)))
    want = {r.upload_id: r.redeemed for r in A.redeem_over_time(checked, ledger, F.col("lifetime_ok")).collect()}
    assert got == want and len(got) == len(rows)


def test_table_kept_as_a_folder_publishes_every_due_key(spark, sf0001, tmp_path):
    """Each file is a micro-batch: keys of a bucket that an earlier batch closed must still come out."""
    from tekflow.functions.signing import Signer
    from tekflow.operators import retrieval as R
    from tekflow.sources.tables import load
    from tekflow.streaming import jobs

    keys = load(spark, sf0001, "exposed_keys")
    keys.repartition(2, "exposed_id").write.parquet(str(tmp_path / "exposed_keys.parquet"))
    stream = jobs.table_stream(spark, str(tmp_path), "exposed_keys", max_files=1)
    root = str(tmp_path / "out")
    jobs.stage_keys(spark, stream, root, str(tmp_path / "checkpoint")).awaitTermination()
    signer, middle = Signer.generate(), R.with_release(keys).agg(F.percentile("release_ms", 0.5).cast("long")).first()[0]
    jobs.close_buckets(spark, root, middle, signer, "salt")
    due = R.with_release(keys).filter(F.col("release_ms") <= middle - middle % 7_200_000).count()
    assert 0 < jobs.published_keys(spark, root).count() == due < keys.count()
    # No key arrives any more: the schedule alone closes the other buckets, once.
    for _ in range(2):
        jobs.close_buckets(spark, root, 1 << 41, signer, "salt")
        assert jobs.published_keys(spark, root).count() == keys.count()


def test_a_token_is_decoded_once(spark):
    """Every later rule reads the decoded claims instead of decoding the token anew."""
    ledger = spark.createDataFrame([], "jti string, received_at_ms bigint")
    plan = J.redemption_uses(uploads_df(spark, _rows()), ledger)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("parse_?json", plan, re.IGNORECASE)) == 1
