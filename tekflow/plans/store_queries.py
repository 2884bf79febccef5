"""Store jobs over the table folder: each imports the current state into a
fresh managed location under the shared folder, runs the job there and
returns its result.  The given tables are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tekflow.config import DEFAULT, Settings
from tekflow.functions.timeutil import release_ms
from tekflow.operators import admission as A
from tekflow.operators import privacy as P
from tekflow.operators import rules as R
from tekflow.operators.retrieval import with_release
from tekflow.plans import service as V
from tekflow.plans.uploads import judged, ledger_of
from tekflow.sources.managed import ManagedTable
from tekflow.sources import uploads as U
from tekflow.sources.tables import SCHEMAS, load, read_keys
from tekflow.session import materialize, run_folder

PURGE_NOW_MS = 1_709_251_200_000
DELAYED_RECEIVED_AT_MS = 1_709_300_000_000
REBUILD_NOW_MS = 1_709_899_200_000


def _service(spark: SparkSession, folder: str, job: str, s: Settings = DEFAULT, **which) -> V.KeyService:
    return V.import_tables(V.new_service(spark, job, s), folder, **which)


def _candidates(spark: SparkSession, folder: str, s: Settings) -> DataFrame:
    ok = A.accepted_uploads(judged(spark, folder, s)).filter(~F.col("malformed"))
    return R.ingest(ok, s)


def insert_new_keys(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    svc = _service(spark, folder, "insert-new-keys", s, ledger=False, device=False)
    return V.insert_new_keys(svc, _candidates(spark, folder, s), batch_id=1)


def insert_keys_delayed(spark: SparkSession, folder: str, received_at: int | None = DELAYED_RECEIVED_AT_MS,
                        s: Settings = DEFAULT) -> DataFrame:
    svc = _service(spark, folder, "insert-keys-delayed", s, ledger=False, device=False)
    return V.insert_new_keys(svc, _candidates(spark, folder, s), batch_id=1, received_at=received_at)


def insert_visited(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    svc = _service(spark, folder, "insert-visited", s, ledger=False, device=False)
    V.insert_new_keys(svc, _candidates(spark, folder, s), batch_id=1)
    return svc.visited.read().filter(F.col("batch_id") == 1).select("seq", "key_data", "country")


def insert_device_keys(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    svc = _service(spark, folder, "insert-device-keys", s, store=False, ledger=False)
    ok = judged(spark, folder, s).filter((F.col("status") == 200) & ~F.col("malformed"))
    return V.insert_device_keys(svc, R.ingest_device(ok, s), batch_id=1)


def admit_upload_batch(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    svc = _service(spark, folder, "admit-upload-batch", s, device=False)
    return V.admit_upload_batch(svc, load(spark, folder, "upload_requests"), load(spark, folder, "accepted_tans"))


def audit_store(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    """Admit the first uploads, then list the faults of the store and its visits that would reach clients."""
    svc = _service(spark, folder, "audit-store", s, device=False)
    V.admit_upload_batch(svc, load(spark, folder, "upload_requests"), load(spark, folder, "accepted_tans"))
    visits = load(spark, folder, "key_visits").select(F.col("exposed_id").alias("seq"), "country")
    return V.S.store_faults(svc.store_rows(), visits.unionByName(svc.visited.read().select("seq", "country")), s)


def linkable_uploads(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    """Admit the first uploads, then count for each how many of its keys their release gives away as one person's."""
    svc = _service(spark, folder, "linkable-uploads", s, device=False)
    uploads = load(spark, folder, "upload_requests")
    appended = V.admit_upload_batch(svc, uploads, load(spark, folder, "accepted_tans"), batch_id=1)
    mine = appended.join(V.stored_copies(svc, V.accepted_uploads(svc, uploads, 1)), "key_data")
    written = lambda c: c.isNotNull() & (c != "")
    mine = mine.withColumn("visited_countries", F.filter("visited_countries", written))
    # Only keys of the same release buckets can hide the new ones; the others' visits needn't be gathered.
    near = with_release(load(spark, folder, "exposed_keys"), s).join(mine.select("release_ms").distinct(), "release_ms", "left_semi")
    visits = load(spark, folder, "key_visits").join(near.select("exposed_id"), "exposed_id", "left_semi")
    others = V.S.backfill_records(near, visits, s).withColumn("upload_id", F.lit(None).cast("long"))
    return P.linkable_uploads(mine.unionByName(others))


def admit_next_day_batch(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    svc = _service(spark, folder, "admit-next-day-batch", s, device=False)
    return V.admit_next_day_batch(svc, load(spark, folder, "upload_requests"))


def admit_device_batch(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    svc = _service(spark, folder, "admit-device-batch", s, store=False)
    return V.admit_device_batch(svc, load(spark, folder, "upload_requests"))


def backfill_store(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    svc = V.new_service(spark, "backfill-store", s)
    V.backfill_store(svc, load(spark, folder, "exposed_keys"), load(spark, folder, "key_visits"))
    return svc.store.read().drop("batch_id").select(*V.S.STORE_COLUMNS)


def rebuild_store(spark: SparkSession, folder: str, now: int = REBUILD_NOW_MS, s: Settings = DEFAULT) -> DataFrame:
    """Replay every upload up to ``now`` on top of the given store and ledger, whatever order they landed in."""
    uploads = load(spark, folder, "upload_requests").filter(F.col("upload_ms") <= now)
    uploads = materialize(U.parse_uploads(uploads), "parsed-uploads")
    every = A.judge_uploads(uploads, ledger_of(spark, folder), load(spark, folder, "accepted_tans"), s, forget=True)
    accepted = A.accepted_uploads(every).filter(~F.col("malformed"))
    columns = [*R.INGESTED_COLUMNS]
    kept = R.ingest(accepted, s).select(*columns).unionByName(R.ingest_next_day(accepted, s).select(*columns))
    return V.S.rebuild(read_keys(load(spark, folder, "exposed_keys"), load(spark, folder, "key_visits")), kept, now, s)


def raw_tables(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> tuple[ManagedTable, ManagedTable, ManagedTable]:
    """Managed copies of exposed_keys (by release bucket), key_visits and token_ledger, layout unchanged."""
    root = run_folder(spark, "retention")
    keys = ManagedTable(spark, f"{root}/exposed_keys", SCHEMAS["exposed_keys"] + ", release_ms bigint", "release_ms")
    visits = ManagedTable(spark, f"{root}/key_visits", SCHEMAS["key_visits"])
    ledger = ManagedTable(spark, f"{root}/token_ledger", SCHEMAS["token_ledger"])
    keys.rewrite(load(spark, folder, "exposed_keys").withColumn(
        "release_ms", release_ms("expiry_ms", "received_at_ms", s.bucket_ms)))
    visits.rewrite(load(spark, folder, "key_visits"))
    ledger.rewrite(load(spark, folder, "token_ledger"))
    return keys, visits, ledger


def purge_retention(spark: SparkSession, folder: str, now: int = PURGE_NOW_MS, s: Settings = DEFAULT) -> DataFrame:
    keys, visits, ledger = raw_tables(spark, folder, s)
    return V.purge_retention(keys, visits, ledger, now, "exposed_id", s)


def purge_keys(spark: SparkSession, folder: str, now: int = PURGE_NOW_MS, s: Settings = DEFAULT) -> DataFrame:
    keys, visits, ledger = raw_tables(spark, folder, s)
    V.purge_retention(keys, visits, ledger, now, "exposed_id", s)
    cols = [c.split(" ")[0] for c in SCHEMAS["exposed_keys"].split(", ")]
    return keys.read().select(*cols)


def purge_tokens(spark: SparkSession, folder: str, now: int = PURGE_NOW_MS, s: Settings = DEFAULT) -> DataFrame:
    ledger = ManagedTable(spark, f"{run_folder(spark, 'purge-tokens')}/token_ledger", SCHEMAS["token_ledger"])
    ledger.rewrite(load(spark, folder, "token_ledger"))
    ledger.prepare_purge(lambda rows: V.S.purge_tokens(rows, now, s.ledger_retention_ms)).finish()
    return ledger.read()


def cascade_visited(spark: SparkSession, folder: str) -> DataFrame:
    visits = ManagedTable(spark, f"{run_folder(spark, 'cascade-visited')}/key_visits", SCHEMAS["key_visits"])
    visits.rewrite(load(spark, folder, "key_visits"))
    visits.prepare_purge(lambda rows: V.S.cascade_visited(rows, load(spark, folder, "exposed_keys"))).finish()
    return visits.read()


def purge_during_ingest(spark: SparkSession, folder: str, now: int = PURGE_NOW_MS, s: Settings = DEFAULT) -> DataFrame:
    """Store an upload batch while the retention purge is under way: every key stored in the end, and whether the batch brought it."""
    svc = _service(spark, folder, "purge-during-ingest", s, device=False)
    purges = V.start_purge(svc, now)
    V.admit_upload_batch(svc, load(spark, folder, "upload_requests"), load(spark, folder, "accepted_tans"))
    V.finish_purge(svc, now, purges)
    return svc.store_rows().select("key_data", F.col("batch_id").isNotNull().alias("appended"), "rolling_start_number",
                                   "rolling_period", "received_at_ms", "expiry_ms")


def redeem_tokens(spark: SparkSession, folder: str, s: Settings = DEFAULT, batch_id: int = 1) -> DataFrame:
    """Redeem every lifetime-valid token of the table; spent ids are appended to a managed ledger."""
    from tekflow.plans.uploads import redeem_tokens_result

    svc = _service(spark, folder, "redeem-tokens", s, store=False, device=False)
    result = svc.materialize(redeem_tokens_result(spark, folder, s, svc.ledger.read(), batch_id), "redeemed")
    svc.ledger.overwrite_partitions(A.spent_ledger_rows(result, batch_id))
    return result.select("upload_id", "jti", "redeemed")
