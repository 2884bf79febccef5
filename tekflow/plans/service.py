"""The key service's managed tables and the jobs that write them.

``KeyService`` names the tables under one root folder.  Jobs that change
them follow one pattern so that a rerun after a failure is harmless:

* every batch has a ``batch_id`` (by default a fingerprint of its upload
  ids), and side outputs of a batch (ledger rows, outcomes, grants,
  quarantined bodies, bridge rows) live in that batch's partition, which a
  rerun overwrites rather than duplicates;
* new store rows are materialized before they are appended, and the anti
  join against the whole store makes a rerun append nothing;
* a purge announces its time before it starts, so that batches already ignore what it will drop,
  and replaces only the partitions that hold such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tekflow.config import DAY_MS, DEFAULT, HOUR_MS, Settings
from tekflow.functions.ordering import number_rows
from tekflow.functions.timeutil import floor_to
from tekflow.operators import admission as A
from tekflow.operators import rules as R
from tekflow.operators import store as S
from tekflow.sources import uploads as U
from tekflow.sources.managed import ManagedTable, Purge
from tekflow.sources.tables import SCHEMAS, load
from tekflow.session import materialize, run_folder

STORE_SCHEMA = (
    "seq bigint, key_data string, rolling_start_number int, rolling_period int, transmission_risk_level int, "
    "country_origin string, report_type int, days_since_onset bigint, efgs_sharing boolean, "
    "visited_countries array<string>, received_at_ms bigint, expiry_ms bigint, batch_id bigint, release_ms bigint"
)
VISITED_SCHEMA = "seq bigint, key_data string, country string, batch_id bigint"
LEDGER_SCHEMA = "jti string, received_at_ms bigint, batch_id bigint"
DEVICE_SCHEMA = (
    "exposed_id bigint, device_name string, key_data string, rolling_start_number bigint, rolling_period bigint, "
    "transmission_risk_level int, received_at_ms bigint, batch_id bigint"
)
OUTCOME_SCHEMA = "upload_id bigint, kind string, status int, reason string, kept_keys int, batch_id bigint"
GRANT_SCHEMA = (
    "upload_id bigint, jti string, sub string, scope string, delayed_key_date int, fake string, iat_s bigint, "
    "exp_s bigint, batch_id bigint"
)
PURGE_SCHEMA = "now_ms bigint, ended boolean"
REVOKED_SCHEMA = (
    "key_data string, rolling_start_number int, rolling_period int, days_since_onset bigint, upload_id bigint, "
    "release_ms bigint, batch_id bigint"
)
QUARANTINE_SCHEMA = SCHEMAS["upload_requests"] + ", batch_id bigint"

DEVICE_COLUMNS = ["exposed_id", "device_name", "key_data", "rolling_start_number", "rolling_period",
                  "transmission_risk_level", "received_at_ms"]


class KeyService:
    """The service's tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, s: Settings = DEFAULT):
        self.spark, self.root, self.s = spark, root.rstrip("/"), s

        def t(name: str, schema: str, parts: str | None = None) -> ManagedTable:
            return ManagedTable(spark, f"{self.root}/{name}", schema, parts)

        self.store = t("keys", STORE_SCHEMA, "release_ms")
        self.visited = t("visited", VISITED_SCHEMA, "batch_id")
        self.ledger = t("ledger", LEDGER_SCHEMA, "batch_id")
        self.device = t("device_keys", DEVICE_SCHEMA, "batch_id")
        self.outcomes = t("outcomes", OUTCOME_SCHEMA, "batch_id")
        self.grants = t("grants", GRANT_SCHEMA, "batch_id")
        self.quarantine = t("quarantine", QUARANTINE_SCHEMA, "batch_id")
        self.revoked = t("revoked", REVOKED_SCHEMA, "batch_id")
        self.purges = t("purges", PURGE_SCHEMA)
        # Read-only snapshots that the managed store and bridge extend (see ``use_base_store``).
        self.base_store: DataFrame | None = None
        self.base_visited: DataFrame | None = None

    def store_rows(self) -> DataFrame:
        """Every stored key: the read-only base (if any) plus the managed table, without what a purge under way will drop."""
        own = self.store.read()
        rows = own if self.base_store is None else self.base_store.unionByName(own)
        return rows if self._purged_at() is None else S.purge_keys(rows, self._purged_at(), self.s.retention_ms)

    def ledger_rows(self) -> DataFrame:
        """Every spent token id, without those that a purge under way will forget."""
        now = self._purged_at()
        return self.ledger.read() if now is None else S.purge_tokens(self.ledger.read(), now, self.s.ledger_retention_ms)

    def _purged_at(self) -> int | None:
        return self.purges.read().agg(F.max("now_ms")).first()[0]

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under the shared folder and read it back, cutting its lineage."""
        return materialize(df, name)


def new_service(spark: SparkSession, job: str, s: Settings = DEFAULT) -> KeyService:
    """A service rooted in a fresh folder under the cluster's shared folder."""
    return KeyService(spark, run_folder(spark, job), s)


# ---------------------------------------------------------------- importing existing tables


def backfill_store(svc: KeyService, exposed_keys: DataFrame, key_visits: DataFrame, chunk_ms: int = 7 * DAY_MS) -> None:
    """Migrate a legacy key table and its bridge into ``svc.store``, one release-time chunk at a time.

    Each chunk overwrites exactly its own ``release_ms`` partitions and then
    leaves a marker; a restarted job skips marked chunks and redoes the rest,
    so every source row lands exactly once.  The bridge is folded into the
    ``visited_countries`` column and also written as bridge rows.
    """
    spark, s = svc.spark, svc.s
    g = F.greatest("expiry_ms", "received_at_ms")
    lo, hi = exposed_keys.select(F.min(g), F.max(g)).first()
    if lo is None:
        svc.store.rewrite(spark.createDataFrame([], STORE_SCHEMA))
        return
    first = lo - lo % chunk_ms
    done = _markers(svc, "backfill")
    start = first
    while start <= hi:
        end = start + chunk_ms
        if start not in done:
            part = exposed_keys.filter((F.col("expiry_ms") >= start) | (F.col("received_at_ms") >= start)).filter(
                (F.col("expiry_ms") < end) & (F.col("received_at_ms") < end))
            rec = S.backfill_records(part, key_visits, s).withColumn("batch_id", F.lit(None).cast("long"))
            svc.store.overwrite_partitions(rec)
            _mark(svc, "backfill", start)
        start = end
    bridge = key_visits.join(exposed_keys.select("exposed_id", "key_data"), "exposed_id", "left").select(
        F.col("exposed_id").alias("seq"), "key_data", "country", F.lit(None).cast("long").alias("batch_id"))
    svc.visited.overwrite_partitions(bridge)


def _markers(svc: KeyService, job: str) -> set[int]:
    jvm = svc.spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{svc.root}/_progress/{job}")
    fs = p.getFileSystem(svc.spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    return {int(st.getPath().getName()) for st in fs.listStatus(p)}


def _mark(svc: KeyService, job: str, key: int) -> None:
    jvm = svc.spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{svc.root}/_progress/{job}/{key}")
    fs = p.getFileSystem(svc.spark._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def use_base_store(svc: KeyService, exposed_keys: DataFrame, key_visits: DataFrame) -> KeyService:
    """Serve an existing key table as the read-only base of ``svc``'s store, without copying it.

    New keys go to the managed table; reads see both.  A purge rewrites the
    survivors of both into the managed table and drops the base.
    """
    svc.base_store = S.backfill_records(exposed_keys, key_visits, svc.s).withColumn("batch_id", F.lit(None).cast("long"))
    svc.base_visited = key_visits.join(exposed_keys.select("exposed_id", "key_data"), "exposed_id", "left").select(
        F.col("exposed_id").alias("seq"), "key_data", "country", F.lit(None).cast("long").alias("batch_id"))
    if not svc.store.exists():
        svc.store.rewrite(svc.spark.createDataFrame([], STORE_SCHEMA))
    return svc


def import_tables(svc: KeyService, folder: str, store: bool = True, ledger: bool = True, device: bool = True) -> KeyService:
    """Attach the service's current state from the table folder to ``svc``.

    The key table is used in place as a read-only base; the (small) ledger
    and device store are copied into managed tables.
    """
    spark = svc.spark
    if store:
        use_base_store(svc, load(spark, folder, "exposed_keys"), load(spark, folder, "key_visits"))
    if ledger:
        svc.ledger.rewrite(load(spark, folder, "token_ledger").select(
            F.col("uuid").alias("jti"), "received_at_ms", F.lit(None).cast("long").alias("batch_id")))
    if device:
        svc.device.rewrite(load(spark, folder, "device_keys").withColumn("batch_id", F.lit(None).cast("long")))
    return svc


# ---------------------------------------------------------------- inserts


def batch_fingerprint(raw: DataFrame) -> int:
    """A batch id determined by the set of upload ids in the batch (one aggregate)."""
    row = raw.select(F.xxhash64("upload_id").alias("h")).distinct().agg(
        F.sum(F.col("h") % F.lit(1 << 40)).alias("s"), F.count(F.lit(1)).alias("n")).first()
    if row["n"] == 0:
        return 0
    return int((int(row["s"]) * 31 + int(row["n"])) % (1 << 62))


def _max_seq(table: DataFrame, col: str) -> int:
    v = table.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def insert_new_keys(svc: KeyService, candidates: DataFrame, batch_id: int, received_at: int | None = None,
                    min_received: int | None = None) -> DataFrame:
    """Append the candidates' new key texts to the store; return the appended rows.

    ``candidates`` are kept keys with upload_ms, upload_id and position.
    The earliest copy of each text wins; texts already stored are dropped.
    ``received_at`` replaces the bucket stamp when given (used unrounded);
    ``min_received`` raises arrival stamps to at least that instant, so that
    late uploads never land in a bucket that was already published.
    Bridge rows of this batch are rewritten from the store afterwards, so a
    rerun after a failure between the two writes repairs the bridge.
    """
    s = svc.s
    store = svc.store_rows()
    first = svc.materialize(S.first_arrival(candidates, "key_data", ["upload_ms", "upload_id", "position"]), "candidates")
    # Numbering reads its rows more than once; written here, they are compared with the store only once.
    fresh = svc.materialize(S.not_stored(first, store), "fresh-keys")
    fresh = S.stamp(fresh, s, received_at, min_received)
    fresh = S.assign_seq(fresh, _max_seq(store, "seq"))
    rows = fresh.select(*S.STORE_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
    appended = svc.materialize(rows, "new-keys")
    svc.store.append(appended)
    write_visited(svc, batch_id)
    return appended.select(*S.STORE_COLUMNS)


def write_visited(svc: KeyService, batch_id: int) -> DataFrame:
    """Bridge rows for the store rows of ``batch_id``, replacing that batch's partition."""
    mine = svc.store.read().filter(F.col("batch_id") == F.lit(batch_id))
    rows = S.visited_rows(mine).withColumn("batch_id", F.lit(batch_id).cast("long"))
    svc.visited.overwrite_partitions(rows)
    return rows.drop("batch_id")


def insert_device_keys(svc: KeyService, candidates: DataFrame, batch_id: int) -> DataFrame:
    """Append new device keys (arrival = upload time, unrounded); return the appended rows."""
    store = svc.device.read()
    first = svc.materialize(S.first_arrival(candidates, "key_data", ["upload_ms", "upload_id", "position"]), "candidates")
    fresh = S.not_stored(first, store)
    fresh = S.assign_seq(fresh, _max_seq(store, "exposed_id")).withColumnRenamed("seq", "exposed_id")
    rows = fresh.select(
        "exposed_id", "device_name", "key_data", F.col("rolling_start_number").cast("long").alias("rolling_start_number"),
        F.col("rolling_period").cast("long").alias("rolling_period"), "transmission_risk_level",
        F.col("upload_ms").alias("received_at_ms"), F.lit(batch_id).cast("long").alias("batch_id"))
    appended = svc.materialize(rows, "new-device-keys")
    svc.device.append(appended)
    return appended.select(*DEVICE_COLUMNS)


# ---------------------------------------------------------------- batch admission


def _judge_batch(svc: KeyService, raw: DataFrame, tans: DataFrame | None, batch_id: int) -> DataFrame:
    """Parse and judge a batch, quarantine malformed bodies, and record outcomes and spent ids."""
    s = svc.s
    # Once its claims are read, only whether there is a token matters; its text would be written and shuffled again and again.
    has_token = F.when(F.col("token").isNotNull(), F.lit(""))
    parsed = svc.materialize(U.parse_uploads(raw).withColumn("token", has_token), "parsed")
    tan_table = tans if tans is not None else svc.spark.createDataFrame([], "tan string")
    settings = s if tans is not None else s.with_(tan_check=False)
    judged = svc.materialize(A.judge_uploads(parsed, svc.ledger_rows(), tan_table, settings, batch_id), "judged")
    # Written first, the few ids are known to be few, and the bodies aren't shuffled to meet them.
    malformed = svc.materialize(judged.filter("malformed").select("upload_id"), "malformed")
    svc.quarantine.overwrite_partitions(
        raw.join(malformed, "upload_id", "left_semi").dropDuplicates(["upload_id"])
        .withColumn("batch_id", F.lit(batch_id).cast("long")))
    svc.ledger.overwrite_partitions(A.spent_ledger_rows(judged, batch_id))
    outcomes = A.upload_outcomes(judged, settings).withColumn("batch_id", F.lit(batch_id).cast("long"))
    svc.outcomes.overwrite_partitions(outcomes)
    return judged


def admit_upload_batch(svc: KeyService, raw: DataFrame, tans: DataFrame | None, batch_id: int | None = None,
                       min_received: int | None = None) -> DataFrame:
    """First uploads end to end; returns the keys appended to the store.  Without ``tans``, no upload needs one."""
    raw = raw.filter(F.col("kind").isin("v1", "v2"))
    bid = batch_fingerprint(raw) if batch_id is None else batch_id
    judged = _judge_batch(svc, raw, tans, bid)
    svc.grants.overwrite_partitions(A.issue_next_day_grants(judged, s=svc.s).withColumn("batch_id", F.lit(bid).cast("long")))
    ok = A.accepted_uploads(judged).filter(~F.col("malformed"))
    return insert_new_keys(svc, R.ingest(ok, svc.s), bid, min_received=min_received)


def accepted_uploads(svc: KeyService, raw: DataFrame, batch_id: int) -> DataFrame:
    """The parsed uploads of an admitted batch whose keys went on to the store, by its recorded outcomes."""
    accepted = A.accepted_uploads(svc.outcomes.read().filter(F.col("batch_id") == F.lit(batch_id)))
    parsed = U.parse_uploads(raw.join(accepted.select("upload_id"), "upload_id", "left_semi"))
    return svc.materialize(parsed.filter(~F.col("malformed")), "accepted-uploads")


def stored_copies(svc: KeyService, accepted: DataFrame) -> DataFrame:
    """``key_data`` and ``upload_id``: the upload whose copy of a key was stored, unless the key was known before its batch."""
    order = ["upload_ms", "upload_id", "position"]
    return S.first_arrival(R.ingest(accepted, svc.s).select("key_data", *order), "key_data", order).select("key_data", "upload_id")


def admit_next_day_batch(svc: KeyService, raw: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Next-day uploads end to end; no grants and no TAN check."""
    raw = raw.filter(F.col("kind") == "next_day")
    bid = batch_fingerprint(raw) if batch_id is None else batch_id
    judged = _judge_batch(svc, raw, None, bid)
    ok = judged.filter((F.col("status") == 200) & ~F.col("malformed"))
    return insert_new_keys(svc, R.ingest_next_day(ok, svc.s), bid)


def admit_device_batch(svc: KeyService, raw: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Device uploads end to end into the device store."""
    raw = raw.filter(F.col("kind") == "device")
    bid = batch_fingerprint(raw) if batch_id is None else batch_id
    judged = _judge_batch(svc, raw, None, bid)
    ok = judged.filter((F.col("status") == 200) & ~F.col("malformed"))
    return insert_device_keys(svc, R.ingest_device(ok, svc.s), bid)


# ---------------------------------------------------------------- retention


PURGE_TABLES = ("exposed_keys", "key_visits", "token_ledger")
# An unfinished purge that started longer ago has failed.
PURGE_LEASE_MS = HOUR_MS // 2


def prepare_purge(keys: ManagedTable, visits: ManagedTable, ledger: ManagedTable, now: int, key_col: str,
                  s: Settings = DEFAULT) -> list[Purge]:
    """Write what stays of the partitions that hold old keys, bridge rows of keys no longer stored, or old token ids."""
    return [
        keys.prepare_purge(lambda rows: S.purge_keys(rows, now, s.retention_ms)),
        # Keys are read after the list of bridge rows, so those of a batch that is just being stored have their key.
        visits.prepare_purge(lambda rows: S.cascade_visited(rows, S.purge_keys(keys.read(), now, s.retention_ms), key_col)),
        ledger.prepare_purge(lambda rows: S.purge_tokens(rows, now, s.ledger_retention_ms)),
    ]


def purge_retention(keys: ManagedTable, visits: ManagedTable, ledger: ManagedTable, now: int, key_col: str,
                    s: Settings = DEFAULT) -> DataFrame:
    """Drop old keys, bridge rows of keys no longer stored, and old token ids.

    Returns one row per table with removed and remaining counts.  Only partitions with rows to drop are
    written anew, emptied ones vanish, and rows appended meanwhile stay.
    """
    purges = prepare_purge(keys, visits, ledger, now, key_col, s)
    for purge in purges:
        purge.finish()
    return purge_report(keys.spark, purges)


def purge_report(spark: SparkSession, purges: list[Purge]) -> DataFrame:
    rows = [(name, purge.removed, purge.remaining) for name, purge in zip(PURGE_TABLES, purges)]
    return spark.createDataFrame(rows, "table_name string, removed bigint, remaining bigint")


def start_purge(svc: KeyService, now: int) -> list[Purge] | None:
    """Begin the hourly retention job of a service; None, and nothing done, while another one is under way.

    From here on, batches take keys and token ids past retention as gone.  ``finish_purge`` ends the job.
    """
    started = svc.purges.read().groupBy("now_ms").agg(F.max("ended").alias("ended"))
    if not started.filter(~F.col("ended") & (F.col("now_ms") > now - PURGE_LEASE_MS)).isEmpty():
        return None
    if svc.base_store is not None:
        svc.store.append(svc.base_store)
        svc.visited.append(svc.base_visited)
        svc.base_store = svc.base_visited = None
    svc.purges.append(svc.spark.createDataFrame([(now, False)], PURGE_SCHEMA))
    return prepare_purge(svc.store, svc.visited, svc.ledger, now, "seq", svc.s)


def finish_purge(svc: KeyService, now: int, purges: list[Purge]) -> None:
    for purge in purges:
        purge.finish()
    svc.purges.append(svc.spark.createDataFrame([(now, True)], PURGE_SCHEMA))


def purge_service(svc: KeyService, now: int) -> DataFrame:
    """The hourly retention job over a service's store, bridge and ledger; an empty report while another one is under way."""
    purges = start_purge(svc, now)
    if purges is not None:
        finish_purge(svc, now, purges)
    return purge_report(svc.spark, purges or [])
