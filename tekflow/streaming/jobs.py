"""Continuous versions of the batch jobs.

* ``stream_ingest``: each micro-batch runs the batch admission job with the
  micro-batch id as its batch id, so a restarted batch rewrites its own
  side outputs and appends no key twice.  Arrival stamps never fall into a
  bucket already published: they are raised to the stream's published
  cursor, which advances with the event time seen so far.
* ``stream_redeem_tokens``: keyed state per token id (``transformWithState``)
  holds the first use of each recent day; a use that arrives out of time order
  re-decides the later uses of its id, and changed decisions are emitted as upserts.  State expires in
  event time; uses that come even later are decided from the log, so none is lost.
* ``stage_keys`` and ``close_buckets``: the stream stages arriving keys by
  release bucket, and a scheduled step publishes every bucket that the clock
  has closed since the stored cursor, also when no key arrives.  The clock is
  an argument, never the wall clock, and no watermark is put on release time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tekflow.config import DAY_MS, DEFAULT, Settings
from tekflow.operators import admission as A
from tekflow.operators import archive as X
from tekflow.operators import retrieval as R
from tekflow.plans import service as V
from tekflow.sources import uploads as U
from tekflow.sources.archives import write_files
from tekflow.sources.managed import ManagedTable
from tekflow.sources.tables import SCHEMAS, table_path
from tekflow.session import materialize, ship_package


def table_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """A table's rows as a stream: of the table ``<name>.parquet``, be it a file or a folder of files.

    With ``glob`` the stream covers the files of ``folder`` whose names match, as they arrive.
    """
    r = spark.readStream.schema(SCHEMAS[name])
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    # A stream takes a single file only through a pattern; this one fits just the table's own name.
    return r.parquet(folder if glob else table_path(folder, name)[:-1] + "[t]")


# ---------------------------------------------------------------- ingest

CURSOR_SCHEMA = "epoch bigint, cursor_ms bigint"


def stream_ingest(svc: V.KeyService, uploads: DataFrame, tans: DataFrame, checkpoint: str,
                  trigger: dict | None = None):
    """Start continuous ingest of ``uploads`` (a stream) into ``svc``; returns the running query."""
    cursor_t = ManagedTable(svc.spark, f"{svc.root}/published_cursor", CURSOR_SCHEMA, "epoch")

    def run(batch: DataFrame, epoch: int) -> None:
        # An upload that landed before has its outcome already; what this batch itself left in a failed run doesn't count.
        before = svc.outcomes.read().filter(F.col("batch_id") != F.lit(epoch))
        batch = materialize(V.S.not_stored(batch, before, "upload_id"), "micro-batch")
        prior = cursor_t.read().filter(F.col("epoch") < F.lit(epoch)).agg(F.max("cursor_ms")).first()[0]
        V.admit_upload_batch(svc, batch, tans, batch_id=int(epoch), min_received=prior)
        seen = batch.agg(F.max("upload_ms")).first()[0]
        cur = max(x for x in (prior, None if seen is None else seen - seen % svc.s.bucket_ms) if x is not None) \
            if (prior is not None or seen is not None) else None
        cursor_t.overwrite_partitions(svc.spark.createDataFrame([(int(epoch), cur)], CURSOR_SCHEMA))

    w = uploads.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- token redemption

REDEEM_LOG = "upload_id bigint, jti string, upload_ms bigint, ledger_limit bigint, first_use boolean"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class TokenMemory(StatefulProcessor):
    """Decides the uses of one token id, whatever order they come in.

    Memory ends at midnights, so of a day's uses only the first can be a first use, and only that one is kept.  A
    day's first use that the watermark has passed can't change any more; it only leaves the time from which the id is free.
    A use behind the watermark is too late to decide here: it comes out undecided.

    Most ids are used once, so the cost of an id counts: it takes plain rows, and a new one asks for its state only once.
    """

    def __init__(self, memory_ms: int):
        self.memory_ms = memory_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("days", "free bigint, uses array<struct<at: bigint, upload_id: bigint, first: boolean>>")

    def handleInputRows(self, key, rows, timerValues):
        passed = timerValues.getCurrentWatermarkInMs()
        stored = self.state.get()
        free, uses = stored or (0, [])
        # A day reaches from just after one midnight to the next, as memory does.
        days = {(u[0] - 1) // DAY_MS: tuple(u) for u in uses}
        out, limits = {}, {}
        for row in rows:
            at, upload_id, limit = row["upload_ms"], row["upload_id"], row["ledger_limit"]
            limits[upload_id] = limit
            if at < passed:
                out[upload_id] = (at, None)
                continue
            day = (at - 1) // DAY_MS
            best = days.get(day)
            if at <= limit or best and best[:2] < (at, upload_id):
                out[upload_id] = (at, False)
            elif not best or best[:2] != (at, upload_id):
                if best:
                    out[best[1]] = (best[0], False)
                days[day] = (at, upload_id, None)
        kept, now_free = [], free
        for _, (at, upload_id, told) in sorted(days.items()):
            first = at >= now_free
            if first:
                now_free = ((at // DAY_MS + 1) * DAY_MS + self.memory_ms) + 1
            if first != told:
                out[upload_id] = (at, first)
            if at < passed:
                free = now_free
            else:
                kept.append((at, upload_id, first))
        self.state.update((free, kept))
        for timer in list(self.handle.listTimers()) if stored else []:
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(max(now_free, passed) + 1)
        for upload_id, (at, first) in out.items():
            yield Row(upload_id=upload_id, jti=key[0], upload_ms=at, ledger_limit=limits.get(upload_id, -1), first_use=first)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        self.state.clear()
        return iter(())

    def close(self) -> None:
        pass


def redemption_uses(uploads: DataFrame, ledger: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Lifetime-valid, non-fake token uses with the end of the ledger's memory of their id, -1 without one (a stream-static join)."""
    claims = A.check_token_lifetime(U.extract_claims(uploads), s)
    uses = claims.filter(F.col("lifetime_ok") & ~F.coalesce(F.col("fake") == "1", F.lit(False)) & F.col("jti").isNotNull())
    memory = ledger.groupBy("jti").agg((F.max("received_at_ms") + F.lit(s.ledger_retention_ms)).alias("_limit"))
    return uses.join(memory, "jti", "left").select(
        "jti", "upload_ms", "upload_id", F.coalesce("_limit", F.lit(-1).cast("long")).alias("ledger_limit"))


def stream_redeem_tokens(spark: SparkSession, uploads: DataFrame, ledger: DataFrame, out_dir: str, checkpoint: str,
                         lateness_ms: int = 8 * DAY_MS, s: Settings = DEFAULT, trigger: dict | None = None):
    """Start the redemption stream; decisions go to ``out_dir`` as an upsert log (see ``redemption_result``).

    Uses up to ``lateness_ms`` behind the newest are decided in the stream; the state of an id goes once its memory has
    ended.  Later uses are logged undecided, and ``redemption_result`` decides them with all other uses of their id.
    """
    ship_package(spark)
    uses = redemption_uses(uploads, ledger, s).withColumn("_at", F.timestamp_millis("upload_ms"))
    # Without the time column behind the watermark, Spark drops no late row.
    on_clock = uses.withWatermark("_at", f"{lateness_ms // 1000} seconds").drop("_at")
    decided = on_clock.groupBy("jti").transformWithState(
        TokenMemory(s.ledger_retention_ms), REDEEM_LOG, "Append", "EventTime")
    log = _redemption_log(spark, out_dir)

    def sink(batch: DataFrame, epoch: int) -> None:
        log.overwrite_partitions(batch.withColumn("epoch", F.lit(int(epoch)).cast("long")))

    w = decided.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)  # The only store with timers; a query keeps the settings that it starts with.
    try:
        return w.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(provider, before)


def _redemption_log(spark: SparkSession, out_dir: str) -> ManagedTable:
    return ManagedTable(spark, out_dir, REDEEM_LOG + ", epoch bigint", "epoch")


def redemption_result(spark: SparkSession, out_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The decision on every use: the latest in the log; ids with a use that came too late are decided anew from all their uses."""
    log = _redemption_log(spark, out_dir).read()
    latest = log.groupBy("upload_id", "jti").agg(
        F.max(F.struct("epoch", "first_use")).alias("r"), F.max("upload_ms").alias("upload_ms"), F.max("ledger_limit").alias("ledger_limit"))
    late = log.filter("first_use is null").select("jti").distinct()
    known = log.join(late, "jti", "left_semi").groupBy("jti").agg(
        (F.max("ledger_limit") - F.lit(s.ledger_retention_ms)).alias("received_at_ms")).filter("received_at_ms >= 0")
    again = latest.join(late, "jti", "left_semi").select("upload_id", "jti", "upload_ms", F.lit("0").alias("fake"))
    again = A.redeem_over_time(again, known, F.lit(True), s).select("upload_id", "jti", F.col("redeemed").alias("first_use"))
    return latest.join(late, "jti", "left_anti").select("upload_id", "jti", F.col("r.first_use").alias("first_use")).unionByName(again)


# ---------------------------------------------------------------- publication

PUBLISHED_SCHEMA = "release_ms bigint, exposed_id bigint, key_data string"
STAGED_SCHEMA = SCHEMAS["exposed_keys"] + ", release_ms bigint"


def stage_keys(spark: SparkSession, keys: DataFrame, root: str, checkpoint: str, s: Settings = DEFAULT,
               trigger: dict | None = None):
    """Start staging a stream of stored keys by release bucket under ``root``; ``close_buckets`` publishes them."""
    staged = ManagedTable(spark, f"{root}/staged", STAGED_SCHEMA, "release_ms")

    def run(batch: DataFrame, epoch: int) -> None:
        staged.append(R.with_release(batch, s))

    w = keys.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def close_buckets(spark: SparkSession, root: str, now: int, signer, salt: str, s: Settings = DEFAULT) -> None:
    """Publish every staged key that is due at ``now``; to be run once a bucket, with or without new keys.

    Each non-empty bucket since the stored cursor gets a signed archive.  A key staged after its bucket closed goes into
    the archive of the newest closed bucket, so that published archives never change.  A run that stopped half way is
    repeated whole; once the cursor stands at a bucket, further runs for it do nothing.
    """
    ship_package(spark)
    staged = ManagedTable(spark, f"{root}/staged", STAGED_SCHEMA, "release_ms")
    published = ManagedTable(spark, f"{root}/published", PUBLISHED_SCHEMA + ", epoch bigint", "epoch")
    cursor_t = ManagedTable(spark, f"{root}/cursor", CURSOR_SCHEMA, "epoch")
    until = now - now % s.bucket_ms
    cursor = cursor_t.read().agg(F.max("cursor_ms")).first()[0]
    if cursor is not None and cursor >= until:
        return
    before = published.read().filter(F.col("epoch") < F.lit(until)).select("exposed_id")
    due = staged.read().filter(F.col("release_ms") <= F.lit(until)).join(before, "exposed_id", "left_anti")
    due = materialize(due.dropDuplicates(["exposed_id"]), "due-keys")
    published.overwrite_partitions(due.select("release_ms", "exposed_id", "key_data", F.lit(until).cast("long").alias("epoch")))
    late = F.lit(False) if cursor is None else F.col("release_ms") <= F.lit(cursor)
    arch = due.select("key_data", "rolling_start_number", "rolling_period", "transmission_risk_level",
                      F.coalesce(F.col("report_type").cast("int"), F.lit(0)).alias("report_type"),
                      F.coalesce(F.col("days_since_onset").cast("long"), F.lit(0).cast("long")).alias("days_since_onset"),
                      F.when(late, F.lit(until)).otherwise(F.col("release_ms")).alias("release_ms"))
    signed = X.sign_archives(X.export_bundle_archives(arch, salt, "release_ms", s, in_pieces=True), signer, s).withColumn(
        "name", F.concat(F.lit("release_ms="), F.col("release_ms").cast("string"), F.lit("/export.zip")))
    write_files(signed.select("release_ms", "name", "archive", "opens"), f"{root}/archives", "name",
                "archive").write.format("noop").mode("overwrite").save()
    cursor_t.overwrite_partitions(spark.createDataFrame([(until, until)], CURSOR_SCHEMA))


def published_keys(spark: SparkSession, root: str) -> DataFrame:
    t = ManagedTable(spark, f"{root}/published", PUBLISHED_SCHEMA + ", epoch bigint", "epoch")
    return t.read().select("release_ms", "exposed_id", "key_data").dropDuplicates(["exposed_id"])
