"""Withdrawing keys that were stored while uploads needed no transaction number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tekflow.config import DEFAULT, Settings
from tekflow.functions.signing import Signer
from tekflow.operators import admission as A
from tekflow.operators import archive as X
from tekflow.operators import rules as R
from tekflow.plans import service as V
from tekflow.plans.publishing import order_salt
from tekflow.sources import archives as AR
from tekflow.sources.managed import ManagedTable
from tekflow.sources.tables import load
from tekflow.session import materialize

REVOKE_NOW_MS = 1_709_863_200_000


def unverified_keys(svc: V.KeyService, raw: DataFrame, tans: DataFrame, batch_id: int) -> DataFrame:
    """The keys that a batch stored and that no upload of it with an accepted number brought."""
    accepted = V.accepted_uploads(svc, raw, batch_id)
    verified = R.ingest(A.verify_tans(accepted, tans).filter("tan_ok"), svc.s).select("key_data")
    stored = svc.store.read().filter(F.col("batch_id") == F.lit(batch_id))
    return stored.join(verified, "key_data", "left_anti").join(V.stored_copies(svc, accepted), "key_data")


def withdraw(table: ManagedTable, keys: DataFrame) -> None:
    """Drop the rows of ``keys`` (key_data, batch_id); the same key from another batch stays."""
    drop = lambda rows: rows.join(keys, ["key_data", "batch_id"], "left_anti")
    # A purge that replaces the same files first makes this one start again.
    while not table.prepare_purge(drop).finish():
        pass


def revoke_unverified(svc: V.KeyService, raw: DataFrame, tans: DataFrame, batch_id: int, now: int, signer, salt: str) -> DataFrame:
    """Withdraw the keys of an admitted batch that the check of transaction numbers would have kept out.

    ``raw`` holds the batch's uploads.  Keys already published by ``now`` are announced as revoked in one signed
    archive, ``revoked_archives/batch_id=<id>/export.zip`` under the service's folder; then all of them leave the store with their visits.

    What to withdraw is recorded before anything changes.  A rerun after a failure takes it from there, so it ends the same way; with
    a later ``now`` it also announces what was published in between.
    """
    mine = lambda: svc.revoked.read().filter(F.col("batch_id") == F.lit(batch_id))
    if mine().isEmpty():
        svc.revoked.overwrite_partitions(unverified_keys(svc, raw, tans, batch_id))
    revoked = mine().withColumn("published", F.col("release_ms") <= F.lit(now - now % svc.s.bucket_ms))
    bodies = X.export_revoked(revoked.filter("published"), salt, "batch_id", svc.s, in_pieces=True)
    signed = X.sign_archives(bodies, signer, svc.s).select(
        "batch_id", F.format_string("batch_id=%d/export.zip", "batch_id").alias("name"), "archive", "opens")
    materialize(AR.write_files(signed, f"{svc.root}/revoked_archives", "name", "archive"), "revoked-archives")
    for table in (svc.visited, svc.store):
        withdraw(table, revoked.select("key_data", "batch_id"))
    return revoked.select("key_data", "upload_id", "release_ms", "published")


def revoke_after_admission(spark: SparkSession, folder: str, now: int = REVOKE_NOW_MS, signer=None, salt: str | None = None,
                           s: Settings = DEFAULT) -> DataFrame:
    """Admit the first uploads with the check off, then withdraw what it would have kept out."""
    svc = V.import_tables(V.new_service(spark, "revoke-unverified", s), folder, device=False)
    uploads = load(spark, folder, "upload_requests").filter(F.col("kind").isin("v1", "v2"))
    V.admit_upload_batch(svc, uploads, None, batch_id=1)
    return revoke_unverified(svc, uploads, load(spark, folder, "accepted_tans"), 1, now, signer or Signer.generate(),
                             order_salt(spark, salt))
