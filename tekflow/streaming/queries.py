"""Streaming jobs run over the table folder: the table is read as a stream,
processed to the end (``availableNow``), and the final result returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tekflow.config import DEFAULT, Settings
from tekflow.functions.signing import Signer
from tekflow.plans import service as V
from tekflow.plans.publishing import order_salt
from tekflow.plans.serving import NOW_MS
from tekflow.session import run_folder
from tekflow.sources.tables import load
from tekflow.streaming import jobs as J

INGESTED = ["seq", "key_data", "rolling_start_number", "rolling_period", "transmission_risk_level", "country_origin",
            "report_type", "efgs_sharing", "received_at_ms", "release_ms"]


def stream_ingest(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    svc = V.import_tables(V.new_service(spark, "stream-ingest", s), folder, device=False)
    q = J.stream_ingest(svc, J.table_stream(spark, folder, "upload_requests"),
                        load(spark, folder, "accepted_tans"), f"{svc.root}/_checkpoint")
    q.awaitTermination()
    return svc.store.read().filter(F.col("batch_id").isNotNull()).select(*INGESTED)


def stream_redeem_tokens(spark: SparkSession, folder: str, s: Settings = DEFAULT) -> DataFrame:
    root = run_folder(spark, "stream-redeem")
    ledger = load(spark, folder, "token_ledger").select(F.col("uuid").alias("jti"), "received_at_ms")
    q = J.stream_redeem_tokens(spark, J.table_stream(spark, folder, "upload_requests"), ledger,
                               f"{root}/decisions", f"{root}/_checkpoint", s=s)
    q.awaitTermination()
    return J.redemption_result(spark, f"{root}/decisions")


def stream_publish(spark: SparkSession, folder: str, now_end: int = NOW_MS, signer=None,
                   s: Settings = DEFAULT) -> DataFrame:
    root = run_folder(spark, "stream-publish")
    keys = J.table_stream(spark, folder, "exposed_keys")
    J.stage_keys(spark, keys, root, f"{root}/_checkpoint", s).awaitTermination()
    J.close_buckets(spark, root, now_end, signer or Signer.generate(), order_salt(spark), s)
    return J.published_keys(spark, root)
