"""Export archives: ordering, encoding, signing and grouping.

Spark groups and orders the keys; ranges of a group's order are encoded in
parallel Arrow-batched tasks and joined, in order, into one body per group, as a
repeated field may be written in parts.  A body is one value, within Spark's limit of
2 GB, or comes in pieces: rows that follow each other in one partition, the first of
them marked by ``opens``.  Archives that go to files are signed and written in pieces, so no task
holds a whole one.
"""

from __future__ import annotations

import base64
import hashlib
import tempfile
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from tekflow.config import DAY_MS, DEFAULT, INTERVAL_MS, Settings
from tekflow.functions import proto
from tekflow.functions.ordering import number_rows
from tekflow.session import ship_package
from tekflow.sources.archives import PIECE_BYTES, joined_pieces

ARCHIVE_INPUT = ["key_data", "rolling_start_number", "rolling_period", "transmission_risk_level", "report_type",
                 "days_since_onset"]
# The report type of a key that no longer counts.
REVOKED = 5
KEYS_AT_ONCE = 50_000


def shuffle_hash(salt: str) -> Column:
    """A secret-salted hash of the key text: the archive order, independent of arrival."""
    return F.sha2(F.concat(F.lit(salt), F.col("key_data")), 256)


def shuffle_keys(keys: DataFrame, group_cols: list[str], salt: str, out_col: str = "position") -> DataFrame:
    """Position 1..n of each key inside its group in salted-hash order."""
    h = keys.withColumn("_h", shuffle_hash(salt)).withColumn(
        "_hr", F.conv(F.substring("_h", 1, 13), 16, 10).cast("double"))
    return number_rows(h, group_cols, ["_h", "key_data"], out_col=out_col, range_col="_hr").drop("_h", "_hr")


def with_ranges(keys: DataFrame, group_cols: list[str], range_keys: int) -> DataFrame:
    """Add ``n_keys`` of the group, and ``_range``: equal parts of its span of ``_order``, about ``range_keys`` keys each."""
    text = isinstance(keys.schema["_order"].dataType, StringType)
    place = F.conv(F.substring("_order", 1, 13), 16, 10).cast("double") if text else F.col("_order").cast("double")
    placed = keys.withColumn("_place", place)
    spans = placed.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("int").alias("n_keys"), F.min("_place").alias("_low"), F.max("_place").alias("_high"))
    share = F.coalesce(F.try_divide(F.col("_place") - F.col("_low"), F.col("_high") - F.col("_low")), F.lit(0.0))
    ranged = placed.join(spans, group_cols).withColumn("_ranges", F.ceil(F.col("n_keys") / F.lit(range_keys))).withColumn(
        "_range", F.least(F.floor(share * F.col("_ranges")), F.col("_ranges") - 1).cast("long"))
    # As bytes, hexadecimal text sorts alike in half the memory.
    return ranged.withColumn("_order", F.unhex("_order") if text else F.col("_order")).drop("_place", "_ranges", "_low", "_high")


def _encode_range(version: str, group_cols: list[str], field: int, sig_info: bytes, piece_bytes: int | None, s: Settings):
    def encode_some(keys: pa.Table) -> bytes:
        numbers = lambda c: pc.fill_null(keys[c].cast(pa.int64()), 0).to_numpy()
        rsn, rp = numbers("rolling_start_number"), numbers("rolling_period")
        if version == "v1":
            fields = {2: numbers("transmission_risk_level"), 3: rsn, 4: rp}
        else:
            days = numbers("days_since_onset")
            fields = {3: rsn, 4: rp, 5: numbers("report_type"), 6: (days << 1) ^ (days >> 31)}
        return proto.encode_keys(keys["_data"].to_pylist(), fields, field)

    def encode(group: tuple[pa.Scalar, ...], keys: pa.Table) -> pa.Table:
        order = pc.sort_indices(keys, sort_keys=[("_order", "ascending")])
        keys = keys.drop_columns(["_order", "_range", *group_cols]).combine_chunks()
        start = (keys["rolling_start_number"][order[0].as_py()].as_py() or 0) * (INTERVAL_MS // 1000)
        end = start + s.bucket_ms // 1000
        # The first range opens the body.
        body = b"" if group[-1].as_py() else proto.export_body(start, end, s.region, sig_info, [])
        body += b"".join(encode_some(keys.take(order.slice(at, KEYS_AT_ONCE))) for at in range(0, len(keys), KEYS_AT_ONCE))
        places = range(0, len(body), piece_bytes or len(body))
        same = lambda v, kind: pa.array([v] * len(places), kind)
        columns = {name: same(v.as_py(), v.type) for name, v in zip([*group_cols, "_range"], group)}
        return pa.table(columns | {
            "_at": pa.array(places, pa.int64()), "n_keys": same(keys["n_keys"][0].as_py(), pa.int32()),
            "start_s": same(start, pa.int64()), "end_s": same(end, pa.int64()),
            "export_bin": pa.array([body[at : at + (piece_bytes or len(body))] for at in places], pa.binary())})

    return encode


def export_archives(keys: DataFrame, group_cols: list[str], version: str, order: Column, s: Settings = DEFAULT,
                    group_types: str = "", field: int = proto.KEYS, in_pieces: bool = False) -> DataFrame:
    """One export body per group: ``n_keys``, ``start_s``, ``end_s``, ``export_bin``.

    ``order`` fixes the key order inside an archive; the header times come
    from the first key in that order.  ``group_types`` is the DDL of the group
    columns, ``field`` the list of the export that holds the keys.  With ``in_pieces``, a body
    takes several rows, the first with true ``opens``.
    """
    ship_package(keys.sparkSession)
    cols = [c for c in ARCHIVE_INPUT if c in keys.columns]
    prepared = keys.select(*group_cols, *cols, order.alias("_order"))
    for c in ARCHIVE_INPUT:
        if c not in prepared.columns:
            prepared = prepared.withColumn(c, F.lit(None).cast("int"))
    ranged = with_ranges(prepared, group_cols, s.keys_per_encoding_task)
    ranged = ranged.withColumn("_data", F.unbase64("key_data")).drop("key_data")
    app = (s.app_bundle_id,) if version == "v1" else ()
    sig_info = proto.signature_info(s.key_version, s.key_id, s.algorithm, *app)
    export = "n_keys int, start_s bigint, end_s bigint, export_bin binary"
    parts = ranged.groupBy(*group_cols, "_range").applyInArrow(
        _encode_range(version, group_cols, field, sig_info, PIECE_BYTES if in_pieces else None, s),
        f"{group_types}, _range bigint, _at bigint, {export}")
    if in_pieces:
        placed = parts.repartition(*group_cols).sortWithinPartitions(*group_cols, "_range", "_at")
        return placed.withColumn("opens", (F.col("_range") == 0) & (F.col("_at") == 0)).drop("_range", "_at")

    def join(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_range")
        return pdf.head(1).drop(columns=["_range", "_at"]).assign(export_bin=[b"".join(pdf["export_bin"])])

    return parts.groupBy(*group_cols).applyInPandas(join, f"{group_types}, {export}")


def export_day_archives(keys: DataFrame, salt: str, s: Settings = DEFAULT, in_pieces: bool = False) -> DataFrame:
    """v1 bodies per key day (risk level, no report type), keys in salted order."""
    k = keys.withColumn("key_day", F.floor(F.col("rolling_start_number") / F.lit(144)).cast("int"))
    return export_archives(k, ["key_day"], "v1", shuffle_hash(salt), s, "key_day int", in_pieces=in_pieces)


def export_bundle_archives(keys: DataFrame, salt: str, by: str = "release_ms", s: Settings = DEFAULT,
                           in_pieces: bool = False) -> DataFrame:
    """v2 bodies per release bucket (report type and days since onset), keys in salted order."""
    return export_archives(keys, [by], "v2", shuffle_hash(salt), s, f"{by} bigint", in_pieces=in_pieces)


def export_revoked(keys: DataFrame, salt: str, by: str, s: Settings = DEFAULT, in_pieces: bool = False) -> DataFrame:
    """v2 bodies that tell clients to forget published keys: revised keys of report type 5, in salted order."""
    revoked = keys.withColumn("report_type", F.lit(REVOKED))
    return export_archives(revoked, [by], "v2", shuffle_hash(salt), s, f"{by} bigint", proto.REVISED_KEYS, in_pieces)


def _sign_pieces(bodies: DataFrame, signer, info: bytes) -> DataFrame:
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in bodies.schema.fields if f.name not in ("export_bin", "opens")]
    schema = ", ".join(kept) + ", archive binary, public_key_hash binary, content_hash string, opens boolean"
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, pieces in joined_pieces(batches, "export_bin"):
            with tempfile.TemporaryFile() as body, tempfile.TemporaryFile() as archive:
                body.writelines(pieces)
                body.seek(0)
                signature = proto.signature_list(info, signer.sign(body))
                body.seek(0)
                row["public_key_hash"] = signer.key_hash(body)
                body.seek(0)
                proto.write_zip(archive, [("export.bin", body), ("export.sig", signature)])
                archive.seek(0)
                row["content_hash"] = base64.b64encode(hashlib.file_digest(archive, "sha256").digest()).decode("ascii")
                archive.seek(0)
                opens = True
                while some := archive.read(1000 * PIECE_BYTES):
                    cut = [some[at : at + PIECE_BYTES] for at in range(0, len(some), PIECE_BYTES)]
                    rows = [row | {"archive": piece, "opens": opens and n == 0} for n, piece in enumerate(cut)]
                    yield pa.RecordBatch.from_pylist(rows, schema=fields)
                    opens = False

    return bodies.mapInArrow(sign, schema)


def sign_archives(bodies: DataFrame, signer, s: Settings = DEFAULT) -> DataFrame:
    """Add ``archive`` (zip of export.bin and export.sig) and ``public_key_hash``; drops ``export_bin``.

    Bodies in pieces give archives in pieces, with ``content_hash``, the archive's SHA-256 in base64.
    """
    ship_package(bodies.sparkSession)
    info = proto.signature_info(s.key_version, s.key_id, s.algorithm)
    if "opens" in bodies.columns:
        return _sign_pieces(bodies, signer, info)
    out_fields = [f for f in bodies.schema.fields if f.name != "export_bin"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in out_fields) + ", archive binary, public_key_hash binary"

    def sign(batches):
        for pdf in batches:
            archives, hashes = [], []
            for body in pdf["export_bin"]:
                body = bytes(body)
                sig = signer.sign(body)
                archives.append(proto.zip_entries([("export.bin", body), ("export.sig", proto.signature_list(info, sig))]))
                hashes.append(signer.key_hash(body))
            out = pdf.drop(columns=["export_bin"])
            out["archive"] = archives
            out["public_key_hash"] = hashes
            yield out

    return bodies.mapInPandas(sign, schema)


def device_batches(device_keys: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Device keys with ``batch_ms``: the end of the one-day batch they arrived in."""
    b = s.device_bucket_ms
    return device_keys.withColumn("batch_ms", F.floor(F.col("received_at_ms") / F.lit(b)).cast("long") * F.lit(b) + F.lit(b))


def export_grouped_archives(device_keys: DataFrame, signer, s: Settings = DEFAULT) -> DataFrame:
    """Per device batch, one outer zip with a signed v2 archive ``key_export_<device>`` per device.

    Inner archives are built and signed per (batch, device) in parallel;
    only the finished inner zips meet in the per-batch task that writes the
    outer zip.  Keys are ordered by ``exposed_id`` descending, not shuffled.
    """
    ship_package(device_keys.sparkSession)
    keyed = device_batches(device_keys, s).withColumns({
        "report_type": F.lit(0), "days_since_onset": F.lit(0).cast("long")})
    bodies = export_archives(keyed, ["batch_ms", "device_name"], "v2", -F.col("exposed_id"), s,
                             "batch_ms bigint, device_name string")
    signed = sign_archives(bodies, signer, s)

    def outer(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("device_name", kind="mergesort")
        entries = [(f"key_export_{n}", bytes(a)) for n, a in zip(pdf["device_name"], pdf["archive"])]
        return pd.DataFrame([{
            "batch_ms": int(pdf["batch_ms"].iloc[0]),
            "n_groups": int(pdf["device_name"].nunique()),
            "n_keys": int(pdf["n_keys"].sum()),
            "archive": proto.zip_entries(entries),
        }])

    return signed.groupBy("batch_ms").applyInPandas(outer, "batch_ms bigint, n_groups int, n_keys int, archive binary")


PUBLICATION_NAMES = ("X-BATCH-RELEASE-TIME", "X-KEY-BUNDLE-TAG")


def publication_statements(published: DataFrame, first_ms: int | None, now: int, signer, issuer: str,
                           protected: Sequence[str] = PUBLICATION_NAMES, s: Settings = DEFAULT) -> DataFrame:
    """A signed statement for every release bucket from ``first_ms`` to ``now``, empty ones included.

    ``published`` has (release_ms, path, content_hash) of the written archives.  Each publication carries its release
    time under both ``PUBLICATION_NAMES``; those in ``protected`` become claims of the token, beside the content's hash
    and the issue and expiry times.  A protected release time replaces the issue time, so copies in caches agree.
    """
    spark = published.sparkSession
    ship_package(spark)
    wanted = {p.lower() for p in protected}
    names = [n.lower().replace("x-", "") for n in PUBLICATION_NAMES if n.lower() in wanted]
    buckets = spark.range(0 if first_ms is None else first_ms, 0 if first_ms is None else now + 1, s.bucket_ms)
    issued = F.col("release_ms") if "batch-release-time" in names else F.lit(now)
    empty_hash = base64.b64encode(hashlib.sha256(b"").digest()).decode("ascii")
    rows = buckets.select(F.col("id").alias("release_ms")).join(published, "release_ms", "left").select(
        "release_ms", F.when(F.col("path").isNull(), F.lit(204)).otherwise(F.lit(200)).alias("status"), "path",
        F.coalesce("content_hash", F.lit(empty_hash)).alias("content_hash"),
        F.floor(issued / F.lit(1000)).cast("long").alias("issued_s"))
    rows = rows.withColumn("expires_s", F.col("issued_s") + F.lit(s.retention_ms // 1000))
    release = F.col("release_ms").cast("string")
    claims = F.to_json(F.struct(
        F.col("content_hash").alias("content-hash"), F.lit("sha-256").alias("hash-alg"), F.lit(issuer).alias("iss"),
        F.col("issued_s").alias("iat"), F.col("expires_s").alias("exp"), *[release.alias(n) for n in names]))

    def sign(batches):
        for pdf in batches:
            pdf["signature"] = [signer.sign_token(c) for c in pdf["claims"]]
            yield pdf.drop(columns=["claims"])

    signed = rows.withColumn("claims", claims).mapInPandas(
        sign, "release_ms bigint, status int, path string, content_hash string, issued_s bigint, expires_s bigint, signature string")
    attributes = F.create_map(*[c for n in names for c in (F.lit(n), release)]).cast("map<string,string>")
    return signed.select("release_ms", "status", "path", "content_hash", "issued_s", "expires_s",
                         attributes.alias("attributes"), "signature")
