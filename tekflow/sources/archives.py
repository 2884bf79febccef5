"""Reading export archives back into key rows.

Files are read with Spark's ``binaryFile`` source and unpacked, and their keys
are decoded column by column in tasks of their own.  A nested archive (an outer
zip of per-group archives) yields the rows of every inner archive.
"""

from __future__ import annotations

import binascii
from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tekflow.functions import proto
from tekflow.session import ship_package

PART_KEYS = 100_000
# Arrow batches hold up to 10,000 rows, so pieces of this size make batches of up to 40 MB.
PIECE_BYTES = 4096
_FILE = [("path", pa.string()), ("entry", pa.string())]
_HEAD = [("start_s", pa.int64()), ("end_s", pa.int64()), ("region", pa.string()), ("signature_ok", pa.bool_())]
_NUMBERS = ("rolling_start_number", "rolling_period", "transmission_risk_level", "report_type", "days_since_onset")
KEY_ROWS = pa.schema([*_FILE, ("key_data", pa.string()), *[(name, pa.int32()) for name in _NUMBERS], *_HEAD])
PARTS = pa.schema([*_FILE, *_HEAD, ("keys", pa.binary()), ("sizes", pa.binary())])


def _parts(path: str, entry: str, files: dict, verifier, part_keys: int) -> list[dict]:
    body, sig = files["export.bin"], files.get("export.sig")
    if None in files.values():
        raise ValueError("a file of the archive is damaged")
    head, parts = proto.split_export(body, part_keys=part_keys)
    sig_bytes = proto.parse_signature(sig) if sig is not None else None
    head |= {"path": path, "entry": entry, "signature_ok": bool(sig_bytes) and verifier.verify(body, sig_bytes)}
    return [head | {"keys": keys, "sizes": sizes} for keys, sizes in parts]


def archive_parts(path: str, data: bytes, verifier, part_keys: int = PART_KEYS) -> Iterator[dict]:
    """The keys of one archive file, still encoded, in parts; one without keys for the file, or for an inner archive, if damaged."""
    bad = {"path": path, "entry": "", "signature_ok": False, "keys": None}
    # A damaged file can fail anywhere in decoding, and must not stop the other files.
    try:
        entries = proto.unzip_intact(data)
        if "export.bin" in dict(entries):
            yield from _parts(path, "", dict(entries), verifier, part_keys)
            return
    except Exception:
        entries = []
    for name, inner in entries:
        try:
            yield from _parts(path, name, dict(proto.unzip_intact(inner)), verifier, part_keys)
        except Exception:
            yield bad | {"entry": name}
    if not entries:
        yield bad


def key_rows(part: dict) -> pa.RecordBatch:
    """The rows of one part; a damaged one gives a single row without a key and with signature_ok false."""
    bad = pa.RecordBatch.from_pylist([{"path": part["path"], "entry": part["entry"], "signature_ok": False}], schema=KEY_ROWS)
    if part["keys"] is None:
        return bad
    try:
        keys, numbers = proto.decode_keys(part["keys"], part["sizes"])
    except ValueError:
        return bad
    columns = {name: pa.array(column.data, mask=np.ma.getmaskarray(column)) for name, column in numbers.items()}
    columns["key_data"] = pa.array([k if k is None else binascii.b2a_base64(k, newline=False) for k in keys], pa.binary())
    return pa.RecordBatch.from_arrays([
        columns[f.name].cast(f.type) if f.name in columns else pa.repeat(pa.scalar(part[f.name], f.type), len(keys))
        for f in KEY_ROWS], schema=KEY_ROWS)


def decode_archive(path: str, data: bytes, verifier) -> list[dict]:
    """The rows that ``read_archives`` gives for one archive file."""
    return [row for part in archive_parts(path, data, verifier) for row in key_rows(part).to_pylist()]


def read_archives(spark: SparkSession, path: str, verifier, glob: str = "*.zip", part_keys: int = PART_KEYS) -> DataFrame:
    """One row per key per export body found under ``path`` (recursively).

    A task unpacks a file and checks its signatures.  The keys go on in parts of ``part_keys``, which other tasks decode, so that
    a large archive is no single task's work.  A damaged file or inner archive gives one row without a key and
    with ``signature_ok`` false; where only keys are damaged, each part that holds some does.
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(path).select("path", "content"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                for part in archive_parts(file.as_py(), content.as_py(), verifier, part_keys):
                    yield pa.RecordBatch.from_pylist([part], schema=PARTS)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                yield key_rows(batch.slice(n, 1).to_pylist()[0])

    parts = files.mapInArrow(unpack, from_arrow_schema(PARTS))
    return parts.repartition(F.xxhash64("path", "entry", "keys")).mapInArrow(decode, from_arrow_schema(KEY_ROWS))


def joined_pieces(batches: Iterable[pa.RecordBatch], data_col: str) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """For each value that comes in pieces: its first row, without ``data_col`` and ``opens``, and all pieces in order."""
    number = 0

    def value(row: dict) -> int:
        nonlocal number
        number += row["opens"]
        return number

    for _, rows in groupby((row for batch in batches for row in batch.to_pylist()), value):
        first = next(rows)
        pieces = chain([first[data_col]], (row[data_col] for row in rows))
        yield {name: v for name, v in first.items() if name not in (data_col, "opens")}, pieces


def write_files(df: DataFrame, out_dir: str, name_col: str, data_col: str) -> DataFrame:
    """Write each row's ``data_col`` bytes to ``out_dir/<name_col>``; replaces ``data_col`` by ``path``.

    Files are written by the tasks themselves through ``pyarrow.fs`` (local
    disk, HDFS or object stores) under a temporary name and then moved into
    place, so a retried task overwrites rather than duplicates and readers
    never see a half-written archive.  The returned DataFrame is lazy: the
    files appear when it is evaluated.

    Where ``df`` has a column ``opens``, a file's data comes in pieces: rows that follow each other, the first of them marked.
    """
    ship_package(df.sparkSession)
    base_uri = out_dir.rstrip("/")
    fields = [f for f in df.schema.fields if f.name not in (data_col, "opens")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields) + ", path string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def put(name: str, pieces: Iterable[bytes]) -> str:
        import uuid

        import pyarrow.fs as pafs

        fs, base = pafs.FileSystem.from_uri(base_uri)
        target = f"{base}/{name}"
        parent = target.rsplit("/", 1)[0]
        fs.create_dir(parent, recursive=True)
        tmp = f"{parent}/.{uuid.uuid4().hex}.inprogress"
        with fs.open_output_stream(tmp) as f:
            for piece in pieces:
                f.write(piece)
        fs.move(tmp, target)
        return f"{base_uri}/{name}"

    def write(batches):
        for pdf in batches:
            out = pdf.drop(columns=[data_col])
            out["path"] = [put(name, [bytes(data)]) for name, data in zip(pdf[name_col], pdf[data_col])]
            yield out

    def write_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, pieces in joined_pieces(batches, data_col):
            yield pa.RecordBatch.from_pylist([row | {"path": put(row[name_col], pieces)}], schema=arrow_schema)

    return df.mapInArrow(write_pieces, schema) if "opens" in df.columns else df.mapInPandas(write, schema)
