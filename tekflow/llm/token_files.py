"""Token-id files: frequency-ranked ids in one to four bytes, with the lengths in separate control bytes.

Layout of a folder of token files:

* ``ranks.bin``: the token ids by falling frequency, little-endian unsigned 32-bit.
* ``tokens-*.bin``: blocks of documents in ascending ``doc_id`` order.  A block is a
  header of three 64-bit counts (documents, ids, data bytes), the 64-bit document
  ids, the documents' 64-bit id counts, the control bytes and the data bytes.  A
  control byte holds the byte lengths, less one, of four ranks in two bits each,
  lowest bits first.  A null ``doc_id`` is stored as the lowest 64-bit integer.
* ``manifest``: a Parquet table of the finished files and their order.  A file that
  it doesn't name comes from a lost or repeated task and is ignored.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tekflow.llm.tokens import encoder
from tekflow.session import materialize, run_folder, ship_package

SHARD_TOKENS = 1 << 24
BLOCK_TOKENS = 1 << 20
NO_ID = -(1 << 63)
# For each control byte: the byte lengths of its four ranks, and which of their 4 x 4 bytes are stored.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
STORED = np.arange(4) < LENGTHS[:, :, None]


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of a run of ranks."""
    codes = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    four = np.zeros((-(-len(ranks) // 4), 4), dtype=np.uint8)
    four.reshape(-1)[: len(ranks)] = codes
    control = (four << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    return control.tobytes(), data.tobytes()


def decode_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks of a run, placed by looking each control byte up in a table."""
    stored = STORED[control].reshape(-1, 4)[:n]
    out = np.zeros((n, 4), dtype=np.uint8)
    out[stored] = data
    return out.reshape(-1).view("<u4")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      shard_tokens: int = SHARD_TOKENS) -> str:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending ``doc_id`` order.

    Returns the folder, a new one under the shared folder unless given.  A null
    text is written as an empty one, a null ``doc_id`` comes first, and rows that
    repeat an id are all written, ordered by the checksum of their ids.  An empty
    table gives a folder without token files.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or run_folder(spark, "token_files")

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            ids = [*encode(batch["text"], end_id)]
            yield pd.DataFrame({
                "key": batch["key"], "n": [len(x) for x in ids], "crc": [zlib.crc32(x) for x in ids],
                "ids": [pa.compress(x.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)
                        for x in ids]})

    def unpacked(n: int, packed: bytes) -> np.ndarray:
        planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
        return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            some: list[np.ndarray] = []
            for k, (n, packed) in enumerate(zip(batch["n"], batch["ids"]), 1):
                some.append(unpacked(n, packed))
                if n >= BLOCK_TOKENS or k % 1000 == 0 or k == len(batch):
                    seen = np.bincount(np.concatenate(some), minlength=len(total))
                    seen[: len(total)] += total
                    total, some = seen, []
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "uses": total[used]})

    table = materialize(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "text")
                        .mapInPandas(tokenise, "key long, n long, crc long, ids binary"), "token_files")
    # One row per token of the vocabulary.
    uses = table.select("n", "ids").mapInPandas(count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    ranked = uses.orderBy(F.desc("uses"), "id").collect()
    by_rank = np.array([r["id"] for r in ranked], dtype="<u4")
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    files, path = open_folder(folder)
    files.create_dir(path)
    with files.open_output_stream(f"{path}/ranks.bin") as f:
        f.write(by_rank.tobytes())

    def write_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"tokens-{uuid.uuid4().hex}.bin"
        files, path = open_folder(folder)
        doc_ids, runs, held, n_docs, n_tokens = [], [], 0, 0, 0
        with files.open_output_stream(f"{path}/{name}") as f:

            def flush() -> None:
                control, data = encode_ranks(rank_of[np.concatenate(runs)])
                f.write(np.array([len(runs), held, len(data)], dtype="<i8").tobytes())
                f.write(np.array(doc_ids, dtype="<i8").tobytes())
                f.write(np.array([len(x) for x in runs], dtype="<i8").tobytes())
                f.write(control)
                f.write(data)

            for batch in batches:
                for doc_id, n, packed in zip(batch["key"], batch["n"], batch["ids"]):
                    doc_ids.append(doc_id)
                    runs.append(unpacked(n, packed))
                    held, n_docs, n_tokens = held + n, n_docs + 1, n_tokens + n
                    if held >= BLOCK_TOKENS:
                        flush()
                        doc_ids, runs, held = [], [], 0
            if runs:
                flush()
        yield pd.DataFrame({"shard": [TaskContext.get().partitionId()], "file": [name], "docs": [n_docs],
                            "tokens": [n_tokens]})

    total = table.agg(F.sum("n")).first()[0] or 0
    ordered = table.repartitionByRange(max(1, -(-total // shard_tokens)), "key", "crc").sortWithinPartitions("key", "crc")
    shards = ordered.select("key", "n", "ids").mapInPandas(write_shard, "shard long, file string, docs long, tokens long")
    shards.write.parquet(f"{folder}/manifest")
    return folder


def read_token_files(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """Read token files back: one row per document, in the order written.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and ``ids``
    in that form (null without ``keep_ids``).
    """
    ship_package(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(folder)
        by_rank = None
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                if by_rank is None:
                    with files.open_input_stream(f"{path}/ranks.bin") as f:
                        by_rank = np.frombuffer(f.read(), "<u4")
                with files.open_input_stream(f"{path}/{name}") as f:
                    while head := f.read(24):
                        n_docs, n, n_data = map(int, np.frombuffer(head, "<i8"))
                        doc_ids = np.frombuffer(f.read(8 * n_docs), "<i8")
                        counts = np.frombuffer(f.read(8 * n_docs), "<i8")
                        control = np.frombuffer(f.read(-(-n // 4)), np.uint8)
                        ids = by_rank[decode_ranks(control, np.frombuffer(f.read(n_data), np.uint8), n)]
                        ends = np.cumsum(counts)
                        runs = [ids[e - c : e].tobytes() for c, e in zip(counts, ends)]
                        yield pd.DataFrame({
                            "doc_id": pd.Series(doc_ids, dtype="Int64").mask(doc_ids == NO_ID),
                            "start": start + ends - counts, "n_tokens": counts,
                            "ids_crc32": [zlib.crc32(r) for r in runs], "ids": runs if keep_ids else None})
                        start += n

    manifest = spark.read.parquet(f"{folder}/manifest").where("docs > 0")
    # One row per file: its first id's place among all ids.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    spread = placed.select("file", "start").repartitionByRange(max(1, manifest.count()), "start")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
