"""Fixity audit of WARC replicas with Merkle trees over byte ranges.

The leaves are digests of records, read at the places that the archive's index
gives, and of the gaps before, between and after them.  Records that start in one range of ``range_bytes`` of a file form a node,
``fan_out`` neighbouring ranges form the node above, and so on up to one root per
file.  A node's hash covers its children in order, so files with equal roots are
equal, and only branches that differ are followed down to the damaged records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tekflow.llm.tables import Lists, map_lists
from tekflow.session import materialize

RANGE_BYTES = 1 << 16
FAN_OUT = 16
TASK_BYTES = 1 << 26
READ_BYTES = 1 << 20


def with_gaps(index: DataFrame) -> DataFrame:
    """The distinct records of an index and, as ``gap``, the bytes that none covers; length -1 runs to the end of the file."""
    rows = index.select("file", F.col("start").cast("long"), F.col("length").cast("long"), F.lit(False).alias("gap")).where(
        "file IS NOT NULL AND start >= 0 AND length >= 0").distinct()
    end = F.try_add("start", "length")
    before = Window.partitionBy("file").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    gaps = rows.withColumn("_end", F.coalesce(F.max(end).over(before), F.lit(0))).where("start > _end").select(
        "file", F.col("_end").alias("start"), (F.col("start") - F.col("_end")).alias("length"), F.lit(True).alias("gap"))
    tails = rows.groupBy("file").agg(F.max(end).alias("start")).where("start IS NOT NULL").select(
        "file", "start", F.lit(-1).cast("long").alias("length"), F.lit(True).alias("gap"))
    return rows.union(gaps).union(tails)


def hash_records(index: DataFrame, folder: str) -> DataFrame:
    """Add ``hash``, the SHA-256 of each record's bytes in one replica; null where the file ends before or is missing.

    ``index`` comes from ``with_gaps``; of a gap, the bytes that are there count, and null means none.  Large files are read by several tasks, and
    records longer than memory in parts.
    """

    def task(batches: Iterator[Lists]) -> Iterator[Lists]:
        files, root = fs.FileSystem.from_uri(folder)
        name, stream = None, None
        for batch in batches:
            hashes = []
            for file, start, length, gap in zip(batch["file"], batch["start"], batch["length"], batch["gap"]):
                if file != name:
                    if stream:
                        stream.close()
                    name, path = file, f"{root}/{file}"
                    there = files.get_file_info(path).type == fs.FileType.File
                    stream = files.open_input_file(path) if there else None
                digest, left = hashlib.sha256(), length
                if gap:
                    rest = max(stream.size() - start, 0) if stream else 0
                    left = rest if length < 0 else min(length, rest)
                if stream and start < stream.size():
                    stream.seek(start)
                    while left and (part := stream.read(min(left, READ_BYTES))):
                        digest.update(part)
                        left -= len(part)
                hashes.append(None if left or not stream or gap and start >= stream.size() else digest.digest())
            yield {**batch, "hash": hashes}
        if stream:
            stream.close()

    rows = index.repartition("file", F.floor(F.col("start") / TASK_BYTES)).sortWithinPartitions("file", "start")
    return map_lists(rows, task, "file string, start long, length long, gap boolean, hash binary")


def build_tree(records: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> list[DataFrame]:
    """The levels of the trees of all files, records first and roots last, written to the shared folder.

    Every level has ``file``, ``node`` (a record's start, or the number of a range), ``parent``
    and ``hash``.
    """
    leaves = records.select("file", F.col("start").alias("node"), F.floor(F.col("start") / range_bytes).alias("parent"), "length",
                            F.sha2(F.concat_ws(":", "start", "length", F.coalesce(F.hex("hash"), F.lit("missing"))), 256).alias("hash"))
    levels = [materialize(leaves, "warc_audit")]
    widest = levels[0].agg(F.max("parent")).first()[0] or 0
    while True:
        # At most fan_out children, or the records that start in one range.
        children = F.sort_array(F.collect_list(F.struct("node", "hash")))
        nodes = levels[-1].groupBy("file", "parent").agg(children.alias("children"))
        hashed = F.sha2(F.concat_ws(",", F.transform("children", lambda c: F.concat_ws(":", c["node"], c["hash"]))), 256)
        nodes = nodes.select("file", F.col("parent").alias("node"), F.floor(F.col("parent") / fan_out).alias("parent"), hashed.alias("hash"))
        levels.append(materialize(nodes, "warc_audit"))
        if not widest:
            return levels
        widest //= fan_out


def damaged_records(index: DataFrame, original: str, replica: str, range_bytes: int = RANGE_BYTES,
                    fan_out: int = FAN_OUT) -> DataFrame:
    """Find the records of an archive that differ between two replicas (folders of the same files).

    Returns ``file``, ``start``, ``length`` and ``problem``: ``changed``, ``missing`` (cut off or without a file in the
    replica) or ``lost`` (so in the original).  Records lost in both are equal and not listed.  Bytes outside the records
    are listed in the same way, by gap; the one after the last record has no ``length``.

    Index rows without a file or with a negative place are left out, and repeated ones count once.  An
    empty index gives no rows.
    """
    trees, index = [], materialize(with_gaps(index), "warc_audit")
    for folder in (original, replica):
        records = materialize(hash_records(index, folder), "warc_audit")
        trees.append((records, build_tree(records, range_bytes, fan_out)))
    (ours, our_tree), (theirs, their_tree) = trees
    suspects = None
    for a, b in zip(reversed(our_tree), reversed(their_tree)):
        if suspects is not None:
            # Only the children of differing nodes are compared.
            a, b = (t.join(suspects, ["file", "parent"], "left_semi") for t in (a, b))
        b = b.select("file", "node", F.col("hash").alias("other"))
        differ = a.join(b, ["file", "node"]).where("hash <> other")
        suspects = materialize(differ.select("file", F.col("node").alias("parent")), "warc_audit")
    found = suspects.withColumnRenamed("parent", "start")
    both = found.join(ours, ["file", "start"]).join(
        theirs.select("file", "start", "length", F.col("hash").alias("other")), ["file", "start", "length"])
    problem = F.when(F.col("hash").isNull(), "lost").when(F.col("other").isNull(), "missing").otherwise("changed")
    return both.where(~F.col("hash").eqNullSafe(F.col("other"))).select(
        "file", "start", F.when(F.col("length") >= 0, F.col("length")).alias("length"), problem.alias("problem"))
