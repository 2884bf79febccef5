"""Near-duplicate groups by SimHash, found through the code words that cover the fingerprints.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits differ in at most
half as many in their upper or in their lower 32 bits.  The anchors of a half are
the words of a Hamming code over 31 of its bits, with the last bit free: every
half lies within one bit of an anchor.  A fingerprint is replicated to each anchor
within that covering radius plus the threshold of the half, so a close pair meets
at the anchor nearest to either of them, and only fingerprints at one anchor are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tekflow.llm.components import connected_components
from tekflow.llm.tables import Lists, keep_columns, map_lists, type_of
from tekflow.session import materialize

SEED = 42
COVERING_RADIUS = 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The majority bits of the XXH64 of each run of words, ASCII letters lowered; 0 without words."""
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64).astype(">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def syndrome(half: Column) -> Column:
    """Zero for an anchor, else one more than the place of the bit that leads to the nearest anchor."""
    checks = [sum(1 << (n - 1) for n in range(1, 32) if n >> j & 1) for j in range(5)]
    bits = [F.bit_count(half.bitwiseAND(F.lit(c))).bitwiseAND(F.lit(1)) * (1 << j) for j, c in enumerate(checks)]
    return sum(bits[1:], bits[0])


def steps_to_anchors(distance: int) -> list[list[int]]:
    """For each syndrome, the bit patterns that lead to every anchor within ``distance``."""
    steps: list[list[int]] = [[] for _ in range(32)]
    for n in range(distance + 1):
        for places in combinations(range(32), n):
            s = 0
            for p in places:
                s ^= (p + 1) % 32
            steps[s].append(sum(1 << p for p in places))
    return steps


def at_anchors(prints: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint once per half and anchor within ``distance`` of that half."""
    table = F.array(*[F.array(*[F.lit(x).cast("long") for x in steps]) for steps in steps_to_anchors(distance)])
    halves = F.array(*[F.struct(F.lit(k).alias("side"), F.shiftright("fp", 32 * k).bitwiseAND(F.lit(0xFFFFFFFF)).alias("bits"))
                       for k in (0, 1)])
    each = prints.select("fp", F.explode(halves).alias("half")).select("fp", "half.side", "half.bits")
    each = each.select("fp", "side", "bits", F.explode(F.get(table, syndrome(F.col("bits")))).alias("step"))
    return each.select("fp", "side", F.col("bits").bitwiseXOR(F.col("step")).alias("anchor"))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints (column ``fp``) that differ in at most ``max_bits`` bits.

    Spark's size estimate doesn't see how often ``at_anchors`` repeats a fingerprint, and would broadcast the replicas.
    The merge hint keeps both sides out of the driver.
    """
    near = at_anchors(prints, COVERING_RADIUS).withColumnRenamed("fp", "a")
    far = at_anchors(prints, COVERING_RADIUS + max_bits // 2).withColumnRenamed("fp", "b")
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return near.hint("merge").join(far.hint("merge"), ["side", "anchor"]).where(close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fp`` (the fingerprint as a signed integer) and
    ``component_id``, the smallest ``doc_id`` of the group.

    Copies are collapsed to one fingerprint before any comparison.  Null, empty
    and blank texts have fingerprint 0 and form one group.  Each repeated row
    comes back.  A null ``doc_id`` never names a group unless no member has an id.

    Tables with a row per fingerprint or document take little room in Parquet and much more in memory, so Spark would
    broadcast them through the driver.  The merge hints shuffle them instead.
    """

    def prints_of(batches: Iterator[Lists]) -> Iterator[Lists]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "fp": [fingerprint(t, shingle_words) for t in batch["text"]]}

    schema = type_of(docs, "doc_id") + ", fp long"
    marked = materialize(map_lists(docs.select("doc_id", "text"), prints_of, schema), "simhash")
    prints = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    links = connected_components(close_pairs(prints.select("fp"), max_bits))
    rooted = prints.join(links.hint("merge"), prints["fp"] == links["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named.hint("merge"), "root").select("fp", "component_id")
    return marked.join(groups.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One document of every near-duplicate group, with its columns as they are: the one with the smallest id.

    Those without an id come last.  Rows with the same id are told apart by their texts.  Null and blank texts
    are one group, and an empty table gives no rows.
    """
    return keep_columns(docs, lambda rows: _first_of_each(rows, shingle_words, max_bits), "doc_id", "text")


def _first_of_each(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    rows = docs.withColumn("_text", F.xxhash64("text"))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_text")
    groups = near_duplicates(rows.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select(
        F.col("doc_id.doc_id").alias("_first_id"), F.col("doc_id._text").alias("_first_text"))
    chosen = F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("_text") == F.col("_first_text"))
    return rows.join(first.hint("merge"), chosen, "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text")
