"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that depend only on a few symbols around
them.  Runs of one symbol become one symbol.  Deterministic coin tossing then
labels each symbol by the lowest bit in which it differs from the one before it,
three times over, until a few labels remain, and a phrase starts at each local
minimum.  Phrases are named by their content, the names are parsed again, and so
on.  Equal substrings therefore share all names but those at their ends, wherever
they stand.  The fingerprint keeps the smallest names of phrases of about ten
characters and more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tekflow.llm.tables import Lists, map_lists, type_of

LEVELS = 5
FIRST_LEVEL = 2
KEPT = 64
# Small enough for the arrays of one round to stay in a processor's cache.
CHUNK_BYTES = 300_000
NO_ID = -(1 << 63)
SEGMENTS, MAX_BUCKETS, BUCKET_DOCS = 256, 65_536, 4096
ODD = np.uint64(0x9E3779B97F4A7C15)
POWERS = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(64)], dtype=np.uint64)


def mixed(names: np.ndarray) -> np.ndarray:
    """Spread each name over all 64 bits."""
    names = (names ^ (names >> np.uint64(32))) * ODD
    return names ^ (names >> np.uint64(29))


BYTE_NAMES = mixed(np.arange(1, 257, dtype=np.uint64))


def toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Label each symbol by the lowest bit that tells it from its predecessor, and that bit's value."""
    differs = symbols.copy()
    differs[1:] ^= symbols[:-1]
    differs[first] = 1
    bit = differs & (~differs + symbols.dtype.type(1))
    return (2 * np.bitwise_count(bit - symbols.dtype.type(1)) + ((symbols & bit) != 0)).astype(np.uint8)


def parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Name the phrases of many texts at once; ``first`` holds the place where each text starts.

    The symbols of the lowest level are bytes, which are cheaper to compare than their names.
    """
    new = np.ones(len(symbols), dtype=bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first] = True
    at = np.flatnonzero(new)
    if len(at) < len(symbols):
        runs = np.diff(at, append=len(symbols)).astype(np.uint64)
        symbols, first = symbols[at], np.searchsorted(at, first)
    else:
        runs = None
    labels = symbols
    for _ in range(3):
        labels = toss(labels, first)
    start = np.zeros(len(labels), dtype=bool)
    start[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    # The label before a text belongs to another one: nothing next to its edges starts a phrase.
    last = np.append(first[1:], len(labels)) - 1
    start[last] = False
    start[np.minimum(first + 1, last)] = False
    start[first] = True
    starts = np.flatnonzero(start)
    place = np.arange(len(symbols), dtype=np.int32) - np.repeat(starts.astype(np.int32), np.diff(starts, append=len(symbols)))
    if symbols.dtype == np.uint8:
        symbols = BYTE_NAMES[symbols]
    if runs is not None:
        longer = np.flatnonzero(runs > 1)
        symbols[longer] = mixed(symbols[longer] + runs[longer] * ODD)
    return mixed(np.add.reduceat(symbols * POWERS[place & 63], starts)), np.searchsorted(starts, first)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """For each text the ``KEPT`` smallest of its phrase names, in 32 bits, rising; none for an empty text."""
    out = [np.zeros(0, dtype=np.uint32)] * len(texts)
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    some = np.array([n for n, t in enumerate(data) if t], dtype=np.int64)
    if not len(some):
        return out
    sizes = np.array([len(data[n]) for n in some])
    symbols = np.frombuffer(b"".join(data), dtype=np.uint8)
    first = np.cumsum(sizes) - sizes
    names, owners = [], []
    for level in range(1, LEVELS + 1):
        symbols, first = parse(symbols, first)
        if level >= FIRST_LEVEL:
            names.append((symbols >> np.uint64(32)).astype(np.uint32))
            owners.append(np.repeat(np.arange(len(some)), np.diff(first, append=len(symbols))))
    keys = np.sort((np.concatenate(owners).astype(np.uint64) << np.uint64(32)) | np.concatenate(names))
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    ends = np.searchsorted(keys, np.arange(1, len(some) + 1, dtype=np.uint64) << np.uint64(32))
    for n, start, end in zip(some, np.append(0, ends[:-1]), ends):
        out[n] = keys[start : min(end, start + KEPT)].astype(np.uint32)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common (twice the common ones over all of both)."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:KEPT]
    common = np.isin(union, a, assume_unique=True) & np.isin(union, b, assume_unique=True)
    share = common.mean()
    return float(2 * share / (1 + share))


def edited(text: str, following: str) -> str:
    """The text with its second half replaced by the start of another text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def buckets(rows: DataFrame) -> tuple[Column, Column]:
    """A number that splits the rows into parts of about ``BUCKET_DOCS``, ``MAX_BUCKETS`` at most, and a ``rank`` within equal keys.

    The number rises with ``key``, and with the rank where so many rows share a key that they fill parts of their own.
    Only then are texts read for it: the rank is a hash of the text, falling where the hash rises, and 0 for all other keys.
    """
    cuts = [k / SEGMENTS for k in range(SEGMENTS + 1)]
    found = rows.agg(F.count("*").alias("n"), F.percentile_approx("key", cuts, 10_000).alias("edges")).first()
    n, at = found["n"], found["edges"] or [0]
    # A key that stands at several quantiles holds about as many of the segments between them.
    hot = {key: n * (at.count(key) - 1) // SEGMENTS for key in set(at)}
    hot = {key: size for key, size in hot.items() if size > BUCKET_DOCS}
    edges = sorted(set(at))
    parts = min(MAX_BUCKETS // SEGMENTS, -(-n // (BUCKET_DOCS * SEGMENTS))) or 1
    step = max(1, len(edges) * BUCKET_DOCS // max(n, 1))
    edges = [low for k, low in enumerate(edges) if k % step == 0 or low in hot]
    rank = F.when(F.col("key").isin(*hot), F.bitwise_not(F.xxhash64("text"))).otherwise(F.lit(0)) if hot else F.lit(0)
    # Quantiles give the rough place; between two of them, large tables are cut at equal distances.
    above = [*edges[1:], edges[-1] + 1]
    number, first = F.lit(0), 0
    for k, (low, high) in enumerate(zip(edges, above)):
        inside = F.least(F.floor((F.col("key").cast("double") - float(low)) / float(max(high - low, 1)) * parts), F.lit(parts - 1))
        inside = F.lit(first) + F.greatest(inside, F.lit(0))
        if low in hot:
            own = min(parts * (at.count(low) - 1), -(-hot[low] // BUCKET_DOCS))
            share = F.least(F.floor((rank.cast("double") / float(1 << 64) + 0.5) * own), F.lit(own - 1))
            inside = F.when(F.col("key") == low, F.lit(first) + share).otherwise(F.lit(own) + inside)
            first += own
        number = F.when(F.col("key") >= low, inside).otherwise(number) if k else inside
        first += parts
    return number.cast("long"), rank.cast("long")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited version, whose second half comes from the next document.

    The next document is the one with the next smaller ``doc_id``; after the last
    comes the first.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both
    fingerprints and their likeness (``near_edited``), and the likeness to the next
    document's (``near_next``).

    A null text is an empty one.  A null ``doc_id`` comes last.  Rows that repeat an id follow
    each other in the order of a hash of their texts, and many such rows are split by it.  A single row is its own next one.

    Texts are shuffled once, to lie beside their next ones; the first row of each bucket
    is also sent to the bucket before it.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "text")
    number, rank = buckets(rows)
    rows = rows.withColumns({"bucket": number, "rank": rank})
    # One row per bucket, so at most MAX_BUCKETS.
    tops = rows.groupBy("bucket").agg(F.max(F.struct("key", "rank")).alias("top"))
    up = Window.orderBy("bucket")
    host = F.coalesce(F.lead("bucket").over(up), F.min("bucket").over(Window.partitionBy()))
    tops = tops.select("top.*", host.alias("host"))
    rows = rows.join(F.broadcast(tops), ["key", "rank"], "left")
    copies = F.array(F.struct("bucket", F.lit(False).alias("guest")), F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest")))
    rows = rows.select("doc_id", "key", "text", F.explode(F.when(F.col("host").isNull(), F.slice(copies, 1, 1)).otherwise(copies)).alias("to"))
    rows = rows.select("doc_id", "key", "text", "to.bucket", "to.guest").repartition("bucket").sortWithinPartitions(
        "bucket", "guest", F.desc("key"), F.xxhash64("text"))

    def task(batches: Iterator[Lists]) -> Iterator[Lists]:
        held: list[tuple] = []

        def compare(run: list[tuple]) -> Lists:
            texts = [t for _, t, _, _ in run]
            prints = fingerprints(texts)
            pairs = [n for n in range(len(run) - 1) if not run[n][3]]
            changed = [edited(texts[n], texts[n + 1]) for n in pairs]
            after = fingerprints(changed)
            return {
                "doc_id": [run[n][0] for n in pairs], "n_chars": [len(texts[n]) for n in pairs],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in changed],
                "fingerprint": [prints[n].astype(">u4").tobytes().hex() for n in pairs],
                "edited_fingerprint": [p.astype(">u4").tobytes().hex() for p in after],
                "near_edited": [likeness(prints[n], p) for n, p in zip(pairs, after)],
                "near_next": [likeness(prints[n], prints[n + 1]) for n in pairs]}

        size = 0
        for batch in batches:
            for doc_id, text, bucket, guest in zip(batch["doc_id"], batch["text"], batch["bucket"], batch["guest"]):
                held.append((doc_id, text or "", bucket, guest))
                size += len(text or "")
                if size >= CHUNK_BYTES and len(held) > 1:
                    yield compare(held)
                    # The last row still waits for the next one.
                    held, size = held[-1:], 0
        if len(held) > 1:
            yield compare(held)

    schema = type_of(docs, "doc_id") + ", n_chars long, edited_sha256 string, fingerprint string, " \
        "edited_fingerprint string, near_edited double, near_next double"
    return map_lists(rows.select("doc_id", "text", "bucket", "guest"), task, schema)
