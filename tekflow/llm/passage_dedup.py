"""Repeated passages: every run of at least ``min_words`` words that stood in earlier text.

Whole lines come first: each line of ``min_words`` words or more is hashed with case and
white space set aside, equal hashes are grouped over all documents, and all but the
earliest are repeats.

Passages also start and end inside lines.  What the repeated lines leave is therefore compared
by windows of ``min_words`` words, those that reach into a repeated line included, so that its passage
is extended to the word.  Comparing each window with all others would take a row per
word, so windows are first gathered: the anchor of a window is the smallest hash
among the shorter runs of words in it, and neighbouring windows with their anchor
in the same place form a stretch.  Equal windows have equal anchors, wherever they
stand, so only stretches that share their anchor can share a window.  A stretch
that is the same as an earlier one repeats it whole.  Where stretches differ, the
windows in the first copy of each are compared one by one.

The first occurrence, by ``doc_id`` and place, stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tekflow.llm.tables import Lists, map_lists, type_of
from tekflow.session import materialize

MIN_WORDS = 30
ROWS_OUT = 100_000
SPACES = np.isin(np.arange(256), [*b" \t\n\r\v\f"])
PLACE = ("doc_id", "word", "start")


def words_of(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word, ASCII letters lowered, its start and end in code points, and the number of its line."""
    import xxhash

    data = text.encode()
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[codes], prepend=True, append=True))
    lines = np.cumsum(codes == ord("\n"))[edges[::2]]
    if len(data) > len(text):
        edges = np.concatenate([[0], np.cumsum((codes & 0xC0) != 0x80)])[edges]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, data.lower().split())), dtype=">u8").astype(np.uint64)
    return hashes, edges[::2], edges[1::2], lines


def anchors(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of words, the place and the hash of its anchor."""
    size = (min_words + 2) // 3
    runs = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for n in range(size):
        runs *= np.uint64(0x9E3779B97F4A7C15)
        runs += hashes[n : n + len(runs)]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    width = min_words - size + 1
    # The smallest of 1, 2, 4, ... neighbours, the first of equal ones; the last step overlaps to fit the width.
    least, place, reach = runs, np.arange(len(runs)), 1
    while reach < width:
        step = min(reach, width - reach)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least, reach = runs[place], reach + step
    return place, least


def stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """The lines and stretches of each text with their place and digest; those under ``min_words`` words are left out.

    ``line`` is null for a line.  For a stretch it is the first word of the line that holds it, or -1 if it crosses lines.
    """

    def task(batches: Iterator[Lists]) -> Iterator[Lists]:
        import xxhash

        names = ("doc_id", "word", "words", "start", "end", "line", "anchor", "digest")
        for batch in batches:
            out: Lists = {n: [] for n in names}
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                hashes, starts, ends, lines = words_of(text or "")
                if len(hashes) < min_words:
                    continue
                place, least = anchors(hashes, min_words)
                opens = np.flatnonzero(np.diff(lines, prepend=-1))
                closes = np.append(opens[1:], len(lines))
                whole = closes - opens >= min_words
                first = np.flatnonzero(np.diff(place, prepend=-1))
                stop = np.append(first[1:], len(place)) + min_words - 1
                line = np.where(lines[first] == lines[stop - 1], opens[np.searchsorted(opens, first, "right") - 1], -1)
                n_lines = int(whole.sum())
                first, stop = np.concatenate([opens[whole], first]), np.concatenate([closes[whole], stop])
                data = memoryview(hashes.tobytes())
                digests = [xxhash.xxh3_64_intdigest(data[8 * a : 8 * b]) for a, b in zip(first.tolist(), stop.tolist())]
                digests = np.array(digests, dtype=np.uint64)
                anchor = np.concatenate([digests[:n_lines], least[first[n_lines:]]])
                columns = ([doc_id] * len(first), first.tolist(), (stop - first).tolist(), starts[first].tolist(),
                           ends[stop - 1].tolist(), [None] * n_lines + line.tolist(), anchor.view(np.int64).tolist(),
                           digests.view(np.int64).tolist())
                for name, column in zip(names, columns):
                    out[name] += column
                if len(out["word"]) >= ROWS_OUT:
                    yield out
                    out = {n: [] for n in names}
            if out["word"]:
                yield out

    schema = type_of(docs, "doc_id") + ", word int, words int, start int, end int, line int, anchor long, digest long"
    return map_lists(docs.select("doc_id", "text"), task, schema)


def windows(docs: DataFrame, wanted: DataFrame, min_words: int) -> DataFrame:
    """Every window of ``min_words`` words in the wanted stretches, in the columns of stretches but ``line``."""

    def task(batches: Iterator[Lists]) -> Iterator[Lists]:
        import xxhash

        names = ("doc_id", "word", "words", "start", "end", "anchor", "digest")
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                for s in spans:
                    hashes, starts, ends, _ = words_of(text[s["start"] : s["end"]] if text else "")
                    data = memoryview(hashes.tobytes())
                    # Of rows that repeat an id, only those with this text count.
                    if xxhash.xxh3_64_intdigest(data) != s["digest"] % (1 << 64):
                        continue
                    for n in range(len(hashes) - min_words + 1):
                        digest = xxhash.xxh3_64_intdigest(data[8 * n : 8 * (n + min_words)])
                        out.append((doc_id, s["word"] + n, min_words, s["start"] + int(starts[n]),
                                    s["start"] + int(ends[n + min_words - 1]), s["anchor"], digest - (digest >> 63 << 64)))
                if len(out) >= ROWS_OUT:
                    yield dict(zip(names, map(list, zip(*out))))
                    out = []
            if out:
                yield dict(zip(names, map(list, zip(*out))))

    spans = wanted.groupBy(F.col("doc_id").alias("_doc_id")).agg(
        F.collect_list(F.struct("word", "start", "end", "anchor", "digest")).alias("spans"))
    rows = docs.select("doc_id", "text").join(spans, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).drop("_doc_id")
    schema = type_of(docs, "doc_id") + ", word int, words int, start int, end int, anchor long, digest long"
    return map_lists(rows, task, schema)


def first_places(found: DataFrame, which: str = "true") -> DataFrame:
    """Where each digest stands first (``first``) and last (``last``), for those that meet the condition ``which``."""
    place = F.struct(*PLACE)
    # As a table of its own, it lets Spark split the tasks of later joins where a passage is very common.
    return materialize(found.groupBy("anchor", "digest").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.min_by(F.struct("words", "end"), place).alias("size")).where(which), "passage_dedup")


def later_ones(found: DataFrame, first: DataFrame) -> DataFrame:
    """The rows that repeat an earlier place, with that place as ``kept``."""
    repeated = first.where("first <> last").select("anchor", "digest", F.col("first").alias("kept"))
    again = found.join(repeated, ["anchor", "digest"]).where(~F.struct(*PLACE).eqNullSafe(F.col("kept")))
    return again.select(*PLACE, "words", "end", "kept")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least ``min_words`` words that stood in earlier text; ASCII case and white space don't matter.

    Returns ``doc_id``, ``start`` and ``end`` (code points, end exclusive), ``n_words``, and where the text
    at the start of the passage is kept: ``kept_doc_id`` and ``kept_start``.  Passages that overlap or touch are
    one, and one that overlaps its own earlier copy, as in a word said over and over, leaves a single round of it.

    Null and empty texts have no passages.  Each row needs an id of its own; ``cut_repeats`` takes any rows.
    """
    found = materialize(stretches(docs, min_words), "passage_dedup")
    lines, found = found.where("line is null"), found.where("line is not null")
    copies = materialize(later_ones(lines, first_places(lines, "first <> last")), "passage_dedup")
    shared = materialize(found.groupBy("anchor").count().where("count > 1").select("anchor"), "passage_dedup")
    # A stretch inside the later copy of a line is covered, and all its words stand in the first copy too.
    covered = copies.select(F.col("doc_id").alias("_doc_id"), F.col("word").alias("_word"))
    found = found.join(shared, "anchor", "left_semi").join(
        covered, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("line") == F.col("_word")), "left_anti")
    found = materialize(found.drop("line"), "passage_dedup")
    first = first_places(found)
    varied = materialize(first.groupBy("anchor").count().where("count > 1").select("anchor"), "passage_dedup")
    wanted = first.join(varied, "anchor", "left_semi").select("first.*", "size.*", "anchor", "digest")
    single = materialize(windows(docs, wanted, min_words), "passage_dedup")
    again = copies.union(later_ones(found, first)).union(later_ones(single, first_places(single, "first <> last")))
    line = Window.partitionBy("doc_id").orderBy("word", "start", F.col("words").desc())
    reached = F.max(F.col("word") + F.col("words")).over(line.rowsBetween(Window.unboundedPreceding, -1))
    again = again.withColumn("opens", F.when(F.col("word") <= reached, 0).otherwise(1))
    again = again.withColumn("run", F.sum("opens").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return again.groupBy("doc_id", "run").agg(
        F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"),
        (F.max(F.col("word") + F.col("words")) - F.min("word")).cast("long").alias("n_words"),
        F.min_by("kept", F.struct("word", "kept")).alias("kept")).select(
        "doc_id", "start", "end", "n_words", F.col("kept.doc_id").alias("kept_doc_id"),
        F.col("kept.start").cast("long").alias("kept_start"))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut passages out of the documents in which they were found, by ``doc_id``; every document stays.

    Adds ``removed``, the passages with their original places and other columns; null where there are none.
    """
    others = [c for c in passages.columns if c not in ("doc_id", "start", "end")]
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", *others))).alias("removed"))
    spans = spans.withColumnRenamed("doc_id", "_doc_id")
    rows = docs.join(spans, docs["doc_id"].eqNullSafe(spans["_doc_id"]), "left").drop("_doc_id")
    # Each kept stretch runs from the end of one removed span to the start of the next.
    kept = F.transform(F.col("removed"), lambda s, i: F.substring(
        F.col("text"), F.coalesce(F.get("removed", i - 1)["end"], F.lit(0)).cast("int") + 1,
        (s["start"] - F.coalesce(F.get("removed", i - 1)["end"], F.lit(0))).cast("int")))
    tail = F.substring(F.col("text"), F.element_at("removed", -1)["end"].cast("int") + 1, F.length("text"))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.concat(F.array_join(kept, ""), tail))
    return rows.withColumn("text", text)


def cut_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Cut every passage of at least ``min_words`` words that stood in earlier text; every row stays.

    Adds ``removed`` as ``remove_passages`` does.  Rows that repeat an id, or have none, are told apart by their texts and come in
    the order of a hash of these; rows that repeat both are one document, which is no repeat of itself.  Null and empty texts
    stay as they are, and an empty table gives no rows.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return remove_passages(docs, repeated_passages(docs, min_words))
    named = docs.withColumn("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text")))
    passages = repeated_passages(named.select("doc_id", "text").dropDuplicates(["doc_id"]), min_words)
    cut = remove_passages(named, passages)
    removed = F.transform("removed", lambda s: s.withField("kept_doc_id", s["kept_doc_id"]["doc_id"]))
    return cut.withColumns({"doc_id": F.col("doc_id.doc_id"), "removed": removed})
