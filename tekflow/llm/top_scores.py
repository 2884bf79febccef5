"""Exact top-k search by distributed histogram selection.

Every query is scored against every row, block by block.  Scores are never
stored: each pass counts them by their next digit, the counts of all blocks are
added up, and the digit is chosen in which the k-th highest score of the query
lies.  When all digits are known, one more pass returns the scores above that value and,
of those equal to it, the ones with the smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tekflow.llm.vectors import in_blocks, matrix, own_rows, squares, whole_vectors, width_of
from tekflow.session import materialize

DIGIT_BITS = 8
SCORES_AT_ONCE = 1 << 20


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, in the fastest type that holds all sums."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def scored(queries: pa.Table, rows: pa.Table, reach: int):
    """Scores plus ``reach`` of a few queries at a time with the place of the first; -1 for the query's own row."""
    width = width_of(queries, rows)
    left, right = matrix(queries["vector"], width), matrix(rows["vector"], width)
    own, own_row = own_rows(queries, rows)
    step = max(1, SCORES_AT_ONCE // len(right))
    for at in range(0, len(left), step):
        scores = products(left[at : at + step], right) + reach
        here = (own >= at) & (own < at + step)
        scores[own[here] - at, own_row[here]] = -1
        yield at, scores


def count_digits(reach: int, shift: int, bits: int):
    """Count scores by the ``bits`` bits above ``shift``, for queries whose higher bits are known."""

    def task(queries: pa.Table, rows: pa.Table) -> dict:
        known, needed, names = (queries[c].to_numpy() for c in ("known", "needed", "row"))
        found = []
        for at, scores in scored(queries, rows, reach):
            n, digits = len(scores), scores >> shift
            inside = digits >> bits == known[at : at + n, None]
            # All other scores are counted in a place of their own, which is cut off.
            place = np.where(inside, digits & ((1 << bits) - 1), 1 << bits) + (np.arange(n) * ((1 << bits) + 1))[:, None]
            counts = np.bincount(place.ravel(), minlength=n * ((1 << bits) + 1)).reshape(n, -1)[:, :-1]
            # A digit with enough scores above it in this block alone can't be the one.
            above = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            query, digit = np.nonzero((counts > 0) & (above < needed[at : at + n, None]))
            found.append((names[at + query], digit, counts[query, digit]))
        return dict(zip(("row", "digit", "n"), map(np.concatenate, zip(*found))))

    return task


def take_highest(reach: int):
    """The scores above the k-th of each query, and as many equal to it as are needed, by ascending id."""

    def task(queries: pa.Table, rows: pa.Table) -> dict:
        last, needed, names, ids = (queries[c].to_numpy() for c in ("known", "needed", "row", "vec_id"))
        found = []
        for at, scores in scored(queries, rows, reach):
            query, row = np.nonzero(scores >= last[at : at + len(scores), None])
            score = scores[query, row]
            equal = score == last[at + query]
            # The place of each equal score among those of its query.
            place = equal.cumsum() - (equal.cumsum() - equal)[np.searchsorted(query, query)]
            keep = ~equal | (place <= needed[at + query])
            query, row, score = query[keep], row[keep], score[keep]
            found.append((names[at + query], ids[at + query], rows["vec_id"].to_numpy()[row], score - reach))
        return dict(zip(("row", "query_id", "vec_id", "score"), map(np.concatenate, zip(*found))))

    return task


def highest_scores(vectors: DataFrame, is_query: Column, k: int, scale: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` selects, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; scores are exact, on components turned into floor(scale * x).
    Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id), ``vec_id`` and ``score``; all other rows
    where there are fewer than ``k``, and none for an empty table.

    Rows without an id, without a vector or with a component that is null or not finite take no part (nor do vectors too
    long for 64-bit scores, see ``whole_vectors``); shorter vectors count as filled up with zeros.  Each row that repeats an id
    is a query and a candidate of its own.
    """
    rows = whole_vectors(vectors, scale)
    n, longest = rows.agg(F.count("*"), F.max(squares())).first()
    reach = int((longest or 0) * (1 + 1e-9)) + 1  # No score is further from zero.
    state = rows.where(is_query).withColumns({"known": F.lit(0).cast("long"), "needed": F.lit(min(k, max(n - 1, 0))).cast("long")})
    state = state.where("needed > 0")
    shift = (2 * reach).bit_length()
    while shift:
        bits = min(DIGIT_BITS, shift)
        shift -= bits
        counts = in_blocks(state, rows, count_digits(reach, shift, bits), "row long, digit long, n long")
        counts = counts.groupBy("row", "digit").agg(F.sum("n").alias("n")).join(state.select("row", "needed"), "row")
        so_far = F.sum("n").over(Window.partitionBy("row").orderBy(F.desc("digit")))
        found = counts.withColumn("_above", so_far - F.col("n")).where("_above < needed").groupBy("row").agg(
            F.min(F.struct("digit", "_above")).alias("_found"))
        state = materialize(state.join(found, "row").select(
            "vec_id", "vector", "row", (F.col("known") * (1 << bits) + F.col("_found.digit")).alias("known"),
            (F.col("needed") - F.col("_found._above")).alias("needed")), "top-scores")
    best = in_blocks(state, rows, take_highest(reach), "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
