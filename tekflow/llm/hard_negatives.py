"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors are scored against all rows in whole-number tiles, multiplied by Strassen's
method.  Each tile keeps a heap of the best positives, and in a second pass one
of the best negatives in the window below each positive.  Heaps of an anchor merge into one of the same size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tekflow.llm.vectors import in_blocks, matrix, own_rows, whole_vectors, width_of
from tekflow.session import materialize

LEAF = 32
TILE_ROWS = 512
LOWEST = np.iinfo(np.int64).min


def multiply(left: np.ndarray, right: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The exact product of two int64 matrices, by seven products of half the size instead of eight (Strassen).

    Sides are filled up with zeros until they can be halved as often as the shortest takes to reach ``leaf``.
    Sums that leave 64 bits on the way wrap around, which cancels out in a result that fits.
    """
    halvings = max(0, (max(min(*left.shape, right.shape[1]), 1) - 1) // leaf).bit_length()
    pad = lambda m: np.pad(m, [(0, -side % (1 << halvings)) for side in m.shape])
    return _halved(pad(left), pad(right), halvings)[: len(left), : right.shape[1]]


def _halved(a: np.ndarray, b: np.ndarray, halvings: int) -> np.ndarray:
    if not halvings:
        # Floating-point numbers are faster and as exact while every sum stays below 2**53.
        most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if most < 2**53 else a @ b
    quarters = lambda m: [half for rows in np.split(m, 2) for half in np.split(rows, 2, axis=1)]
    (a11, a12, a21, a22), (b11, b12, b21, b22) = quarters(a), quarters(b)
    product = lambda x, y: _halved(x, y, halvings - 1)
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def best_of(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest wanted scores in each row; of equal scores, the leftmost."""
    scores = np.where(wanted, scores, LOWEST)
    last = np.partition(scores, -k, axis=1)[:, [-k]] if k < scores.shape[1] else np.full((len(scores), 1), LOWEST)
    above, equal = scores > last, (scores == last) & wanted
    equal &= equal.cumsum(1) <= k - above.sum(1, keepdims=True)
    return np.nonzero(above | equal)


def tiles(anchors: pa.Table, rows: pa.Table):
    """Scores of a few anchors at a time, which of the rows have their label, and which are other rows."""
    width = width_of(anchors, rows)
    left, right = matrix(anchors["vector"], width), matrix(rows["vector"], width).T
    labels, row_labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
    own, own_row = own_rows(anchors, rows)
    for at in range(0, len(left), TILE_ROWS):
        scores = multiply(left[at : at + TILE_ROWS], right)
        other = np.ones(scores.shape, dtype=bool)
        here = (own >= at) & (own < at + TILE_ROWS)
        other[own[here] - at, own_row[here]] = False
        yield at, scores, labels[at : at + TILE_ROWS, None] == row_labels, other


def best_positives(k: int):
    def task(anchors: pa.Table, rows: pa.Table) -> dict:
        names, ids, found = anchors["row"].to_numpy(), rows["vec_id"].to_numpy(), []
        for at, scores, same, other in tiles(anchors, rows):
            anchor, row = best_of(scores, same & other, k)
            found.append((names[at + anchor], ids[row], scores[anchor, row]))
        return dict(zip(("row", "positive_id", "positive_score"), map(np.concatenate, zip(*found))))

    return task


def best_negatives(k: int):
    def task(anchors: pa.Table, rows: pa.Table) -> dict:
        names, ids, windows = anchors["row"].to_numpy(), rows["vec_id"].to_numpy(), anchors["windows"].to_pylist()
        places = max(map(len, windows))
        # An anchor with fewer windows has empty ones in the last places.
        low = np.array([[w["low"] for w in some] + [1] * (places - len(some)) for some in windows])
        high = np.array([[w["high"] for w in some] + [0] * (places - len(some)) for some in windows])
        found = []
        for at, scores, same, _ in tiles(anchors, rows):
            for n in range(places):
                least, most = (side[at : at + len(scores), n, None] for side in (low, high))
                anchor, row = best_of(scores, ~same & (100 * scores >= least) & (100 * scores <= most), k)
                found.append((names[at + anchor], np.full(len(row), n), ids[row], scores[anchor, row]))
        return dict(zip(("row", "place", "negative_id", "negative_score"), map(np.concatenate, zip(*found))))

    return task


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in a window of the positive's score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; rows that ``is_anchor`` selects are anchors.  Positives are
    the ``positives`` other rows of the anchor's label that score highest; negatives have another label and a score
    between the two percentages of the positive's.  Scores are inner products of components turned into floor(scale * x);
    ties go to the smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; nothing where no row qualifies, as in an empty table.

    Rows without a label, an id or a vector, or with a component that is null or not finite, take no part (nor do
    vectors too long for 64-bit scores, see ``whole_vectors``); shorter vectors count as filled up with zeros.  Each row that repeats an
    id is an anchor and a candidate of its own.
    """
    rows = whole_vectors(vectors.where("label is not null").withColumn("label", F.col("label").cast("long")), scale, "label")
    anchors = rows.where(is_anchor)

    def first(found: DataFrame, group: list[str], score: str, name: str, k: int, place: str) -> DataFrame:
        """Merge the heaps that the blocks return for a group."""
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), name))
        return materialize(found.withColumn(place, rank).where(F.col(place) <= k), "hard-negatives")

    pairs = first(in_blocks(anchors, rows, best_positives(positives), "row long, positive_id long, positive_score long"),
                  ["row"], "positive_score", "positive_id", positives, "place")
    # Hundredfold scores keep percentages whole.
    bounds = F.struct("place", *[(F.col("positive_score") * share).alias(side) for side, share in zip(("low", "high"), window)])
    windows = pairs.groupBy("row").agg(F.sort_array(F.collect_list(bounds)).alias("windows"))
    found = in_blocks(anchors.join(windows, "row"), rows, best_negatives(negatives),
                      "row long, place long, negative_id long, negative_score long").withColumn("place", F.col("place") + 1)
    found = first(found, ["row", "place"], "negative_score", "negative_id", negatives, "rank")
    return found.join(pairs, ["row", "place"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
