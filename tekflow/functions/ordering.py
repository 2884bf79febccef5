"""Row positions inside groups without funnelling a hot group into one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sorts each
group inside a single task, and with no ``partitionBy`` at all it moves the
whole table into one partition.  When one group holds a large share of the
rows that task becomes the job.  ``number_rows`` instead:

1. cuts the order column into ranges at approximate quantiles (the driver sees
   only the ``ranges - 1`` cut points);
2. numbers rows inside each (group, range) with a window, so a hot group is
   spread over up to ``ranges`` tasks;
3. adds to each row the count of its group's rows in the preceding ranges,
   taken from a per-(group, range) count table.

The result equals the single-window row number exactly, because the range
cut is monotone in the order value.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_cuts(df: DataFrame, order_col: str, ranges: int) -> list[float]:
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    cuts = df.select(F.col(order_col).cast("double").alias("_o")).approxQuantile("_o", probs, 0.001)
    return sorted(set(c for c in cuts if c is not None))


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order: str | list[str],
    descending: bool = False,
    out_col: str = "position",
    ranges: int | None = None,
    range_col: str | None = None,
    out_type: str = "int",
) -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its group.

    Rows are ordered by the ``order`` columns (ascending, or all descending),
    which should be unique within a group.  ``range_col`` (default: the first
    order column) must be numeric and never decrease along that order; only
    it is used to cut the ranges, so the numbering stays exact for 64-bit
    values that a double cannot hold.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    rc = range_col or order_cols[0]
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = _range_cuts(df, rc, ranges)
    if cuts:
        splits = [float("-inf")] + cuts + [float("inf")]
        ranged = df.withColumn("_ord", F.col(rc).cast("double"))
        ranged = (
            Bucketizer(splits=splits, inputCol="_ord", outputCol="_range", handleInvalid="keep")
            .transform(ranged)
            .drop("_ord")
        )
    else:
        ranged = df.withColumn("_range", F.lit(0.0))
    sort: list[Column] = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group_cols, "_range").orderBy(*sort))
    )
    counts = local.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.col("_range").desc() if descending else F.col("_range").asc()
    prior = Window.partitionBy(*group_cols).orderBy(before).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(prior), F.lit(0))).select(
        *[F.col(g).alias(f"_og{i}") for i, g in enumerate(group_cols)], F.col("_range").alias("_orange"), "_off")
    cond = [F.col("_range") == F.col("_orange")] + [F.col(g).eqNullSafe(F.col(f"_og{i}")) for i, g in enumerate(group_cols)]
    joined = local.join(offsets, cond, "inner")
    return joined.select(*df.columns, (F.col("_local") + F.col("_off")).cast(out_type).alias(out_col))


def ordered_list(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    descending: bool = True,
    chunk: int = 1 << 20,
    out_col: str = "values",
) -> DataFrame:
    """One row per group with ``value_col`` gathered in ``order_col`` order.

    Values are first gathered and sorted per (group, order-range chunk), which
    spreads the sorting of a large group across tasks; the final step only
    orders the chunk lists, whose count is the group's order span / ``chunk``.
    """
    chunk_col = F.floor(F.col(order_col).cast("double") / F.lit(float(chunk))).cast("long")
    pieces = (
        df.withColumn("_chunk", chunk_col)
        .groupBy(*group_cols, "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))),
                          asc=not descending).alias("_items"))
    )
    merged = pieces.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_chunk").alias("c"), F.col("_items").alias("i"))),
                     asc=not descending).alias("_chunks")
    )
    return merged.select(
        *group_cols,
        F.flatten(F.transform("_chunks", lambda x: F.transform(x["i"], lambda y: y["v"]))).alias(out_col),
    )
