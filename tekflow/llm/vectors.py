"""Vectors as whole numbers, and blocks of them for exact scoring."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tekflow.session import materialize, ship_package

BLOCK_ROWS = 16_384
# With squares that sum to less, no score leaves the 64-bit integers, a hundred times it included.
MAX_SQUARES = 2.0**55


def whole_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id``, ``vector`` (each component x as floor(scale * x)), a number ``row`` for each row, and the ``others``.

    Rows are left out where an id, a vector or a component is null, a component isn't finite, or the
    squares of the whole numbers sum to ``MAX_SQUARES`` or more.  The rows are written once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.monotonically_increasing_id().alias("row"), *others)
    return materialize(rows.where(squares() < MAX_SQUARES), "vectors")


def squares():
    return F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x.cast("double"))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    lists = vectors.combine_chunks()
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < pc.list_value_length(lists).to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy()
    return out


def width_of(*tables: pa.Table) -> int:
    return max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in tables)


def in_blocks(queries: DataFrame, rows: DataFrame, task: Callable[[pa.Table, pa.Table], dict], schema: str,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hand every block of queries to ``task`` together with every block of rows, each by ascending ``vec_id``.

    Both tables are dealt evenly by ``row``, so no id or vector makes a block large, and there are at
    least as many blocks of rows as Spark has cores.
    """
    spark = rows.sparkSession
    ship_package(spark)
    left = -(-queries.count() // block_rows) or 1
    right = max(-(-rows.count() // block_rows), spark.sparkContext.defaultParallelism)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = queries.toDF(*queries.columns).withColumn("_left", F.pmod("row", F.lit(left)).cast("int")).withColumn("_right", each(right))
    rows = rows.withColumn("_right", F.pmod("row", F.lit(right)).cast("int")).withColumn("_left", each(left))
    fields = pa.schema([(name, pa.int64()) for name in schema.replace(" long", "").split(", ")])

    def run(some: pa.Table, others: pa.Table) -> pa.Table:
        if not len(some) or not len(others):
            return fields.empty_table()
        return pa.table(task(some.sort_by("vec_id"), others.sort_by("vec_id")), schema=fields)

    return queries.groupBy("_left", "_right").cogroup(rows.groupBy("_left", "_right")).applyInArrow(run, schema)


def own_rows(some: pa.Table, others: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Where the same row stands in both tables."""
    _, left, right = np.intersect1d(some["row"].to_numpy(), others["row"].to_numpy(), return_indices=True)
    return left, right
