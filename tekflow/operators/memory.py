"""Values that can be used once, are remembered for a while, and can then be used anew.

Token ids and key texts work this way: whether a use counts depends on the one
that counted before it.  Replaying that row by row would put all uses of a value into one task.  But memory
ends on a fixed grid (midnights, bucket ends), so of all uses between two points of the grid
only the first can count.  Spark keeps just that one, with partial sums before the shuffle; what is left
of a value is one use per stretch of the grid, however often it was used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def counted_uses(uses: DataFrame, key: str, order: list[str], free_from: Callable[[Column], Column], grid_ms: int,
                 grid_start: int = 0) -> DataFrame:
    """The rows of ``uses`` that count, if all are taken in ``order`` (its first column is the time).

    A use counts unless its ``key`` is remembered.  One that counts at ``t`` is remembered up to, but not at,
    ``free_from(t)``, which never falls with ``t`` and lies at ``grid_start`` plus a multiple of ``grid_ms``.
    """
    others = [c for c in uses.columns if c != key and c not in order]
    stretch = F.col(order[0]) - F.pmod(F.col(order[0]) - F.lit(grid_start), F.lit(grid_ms).cast("long"))
    first = uses.groupBy(key, stretch.alias("_stretch")).agg(F.min(F.struct(*order, *others)).alias("_use"))
    kind = first.schema["_use"].dataType.simpleString()
    lists = first.groupBy(key).agg(F.sort_array(F.collect_list("_use")).alias("_uses"))
    start = F.struct(F.lit(-(1 << 63)).cast("long").alias("free"), F.array().cast(f"array<{kind}>").alias("counted"))

    def take(so_far: Column, use: Column) -> Column:
        taken = F.struct(free_from(use[order[0]]).cast("long").alias("free"), F.concat(so_far["counted"], F.array(use)).alias("counted"))
        return F.when(use[order[0]] >= so_far["free"], taken).otherwise(so_far)

    counted = F.aggregate("_uses", start, take, lambda result: result["counted"])
    return lists.select(key, F.explode(counted).alias("_use")).select(key, "_use.*").select(*uses.columns)
