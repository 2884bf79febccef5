"""Reading the document tables, and Python tasks over their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tekflow.session import ship_package
from tekflow.sources.tables import table_path

Lists = dict[str, list]
ROWS_AT_ONCE = 500


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of ``folder``; only the columns a job selects are read."""
    return spark.read.parquet(table_path(folder, name))


def type_of(docs: DataFrame, name: str) -> str:
    """Schema text of one column, to open the schema of a Python task's output."""
    return f"`{name}` {docs.schema[name].dataType.simpleString()}"


def keep_columns(docs: DataFrame, job: Callable[[DataFrame], DataFrame], *needed: str) -> DataFrame:
    """Run a job that returns rows of its input with only the ``needed`` columns in sight.

    All others come back as they were, whatever names the job uses itself.
    """
    needed = [c for c in needed if c in docs.columns]
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in needed])
    done = job(docs.select(*needed, others.alias("_others")))
    return done.select(*[F.col(c) if c in needed else F.col("_others")[c].alias(c) for c in docs.columns])


def map_lists(rows: DataFrame, task: Callable[[Iterator[Lists]], Iterator[Lists]], schema: str) -> DataFrame:
    """Run a Python task over each partition, in batches of named lists; integers stay exact beside nulls."""
    ship_package(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A batch may hold tens of megabytes; only a part of it is turned into Python values at a time.
        parts = (batch.slice(at, ROWS_AT_ONCE) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))
        for out in task(part.to_pydict() for part in parts):
            yield pa.RecordBatch.from_pydict(out, schema=fields)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)
