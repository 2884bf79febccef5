"""An operator's own chain of rules over whole uploads.

A rule works on the upload's key list as one value, so a chain is a single
projection: no key leaves its upload and nothing is shuffled.  Rules may also
read the other columns of the upload: its time, token claims and client.

What no Column expression can state is written as a table function in Python.  It
runs where the upload is, too, but costs a round trip to a Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tekflow.config import INTERVALS_PER_DAY
from tekflow.operators import rules as R
from tekflow.session import ship_package


class Refused(Exception):
    """Raised by a table function to refuse the upload."""


@dataclass(frozen=True)
class UploadRule:
    """``rejects`` tells from the key list whether the upload is refused; ``keys`` gives the list that goes on.

    ``table`` does both as a table function: from the upload's row it yields each key that goes on, as a Row or a dict, or raises
    ``Refused``.  It isn't called for uploads without keys or refused before.
    """

    name: str
    keys: Callable[[Column], Column] | None = None
    rejects: Callable[[Column], Column] | None = None
    table: Callable[[Row], Iterable[Row | dict]] | None = None


def with_period(keys: Column, period: Callable[[Column], Column]) -> Column:
    """The key list with another rolling period in each key."""
    return F.transform(keys, lambda k: F.when(k.isNotNull(), k.withField("rolling_period", period(k))))


REPAIR_ZERO_PERIOD = UploadRule("repair_zero_period", lambda keys: with_period(
    keys, lambda k: F.when(k["rolling_period"] == 0, F.lit(INTERVALS_PER_DAY)).otherwise(k["rolling_period"])))
FULL_PERIOD_ON_IOS = UploadRule("force_full_period", lambda keys: F.when(
    F.col("os") == "ios", with_period(keys, lambda k: F.lit(INTERVALS_PER_DAY))).otherwise(keys))
DROP_FAKE_KEYS = UploadRule("drop_fake_keys", lambda keys: F.filter(keys, R.not_fake_key))
STRICT_PERIOD = UploadRule("strict_period", rejects=lambda keys: F.exists(
    keys, lambda k: ~F.coalesce(R.period_ok(k), F.lit(False))))
DROP_FUTURE_KEYS = UploadRule("drop_future_keys", lambda keys: F.filter(keys, R.not_future))

MODIFIERS = (REPAIR_ZERO_PERIOD, FULL_PERIOD_ON_IOS)
FILTERS = (DROP_FAKE_KEYS, STRICT_PERIOD, DROP_FUTURE_KEYS)


def through_table(uploads: DataFrame, rule: UploadRule) -> DataFrame:
    """Run the table function of a rule on each upload."""
    table = rule.table

    class Stage:
        def eval(self, upload: Row):
            if upload["rejected_by"] is not None or not upload["keys"]:
                yield upload["keys"], False
                return
            try:
                yield list(table(upload)), False
            except Refused:
                yield None, True

    ship_package(uploads.sparkSession)
    result = StructType().add("_keys", uploads.schema["keys"].dataType).add("_refused", BooleanType())
    stage = F.udtf(Stage, returnType=result)
    done = uploads.lateralJoin(stage(F.struct(*[F.col(f"`{c}`").outer() for c in uploads.columns])))
    refused = F.when(F.col("_refused"), F.lit(rule.name))
    return done.withColumns({"keys": F.col("_keys"), "rejected_by": F.coalesce("rejected_by", refused)}).drop("_keys", "_refused")


def apply_rules(uploads: DataFrame, modifiers: Sequence[UploadRule] = MODIFIERS,
                filters: Sequence[UploadRule] = FILTERS) -> DataFrame:
    """Run all modifiers, then all filters, in order; adds ``rejected_by`` and replaces ``keys``.

    ``uploads`` are parsed, not malformed, and carry claims and client columns.  The first rule that refuses an upload
    ends its chain: ``rejected_by`` names it and ``keys`` is null.
    """
    df = uploads.withColumn("rejected_by", F.lit(None).cast("string"))
    for rule in (*modifiers, *filters):
        if rule.rejects is not None:
            refused = F.when(F.coalesce(rule.rejects(F.col("keys")), F.lit(False)), F.lit(rule.name))
            df = df.withColumn("rejected_by", F.coalesce("rejected_by", refused))
        if rule.keys is not None:
            df = df.withColumn("keys", rule.keys(F.col("keys")))
        if rule.table is not None:
            df = through_table(df, rule)
    return df.withColumn("keys", F.when(F.col("rejected_by").isNull(), F.col("keys")))
