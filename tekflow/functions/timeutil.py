"""Bucket and day arithmetic on epoch-millisecond columns.

Everything is 64-bit integer arithmetic, so results do not depend on the
session time zone.  ``pmod`` keeps the floor correct for negative inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tekflow.config import DAY_MS, INTERVAL_MS, INTERVALS_PER_DAY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c, step: int) -> Column:
    """Largest multiple of ``step`` not above ``c``."""
    c = _col(c).cast("long")
    return c - F.pmod(c, F.lit(step).cast("long"))


def next_bucket(c, step: int) -> Column:
    """Start of the bucket after the one holding ``c``; a boundary moves one bucket on."""
    return floor_to(c, step) + F.lit(step).cast("long")


def bucket_end(c, step: int) -> Column:
    """Last millisecond of the bucket holding ``c``."""
    return next_bucket(c, step) - F.lit(1).cast("long")


def day_number(ms) -> Column:
    """Days since 1970-01-01 UTC of an epoch-millisecond instant."""
    return F.floor(_col(ms).cast("long") / F.lit(DAY_MS)).cast("long")


def key_day(rsn) -> Column:
    """Days since 1970-01-01 of a rolling start number."""
    return F.floor(_col(rsn).cast("long") / F.lit(INTERVALS_PER_DAY)).cast("long")


def expiry_ms(rsn, rp, skew_ms: int) -> Column:
    """End of a key's use plus the clock-skew allowance, in 64-bit milliseconds."""
    return (_col(rsn).cast("long") + _col(rp).cast("long")) * F.lit(INTERVAL_MS) + F.lit(skew_ms).cast("long")


def release_ms(expiry, received, bucket_ms: int) -> Column:
    """First bucket start strictly after both the expiry and the arrival."""
    return next_bucket(F.greatest(_col(expiry).cast("long"), _col(received).cast("long")), bucket_ms)


def is_multiple(c, step: int) -> Column:
    return F.pmod(_col(c).cast("long"), F.lit(step).cast("long")) == 0


def strict_iso_day(text) -> Column:
    """Days since epoch of a strict ``yyyy-MM-dd`` text, else null."""
    t = _col(text)
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(ok, F.unix_date(F.try_to_date(t, "yyyy-MM-dd")).cast("long"))
