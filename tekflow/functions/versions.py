"""Semantic-version parsing and ordering as Column expressions.

A version text is trimmed and may carry an ``ios-`` or ``android-`` prefix;
minor and patch default to 0; prerelease and build metadata are optional
dot-separated identifiers.  Anything else is the invalid version -1.-1.-1,
which orders below every valid one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"(0|[1-9][0-9]*)"
_IDS = r"[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*"
VERSION_PATTERN = (
    rf"^(?:(ios|android)-)?{_NUM}(?:\.{_NUM})?(?:\.{_NUM})?(?:-({_IDS}))?(?:\+({_IDS}))?\z"
)


def version_groups(text: Column) -> Column:
    """The six capture groups of a trimmed version text as an array, or null if it does not parse.

    One ``regexp_replace`` writes all groups into a delimited text, so the
    pattern runs once per row however often the groups are used later.
    Group texts never contain the delimiter.
    """
    t = F.trim(text)
    joined = F.regexp_replace(t, VERSION_PATTERN, "$1|$2|$3|$4|$5|$6")
    return F.when(F.coalesce(t.rlike(VERSION_PATTERN), F.lit(False)), F.split(joined, r"\|", -1))


def finish_version(g: Column) -> Column:
    """Struct(valid, platform, major, minor, patch, prerelease, metadata) from ``version_groups``."""

    def grp(i: int) -> Column:
        return F.coalesce(F.get(g, i - 1), F.lit(""))

    major = grp(2).try_cast("int")
    minor = F.when(grp(3) == "", F.lit(0)).otherwise(grp(3).try_cast("int"))
    patch = F.when(grp(4) == "", F.lit(0)).otherwise(grp(4).try_cast("int"))
    valid = g.isNotNull() & major.isNotNull() & minor.isNotNull() & patch.isNotNull()
    return F.struct(
        valid.alias("valid"),
        F.when(valid, grp(1)).otherwise(F.lit("")).alias("platform"),
        F.when(valid, major).otherwise(F.lit(-1)).alias("major"),
        F.when(valid, minor).otherwise(F.lit(-1)).alias("minor"),
        F.when(valid, patch).otherwise(F.lit(-1)).alias("patch"),
        F.when(valid, grp(5)).otherwise(F.lit("")).alias("prerelease"),
        F.when(valid, grp(6)).otherwise(F.lit("")).alias("metadata"),
    )


def parse_version_literal(spark, text: str) -> dict:
    """Parse one version text given on the driver (a parameter, not data)."""
    row = spark.range(1).select(finish_version(version_groups(F.lit(text))).alias("v")).first()
    return row["v"].asDict()


def version_text(v: Column) -> Column:
    """Printed form: major.minor.patch, then -prerelease and +metadata when present."""
    base = F.concat_ws(".", v["major"].cast("string"), v["minor"].cast("string"), v["patch"].cast("string"))
    return F.concat(
        base,
        F.when(v["prerelease"] != "", F.concat(F.lit("-"), v["prerelease"])).otherwise(F.lit("")),
        F.when(v["metadata"] != "", F.concat(F.lit("+"), v["metadata"])).otherwise(F.lit("")),
    )


def version_order_key(v: Column) -> Column:
    """A struct whose natural ordering is version precedence (metadata ignored).

    Numbers compare numerically; a release ranks above its prereleases;
    prereleases compare as plain text.
    """
    return F.struct(
        v["major"].alias("a"),
        v["minor"].alias("b"),
        v["patch"].alias("c"),
        (v["prerelease"] == "").alias("release"),
        v["prerelease"].alias("pre"),
    )
