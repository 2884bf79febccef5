"""What onlookers can learn: fake uploads told by their size, and published keys that give away their common owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tekflow.config import INTERVALS_PER_DAY

# All that a download reveals of a key beside its text and times of use.
LOOKS = ["release_ms", "report_type", "country_origin", "visited", "onset_day"]


def size_gap(uploads: DataFrame, by: str = "kind") -> DataFrame:
    """How far the sizes of fake and real uploads differ, per ``by``; groups without both are left out.

    ``uploads`` has ``size`` and a boolean ``fake``.  ``gap`` is the largest difference, over all sizes, of the shares of fake
    and of real uploads up to that size: 0 for the same distribution, 1 if one size tells all of them apart.
    Uploads are first counted per size, so the running sums meet no more rows than there are sizes.
    """
    sizes = uploads.groupBy(by, "size").agg(F.count_if("fake").alias("n_fake"), F.count_if(~F.col("fake")).alias("n_real"))
    kind = Window.partitionBy(by)
    up_to = kind.orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda n: F.sum(n).over(up_to) / F.sum(n).over(kind)
    both = (F.sum("n_fake").over(kind) > 0) & (F.sum("n_real").over(kind) > 0)
    shares = sizes.withColumn("gap", F.when(both, F.abs(share("n_fake") - share("n_real"))))
    mean = lambda n: F.sum(F.col("size") * F.col(n)) / F.sum(n)
    return shares.filter(F.col("gap").isNotNull()).groupBy(by).agg(
        F.sum("n_fake").alias("n_fake"), F.sum("n_real").alias("n_real"),
        mean("n_fake").alias("mean_fake"), mean("n_real").alias("mean_real"), F.max("gap").alias("gap"))


def with_looks(keys: DataFrame) -> DataFrame:
    """``LOOKS`` and ``upload_id`` of each key; ``keys`` has ``visited_countries`` as the bridge holds them."""
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return keys.select(
        "upload_id", "release_ms", zero("report_type").alias("report_type"), F.rtrim("country_origin").alias("country_origin"),
        F.array_sort(F.array_distinct(F.transform("visited_countries", lambda c: F.rtrim(c)))).alias("visited"),
        (F.floor(F.col("rolling_start_number") / F.lit(INTERVALS_PER_DAY)) + zero("days_since_onset")).alias("onset_day"))


def linkable_uploads(keys: DataFrame) -> DataFrame:
    """Per upload, how many of its keys can be told to be one person's.

    ``keys`` are all published keys of some release buckets; ``upload_id`` is null where it doesn't matter.  Keys with the
    same ``LOOKS`` hide each other, unless all of them, two or more, came with one upload: then they are tied to
    each other.  Returns ``n_keys``, ``n_tied`` and ``largest_tied``, the largest such group, for each upload.
    """
    # Counted per upload first: a crowd of keys that look the same is a few numbers before it meets in one place.
    parts = with_looks(keys).groupBy(*LOOKS, "upload_id").agg(F.count(F.lit(1)).alias("n"))
    groups = parts.groupBy(*LOOKS).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_uploads"), F.min("upload_id").alias("upload_id"))
    tied = groups.filter((F.col("n_uploads") == 1) & (F.col("n") > 1) & F.col("upload_id").isNotNull()).groupBy("upload_id").agg(
        F.sum("n").alias("n_tied"), F.max("n").alias("largest_tied"))
    uploads = keys.filter(F.col("upload_id").isNotNull()).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_keys"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return uploads.join(tied, "upload_id", "left").select("upload_id", "n_keys", zero("n_tied"), zero("largest_tied"))
