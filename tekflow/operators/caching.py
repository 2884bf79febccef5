"""What a shared cache in front of the download service saves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tekflow.config import DEFAULT, Settings
from tekflow.operators.retrieval import count_answers, resolve_cursor_requests
from tekflow.session import materialize

LISTS = ["origin_countries", "visited_countries"]


def cached_downloads(keys: DataFrame, visited: DataFrame, requests: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per expiry time, the requests, and the answers and keys that must be built with a cache that starts empty.

    An answer is kept until it expires, so each address is built once per expiry time.  ``sent`` takes addresses as clients
    send them: the cursor and both country lists, order and repeats included.  ``tidy`` counts those with the
    same window and the same countries as one.  An empty list is no list in both.

    Only one request for each tidy address is answered, and its keys are counted, not listed.
    """
    valid = resolve_cursor_requests(requests, s).filter(F.col("status") == 200)
    valid = valid.withColumns({c: F.coalesce(c, F.array().cast("array<string>")) for c in LISTS})
    sent = valid.groupBy("expires_ms", "next_cursor_ms", "cursor_ms", *LISTS).agg(
        F.min("since_ms").alias("since_ms"), F.count(F.lit(1)).alias("n"))
    tidy = sent.withColumns({c: F.array_sort(F.array_distinct(c)) for c in LISTS}).groupBy(
        "expires_ms", "next_cursor_ms", "since_ms", *LISTS).agg(F.sum("n").alias("n_requests"), F.count(F.lit(1)).alias("n_sent"))
    # Written with their numbers, which would not be the same again if Spark made them twice.
    addresses = materialize(tidy.withColumn("request_id", F.monotonically_increasing_id()), "download-addresses")
    n_keys = count_answers(keys, visited, addresses, s)
    total = lambda times, name: F.sum(F.col("n_keys") * times).alias(name)
    return addresses.join(n_keys, "request_id").groupBy("expires_ms").agg(
        F.sum("n_requests").alias("n_requests"), F.sum("n_sent").alias("built_sent"), F.count(F.lit(1)).alias("built_tidy"),
        total(F.col("n_requests"), "keys_requests"), total(F.col("n_sent"), "keys_sent"), total(F.lit(1), "keys_tidy"))
