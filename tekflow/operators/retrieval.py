"""Download-side operators: judging requests and selecting keys to release.

A key becomes downloadable once both its expiry (end of use plus skew) and its
arrival lie before the current bucket.  For bucket-aligned cursors that is
``since < release_ms <= floorB(now)``, so request serving is an equi-join on
``release_ms`` (or on the key day for by-day downloads) instead of a range
join, and the hot-bucket case is left to AQE's skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tekflow.config import DAY_MS, DEFAULT, INTERVAL_MS, INTERVALS_PER_DAY, Settings
from tekflow.functions.timeutil import floor_to, is_multiple, key_day, next_bucket, release_ms
from tekflow.session import materialize, ship_package


def with_release(keys: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Add ``release_ms``: the first bucket start after expiry and arrival."""
    return keys.withColumn("release_ms", release_ms("expiry_ms", "received_at_ms", s.bucket_ms))


def released_between(since: int, now: int, s: Settings = DEFAULT, expiry: Column | None = None) -> Column:
    """``since <= greatest(expiry, received_at) < floorB(now)`` in a form Parquet can push.

    ``greatest`` itself is not pushed to the scan; the equivalent split form
    below is, whole.
    """
    exp = F.col("expiry_ms") if expiry is None else expiry
    until = now - now % s.bucket_ms
    return (
        ((exp >= F.lit(since)) | (F.col("received_at_ms") >= F.lit(since)))
        & (exp < F.lit(until))
        & (F.col("received_at_ms") < F.lit(until))
    )


def keys_since(keys: DataFrame, since: int, now: int, s: Settings = DEFAULT) -> DataFrame:
    """Keys released at or after ``since`` and before the bucket holding ``now``."""
    return keys.filter(released_between(since, now, s))


def keys_since_with_skew(keys: DataFrame, since: int, now: int, skew_ms: int, s: Settings = DEFAULT) -> DataFrame:
    """``keys_since`` with the expiry recomputed from ``skew_ms`` at query time."""
    exp = (F.col("rolling_start_number").cast("long") + F.col("rolling_period").cast("long")) * F.lit(INTERVAL_MS) + F.lit(
        skew_ms
    ).cast("long")
    return keys.filter(released_between(since, now, s, expiry=exp))


def _code_match(col: str, countries: list[str]) -> Column:
    """Stored code equals one of ``countries`` once its trailing spaces are dropped.

    The ``startswith`` disjunction is implied by the exact test and is pushed
    into the Parquet scan as a prefilter.
    """
    wanted = sorted(set(c for c in countries if c is not None and c != ""))
    if not wanted:
        return F.lit(False)
    prefix = None
    for c in wanted:
        p = F.col(col).startswith(c)
        prefix = p if prefix is None else prefix | p
    return prefix & F.rtrim(F.col(col)).isin(wanted)


def keys_by_origin(keys: DataFrame, countries: list[str] | None) -> DataFrame:
    """Keys whose origin is listed; a null or empty list keeps everything."""
    if not countries:
        return keys
    return keys.filter(_code_match("country_origin", countries))


def keys_by_visited(keys: DataFrame, visits: DataFrame, countries: list[str] | None) -> DataFrame:
    """Keys with at least one bridge row for a listed country, each once.

    A left-semi join emits each key at most once however many of its visits
    match, so no DISTINCT is needed; orphan bridge rows never match.
    """
    if not countries:
        return keys
    hits = visits.filter(_code_match("country", countries)).select("exposed_id")
    return keys.join(hits, "exposed_id", "left_semi")


def resolve_cursor_requests(requests: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Clamp each cursor to the retention window and judge it.

    Adds ``since_ms``, ``status`` (400 unaligned, 404 not before now, else
    200), ``next_cursor_ms`` and ``expires_ms``.
    """
    now = F.col("now_ms")
    minimum = next_bucket(now - F.lit(s.retention_ms), s.bucket_ms)
    since = F.when(F.col("cursor_ms").isNull() | (F.col("cursor_ms") < minimum), minimum).otherwise(F.col("cursor_ms"))
    return (
        requests.withColumn("since_ms", since)
        .withColumn(
            "status",
            F.when(~is_multiple("since_ms", s.bucket_ms), F.lit(400))
            .when(~(F.col("since_ms") < now), F.lit(404))
            .otherwise(F.lit(200)),
        )
        .withColumn("next_cursor_ms", floor_to(now, s.bucket_ms))
        .withColumn("expires_ms", floor_to(now, s.bucket_ms) + F.lit(s.bucket_ms))
    )


def resolve_day_requests(requests: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Judge download-by-day requests and add their publication window."""
    after = F.col("published_after_ms")
    return requests.withColumn(
        "status",
        F.when(~is_multiple("key_date_ms", DAY_MS), F.lit(404))
        .when(after.isNotNull() & ~is_multiple(after, s.bucket_ms), F.lit(400))
        .when(after.isNotNull() & ~(after < F.col("now_ms")), F.lit(404))
        .otherwise(F.lit(200)),
    ).withColumns(
        {
            "published_until_ms": floor_to("now_ms", s.bucket_ms),
            "expires_ms": floor_to("now_ms", s.bucket_ms) + F.lit(s.bucket_ms),
        }
    )


def day_filter(key_date: int, after: int | None, until: int, now: int, s: Settings = DEFAULT) -> Column:
    """Predicate of the by-day query for scalar arguments."""
    d = key_date // INTERVAL_MS
    embargo = (now - now % s.bucket_ms) - s.skew_ms
    cond = (
        (F.col("rolling_start_number") >= F.lit(d))
        & (F.col("rolling_start_number") < F.lit(d + INTERVALS_PER_DAY))
        & (F.col("received_at_ms") < F.lit(until))
        & ((F.col("rolling_start_number").cast("long") + F.col("rolling_period").cast("long")) * F.lit(INTERVAL_MS) < F.lit(embargo))
    )
    if after is not None:
        cond = cond & (F.col("received_at_ms") >= F.lit(after))
    return cond


def keys_for_day(
    keys: DataFrame, key_date: int, after: int | None, until: int | None, now: int, s: Settings = DEFAULT
) -> DataFrame:
    """Keys of one key date that arrived in ``[after, until)`` and ended before the embargo."""
    if until is None:
        until = now - now % s.bucket_ms
    return keys.filter(day_filter(key_date, after, until, now, s))


def device_keys_for_batch(device_keys: DataFrame, release: int, s: Settings = DEFAULT) -> DataFrame:
    """Device keys that arrived in the batch ending at ``release``; no embargo."""
    if release % s.device_bucket_ms != 0:
        raise ValueError(f"release {release} is not a multiple of {s.device_bucket_ms}")
    return device_keys.filter(
        (F.col("received_at_ms") >= F.lit(release - s.device_bucket_ms)) & (F.col("received_at_ms") < F.lit(release))
    )


def _clean_codes(col: str) -> Column:
    """A request's country list without nulls, empties and repeats; null when nothing is left."""
    arr = F.array_distinct(F.filter(F.coalesce(F.col(col), F.array().cast("array<string>")), lambda x: x.isNotNull() & (x != "")))
    return arr


def _is_unfiltered(col: str) -> Column:
    return F.col(col).isNull() | (F.size(F.col(col)) == 0)


def _wanted(col: str) -> Column:
    """A request's cleaned country list in a fixed order; null for no filter."""
    return F.when(_is_unfiltered(col), F.lit(None).cast("array<string>")).otherwise(F.array_sort(_clean_codes(col)))


def _with_countries(keys: DataFrame, visited: DataFrame, s: Settings) -> DataFrame:
    """Stored keys with ``release_ms``, ``o`` (trimmed origin) and ``v`` (trimmed visits, sorted)."""
    key_visits = visited.groupBy("exposed_id").agg(F.array_sort(F.collect_set(F.rtrim("country"))).alias("v"))
    return with_release(keys, s).join(key_visits, "exposed_id", "left").withColumns(
        {"o": F.rtrim("country_origin"), "v": F.coalesce("v", F.array().cast("array<string>"))})


def count_answers(keys: DataFrame, visited: DataFrame, valid: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """``request_id`` and ``n_keys``, the length of its answer, for requests that ``resolve_cursor_requests`` accepted.

    Keys of one release bucket with the same countries answer the same requests, so they are counted together.  Each
    different filter gets the number of its keys released up to the start and the end of every window asked for; an
    answer's length is the difference of two such numbers.  No key is repeated per request.
    """
    kind = F.struct("o", "v").alias("kind")
    kinds = materialize(_with_countries(keys, visited, s).groupBy("release_ms", kind).agg(F.count(F.lit(1)).alias("n")), "key-kinds")
    asked = valid.select("request_id", "since_ms", "next_cursor_ms",
                         F.struct(_wanted("origin_countries").alias("o"), _wanted("visited_countries").alias("v")).alias("filter"))
    # Null stands for any country.
    anywhere = F.array(F.lit(None).cast("string"))
    filters = asked.select("filter").distinct().withColumn("_o", F.explode(F.coalesce("filter.o", anywhere))).withColumn(
        "_v", F.explode(F.coalesce("filter.v", anywhere)))
    places = kinds.select("kind").distinct().withColumn("_ko", F.explode(F.array_union(F.array("kind.o"), anywhere))).withColumn(
        "_kv", F.explode(F.array_union("kind.v", anywhere)))
    fits = filters.join(places, F.col("_o").eqNullSafe(F.col("_ko")) & F.col("_v").eqNullSafe(F.col("_kv"))).select("filter", "kind").distinct()
    released = fits.join(kinds, "kind").groupBy("filter", "release_ms").agg(F.sum("n").alias("n"))
    end = lambda at, sign: F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign"))
    ends = asked.select("request_id", "filter", F.explode(F.array(end("since_ms", -1), end("next_cursor_ms", 1))).alias("end")).select(
        "request_id", "filter", "end.*")
    until = ends.select("filter", "at").distinct().join(released, "filter").filter("release_ms <= at").groupBy("filter", "at").agg(
        F.sum("n").alias("n"))
    return ends.join(until, ["filter", "at"], "left").groupBy("request_id").agg(
        F.sum(F.col("sign") * F.coalesce("n", F.lit(0))).alias("n_keys"))


# Largest number of list entries assembled into one Arrow batch.
_BATCH_ENTRIES = 2_000_000
# The requests of a day are dealt to at most so many tasks, each of which gets the day's keys.
_TASKS_PER_DAY = 4


def _halves(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, pa.Table]:
    """The keys, newest first, and the requests of one group."""
    rows = pa.Table.from_batches(batches)
    is_key = rows.column("exposed_id").is_valid()
    return rows.filter(is_key).sort_by([("exposed_id", "descending")]), rows.filter(pc.invert(is_key))


def _lists(key_data: pa.ChunkedArray, answers: Iterator[tuple[tuple, np.ndarray]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per answer: its values and the texts of the chosen keys, built with ``take`` and list offsets.

    Batches go out as soon as they are full, so a task never holds all of its answers.
    """
    texts = pa.concat_arrays(key_data.chunks) if key_data.num_chunks else pa.array([], pa.string())
    rows, chosen, offsets = [], [], [0]

    def batch() -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts.take(pa.array(np.concatenate(chosen))))
        return pa.record_batch([*(pa.array(c, t) for c, t in zip(zip(*rows), schema.types)), lists], schema=schema)

    for row, mask in answers:
        places = np.flatnonzero(mask)
        if rows and offsets[-1] + len(places) > _BATCH_ENTRIES:
            yield batch()
            rows, chosen, offsets = [], [], [0]
        rows.append(row)
        chosen.append(places)
        offsets.append(offsets[-1] + len(places))
    if rows:
        yield batch()


_ANSWER_SCHEMA = pa.schema([("request_id", pa.int64()), ("_chunk", pa.int32()), ("since_ms", pa.int64()),
                            ("next_cursor_ms", pa.int64()), ("expires_ms", pa.int64()), ("_keys", pa.list_(pa.string()))])


def _matches(keys: pa.Table, reqs: pa.Table) -> Iterator[tuple[tuple, np.ndarray]]:
    """Per request of one day (and key chunk): its values and a mask of the keys that answer it.

    Masks are vectorized work, shared by requests that ask alike.
    """
    reqs = reqs.sort_by([("_rs", "ascending"), ("_rn", "ascending")])
    n = keys.num_rows
    origin, visits = (keys.column(c).combine_chunks() for c in ("o", "v"))
    release = keys.column("release_ms").to_numpy()
    flat, parents = pc.list_flatten(visits), pc.list_parent_indices(visits).to_numpy()
    is_in = lambda values, wanted: pc.fill_null(pc.is_in(values, value_set=pa.array(wanted, pa.string())), False).to_numpy(
        zero_copy_only=False)

    @lru_cache(8)
    def in_window(since, until):
        return (release > since) & (release <= until)

    @lru_cache(64)
    def from_origin(wanted):
        return is_in(origin, wanted)

    @lru_cache(64)
    def visited_some(wanted):
        return np.bincount(parents[is_in(flat, wanted)], minlength=n).astype(bool)

    columns = [reqs.column(c).to_pylist() for c in ("request_id", "_chunk", "_rs", "_rn", "expires_ms", "_o", "_v")]
    for rid, chunk, since, until, expires, origins, visited in zip(*columns):
        mask = in_window(since, until)
        if origins is not None:
            mask = mask & from_origin(tuple(origins))
        if visited is not None:
            mask = mask & visited_some(tuple(visited))
        yield (rid, chunk, since, until, expires), mask


def _answer_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per request of one day (and key chunk): the matching key texts in its window, newest first."""
    keys, reqs = _halves(batches)
    yield from _lists(keys.column("key_data"), _matches(keys, reqs), _ANSWER_SCHEMA)


def serve_requests(keys: DataFrame, visited: DataFrame, requests: DataFrame, s: Settings = DEFAULT,
                   max_keys_per_task: int = 2_000_000, max_requests_per_task: int = 500) -> DataFrame:
    """Answer a table of incremental download requests.

    ``keys`` is the store (exposed_id, key_data, country_origin, expiry_ms,
    received_at_ms); ``visited`` the bridge (exposed_id, country).

    A request's window ends at its current bucket and reaches back at most the retention.  All windows that
    end on one day lie in one block of retention plus a day, so each key is sent to the blocks of
    at most that many days, however many different windows are asked for.  One Arrow task cuts out each window, filters it
    by country and hands on the answers as they are built; per-request key rows are never shuffled.

    The requests of a busy day are dealt to a few tasks, more than ``max_requests_per_task`` each if need be, so the keys
    that are shuffled don't grow with the requests.  When the store is larger than ``max_keys_per_task``, each block's
    keys are split into exposed-id ranges, and the ranges' lists are concatenated newest first.
    """
    ship_package(keys.sparkSession)
    resolved = resolve_cursor_requests(requests, s)
    # A window holds releases after its start up to its end, so a day here starts just after midnight.
    day = lambda ms: F.floor((ms - F.lit(1)) / F.lit(DAY_MS)).cast("long")
    valid = resolved.filter(F.col("status") == 200).withColumn("_day", day(F.col("next_cursor_ms")))
    days = valid.groupBy("_day").agg(_tasks(max_requests_per_task), F.min("since_ms").alias("_from"), F.max("next_cursor_ms").alias("_to"))
    lo, hi, n = keys.agg(F.min("exposed_id"), F.max("exposed_id"), F.count(F.lit(1))).first()
    n_chunks = max(1, -(-int(n or 0) // max_keys_per_task))
    width = max(1, -(-((hi or 0) - (lo or 0) + 1) // n_chunks))
    chunk = F.floor((F.col("exposed_id") - F.lit(lo or 0)) / F.lit(width)).cast("int")
    last = day(F.col("release_ms") + F.lit(s.retention_ms + s.bucket_ms))
    store = _with_countries(keys, visited, s).select("exposed_id", "key_data", "release_ms", "o", "v", chunk.alias("_chunk"))
    blocks = store.withColumn("_day", F.explode(F.sequence(day(F.col("release_ms")), last))).join(days, "_day").filter(
        (F.col("release_ms") > F.col("_from")) & (F.col("release_ms") <= F.col("_to"))).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_ns") - 1))).drop("_ns", "_from", "_to")
    reqs = valid.join(days, "_day").select(
        "request_id", F.col("since_ms").alias("_rs"), F.col("next_cursor_ms").alias("_rn"), "expires_ms", "_day",
        F.pmod(F.xxhash64("request_id"), F.col("_ns")).cast("int").alias("_salt"),
        _wanted("origin_countries").alias("_o"), _wanted("visited_countries").alias("_v"),
        F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("_chunk"),
    )
    answers = blocks.unionByName(reqs, allowMissingColumns=True).groupBy("_day", "_chunk", "_salt").applyInArrow(
        _answer_windows, from_arrow_schema(_ANSWER_SCHEMA))
    if n_chunks > 1:
        answers = answers.groupBy("request_id", "since_ms", "next_cursor_ms", "expires_ms").agg(
            F.sort_array(F.collect_list(F.struct("_chunk", "_keys")), asc=False).alias("_parts")
        ).withColumn("_keys", F.flatten(F.transform("_parts", lambda p: p["_keys"])))
    served = answers.select(
        "request_id",
        F.when(F.size("_keys") == 0, F.lit(204)).otherwise(F.lit(200)).alias("status"),
        "since_ms", "next_cursor_ms", "expires_ms",
        F.size("_keys").alias("n_keys"),
        F.col("_keys").alias("keys"),
    )
    rejected = resolved.filter(F.col("status") != 200).select(
        "request_id", "status", "since_ms", "next_cursor_ms", "expires_ms",
        F.lit(0).alias("n_keys"), F.lit(None).cast("array<string>").alias("keys"))
    return served.unionByName(rejected)


def _tasks(max_requests_per_task: int) -> Column:
    """``_ns``: the number of tasks that share the requests of a day."""
    return F.least(F.ceil(F.count(F.lit(1)) / F.lit(max_requests_per_task)), F.lit(_TASKS_PER_DAY)).cast("int").alias("_ns")


_DAY_ANSWER_SCHEMA = pa.schema([("request_id", pa.int64()), ("published_until_ms", pa.int64()), ("_keys", pa.list_(pa.string()))])


def _answer_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per request for one key day: the key texts of its arrival window whose use ended in time, newest first."""
    keys, reqs = _halves(batches)
    received, free = (keys.column(c).to_numpy() for c in ("received_at_ms", "_free"))

    @lru_cache(8)
    def in_window(after, until):
        return (received < until) & (free < until) & (True if after is None else received >= after)

    reqs = reqs.sort_by([("_ru", "ascending"), ("_ra", "ascending")])
    asked = zip(*(reqs.column(c).to_pylist() for c in ("request_id", "_ra", "_ru")))
    yield from _lists(keys.column("key_data"), (((rid, until), in_window(after, until)) for rid, after, until in asked), _DAY_ANSWER_SCHEMA)


def serve_day_requests(
    keys: DataFrame, requests: DataFrame, decoys: DataFrame | None = None, s: Settings = DEFAULT,
    max_requests_per_task: int = 2_000,
) -> DataFrame:
    """Answer a table of download-by-day requests.

    Each key is sent to the requests for its key day, however many different arrival windows they ask for; one Arrow
    task cuts out the windows and hands on each request's list, newest first, as it is built.  ``decoys`` (from
    ``generate_decoys`` over the requests' days) are appended after the real
    keys when given.  The requests for a busy day are dealt to a few tasks, as in ``serve_requests``.
    """
    ship_package(keys.sparkSession)
    resolved = resolve_day_requests(requests, s).withColumn(
        "key_day", F.floor(F.col("key_date_ms") / F.lit(DAY_MS)).cast("long"))
    valid = resolved.filter(F.col("status") == 200)
    days = valid.groupBy("key_day").agg(_tasks(max_requests_per_task))
    use_end = (F.col("rolling_start_number").cast("long") + F.col("rolling_period").cast("long")) * F.lit(INTERVAL_MS)
    store = keys.select("exposed_id", "key_data", "received_at_ms", (use_end + F.lit(s.skew_ms)).alias("_free"),
                        key_day("rolling_start_number").cast("long").alias("key_day"))
    blocks = store.join(days, "key_day").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_ns") - 1))).drop("_ns")
    reqs = valid.join(days, "key_day").select(
        "request_id", "key_day", F.col("published_after_ms").alias("_ra"), F.col("published_until_ms").alias("_ru"),
        F.pmod(F.xxhash64("request_id"), F.col("_ns")).cast("int").alias("_salt"))
    answers = blocks.unionByName(reqs, allowMissingColumns=True).groupBy("key_day", "_salt").applyInArrow(
        _answer_day, from_arrow_schema(_DAY_ANSWER_SCHEMA))
    if decoys is not None:
        out = valid.join(answers.drop("published_until_ms"), "request_id", "left")
        padded = pad_requests_with_decoys(valid, decoys, s)
        out = out.join(padded, "request_id", "left")
        keys_col = F.concat(F.coalesce("_keys", F.array().cast("array<string>")),
                            F.coalesce("_decoys", F.array().cast("array<string>")))
        served = out.select("request_id", "published_until_ms", "expires_ms", keys_col.alias("keys"))
    else:
        served = answers.select("request_id", "published_until_ms",
                                (F.col("published_until_ms") + F.lit(s.bucket_ms)).alias("expires_ms"),
                                F.col("_keys").alias("keys"))
    served = served.select(
        "request_id",
        F.when(F.size("keys") == 0, F.lit(204)).otherwise(F.lit(200)).alias("status"),
        "published_until_ms", "expires_ms", F.size("keys").alias("n_keys"), "keys")
    rejected = resolved.filter(F.col("status") != 200).select(
        "request_id", "status", "published_until_ms", "expires_ms",
        F.lit(0).alias("n_keys"), F.lit(None).cast("array<string>").alias("keys"))
    return served.unionByName(rejected)


def generate_decoys(days: DataFrame, n: int, secret: str, s: Settings = DEFAULT) -> DataFrame:
    """Decoy keys for each ``today_ms`` (a UTC midnight) in ``days``.

    ``n`` keys for every day in ``[today - retention, today)``: midnight start,
    full period, risk 0, home origin, not shared, arriving at ``today + B - 1``.
    Key bytes are the first 16 bytes of a SHA-256 over the secret, today, the
    key day and the index, so task retries reproduce the same decoys.
    """
    n_days = s.retention_ms // DAY_MS
    per_today = F.sequence(F.lit(0), F.lit(n_days * n - 1))
    exploded = days.select("today_ms").distinct().select("today_ms", F.explode(per_today).alias("_i"))
    day = (F.col("today_ms") / F.lit(DAY_MS)).cast("long") - F.lit(n_days) + (F.col("_i") / F.lit(n)).cast("long")
    idx = F.pmod(F.col("_i"), F.lit(n))
    seed = F.concat_ws("|", F.lit(secret), F.col("today_ms").cast("string"), day.cast("string"), idx.cast("string"))
    return exploded.select(
        "today_ms",
        idx.cast("int").alias("idx"),
        F.base64(F.substring(F.unhex(F.sha2(seed, 256)), 1, s.key_bytes)).alias("key_data"),
        (day * F.lit(INTERVALS_PER_DAY)).cast("int").alias("rolling_start_number"),
        F.lit(INTERVALS_PER_DAY).alias("rolling_period"),
        F.lit(0).alias("transmission_risk_level"),
        F.lit(s.origin).alias("country_origin"),
        F.lit(s.report_type).alias("report_type"),
        F.lit(s.decoy_days_since_onset).cast("long").alias("days_since_onset"),
        F.lit(False).alias("efgs_sharing"),
        (F.col("today_ms") + F.lit(s.bucket_ms - 1)).alias("received_at_ms"),
    )


def differ_from(decoys: DataFrame, stored: DataFrame, secret: str) -> DataFrame:
    """Give a decoy another text where a stored key has the same one."""
    taken = stored.select("key_data").join(decoys, "key_data", "left_semi").distinct().withColumn("_taken", F.lit(True))
    other = F.base64(F.substring(F.unhex(F.sha2(F.concat_ws("|", F.lit(secret), F.col("key_data")), 256)), 1, 16))
    return decoys.join(taken, "key_data", "left").withColumn(
        "key_data", F.when(F.col("_taken"), other).otherwise(F.col("key_data"))).drop("_taken")


def missed_by_daily_polls(keys: DataFrame, now: int, s: Settings = DEFAULT) -> DataFrame:
    """Keys that a client polling every bucket for new arrivals by day never gets.

    Each arrival falls to one poll, ``polled_ms``.  A key whose use ended too late for that poll's embargo is asked for
    never again; ``free_ms`` is the first poll time at which a full download would return it.
    """
    use_end = (F.col("rolling_start_number").cast("long") + F.col("rolling_period").cast("long")) * F.lit(INTERVAL_MS)
    polled = keys.withColumn("polled_ms", next_bucket("received_at_ms", s.bucket_ms))
    return polled.filter((F.col("polled_ms") <= F.lit(now)) & (use_end >= F.col("polled_ms") - F.lit(s.skew_ms))).select(
        "exposed_id", "key_data", key_day("rolling_start_number").cast("int").alias("key_day"), "polled_ms",
        next_bucket(use_end + F.lit(s.skew_ms), s.bucket_ms).alias("free_ms"))


def pad_requests_with_decoys(valid: DataFrame, decoys: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per valid by-day request, the decoys that its day query returns, as ``_decoys``.

    Decoys are padded only for key dates before the request's own day; they
    pass the by-day rules with ``until`` = the end of today.
    """
    req = valid.select(
        "request_id",
        "now_ms",
        "published_after_ms",
        "key_day",
        floor_to("now_ms", DAY_MS).alias("today_ms"),
    ).filter(F.col("key_day") < (F.col("today_ms") / F.lit(DAY_MS)).cast("long"))
    dk = decoys.withColumn("key_day", key_day("rolling_start_number"))
    embargo = floor_to("now_ms", s.bucket_ms) - F.lit(s.skew_ms)
    use_end = (F.col("rolling_start_number").cast("long") + F.col("rolling_period").cast("long")) * F.lit(INTERVAL_MS)
    hits = req.join(dk, ["today_ms", "key_day"]).filter(
        (F.col("received_at_ms") < F.col("today_ms") + F.lit(DAY_MS))
        & (F.col("published_after_ms").isNull() | (F.col("received_at_ms") >= F.col("published_after_ms")))
        & (use_end < embargo)
    )
    return hits.groupBy("request_id").agg(F.collect_list("key_data").alias("_decoys"))


def pad_with_decoys(
    keys: DataFrame, decoys: DataFrame, key_date: int, after: int | None, now: int, s: Settings = DEFAULT
) -> DataFrame:
    """Real keys of the by-day query plus every decoy that the same query returns.

    No decoys for today or later key dates; real keys and decoys never share
    key text (a decoy colliding with a real key is left out).
    """
    cols = ["key_data", "rolling_start_number", "rolling_period", "transmission_risk_level"]
    real = keys_for_day(keys, key_date, after, None, now, s).select(*cols).withColumn("is_decoy", F.lit(False))
    today = now - now % DAY_MS
    if key_date >= today:
        return real
    fake = keys_for_day(decoys.filter(F.col("today_ms") == today), key_date, after, today + DAY_MS, now, s).select(*cols)
    fake = fake.join(real.select("key_data"), "key_data", "left_anti").withColumn("is_decoy", F.lit(True))
    return real.unionByName(fake)


def list_day_buckets(requests: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """For each requested day inside the retention window, the bucket paths that exist so far."""
    day_ms = floor_to("key_date_ms", DAY_MS)
    now = F.col("now_ms")
    inside = (now - F.lit(s.retention_ms) < F.col("day_ms")) & (F.col("day_ms") < now)
    stop = F.least(now, F.col("day_ms") + F.lit(DAY_MS)) - F.lit(1)
    urls = F.transform(
        F.sequence(F.col("day_ms"), stop, F.lit(s.bucket_ms)),
        lambda t: F.concat(F.lit("/v1/gaen/exposed/"), t.cast("string")),
    )
    return requests.withColumn("day_ms", day_ms).select(
        "request_id",
        "day_ms",
        F.when(inside, F.lit(200)).otherwise(F.lit(404)).alias("status"),
        F.when(inside, urls).alias("urls"),
    )
