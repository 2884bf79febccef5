"""Each job with reference SQL gives exactly the SQL's rows (DuckDB over the same tables)."""

from __future__ import annotations

import math

import duckdb
import pytest

from tekflow.plans import oracles, publishing, reports, serving, store_queries
from tekflow.streaming import queries as streaming

JOBS = {
    "new_client_keys": serving.new_client_keys,
    "keys_since": serving.keys_since,
    "keys_since_with_skew": serving.keys_since_with_skew,
    "keys_by_origin": serving.keys_by_origin,
    "keys_by_visited": serving.keys_by_visited,
    "keys_for_day": serving.keys_for_day,
    "device_keys_for_batch": serving.device_keys_for_batch,
    "read_keys": serving.read_keys_job,
    "resolve_cursor_requests": serving.resolve_cursor_requests,
    "resolve_day_requests": serving.resolve_day_requests,
    "list_day_buckets": serving.list_day_buckets,
    "newest_first": serving.newest_first,
    "group_by_device": serving.group_by_device,
    "group_by_key_date": serving.group_by_key_date,
    "follow_cursor_chain": serving.follow_cursor_chain,
    "serve_requests": serving.serve_requests,
    "serve_day_requests": serving.serve_day_requests,
    "cached_downloads": serving.cached_downloads,
    "purge_keys": store_queries.purge_keys,
    "purge_tokens": store_queries.purge_tokens,
    "cascade_visited": store_queries.cascade_visited,
    "purge_retention": store_queries.purge_retention,
    "backfill_store": store_queries.backfill_store,
    "shuffle_keys": lambda spark, folder: publishing.shuffle_keys(spark, folder, salt="tekflow-shuffle"),
    "stream_publish": streaming.stream_publish,
    "release_lag": reports.release_lag,
    "federation_export": reports.federation_export,
}

SQL = dict(oracles.ORACLES, release_lag=reports.RELEASE_LAG_SQL, federation_export=reports.FEDERATION_EXPORT_SQL)

TABLES = ["exposed_keys", "key_visits", "token_ledger", "device_keys", "day_requests", "cursor_requests",
          "upload_requests", "accepted_tans"]


def _norm(v, sort_arrays: bool):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        items = [_norm(x, sort_arrays) for x in list(v)]
        if sort_arrays:
            items = sorted(items, key=lambda x: (x is None, str(x)))
        return tuple(items)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, columns, ordered: set[str]):
    out = []
    for r in records:
        out.append(tuple(_norm(r[i], c not in ordered) for i, c in enumerate(columns)))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, sf001, duck, name):
    df = JOBS[name](spark, sf001)
    columns = df.columns
    ordered = oracles.ORDERED_ARRAYS.get(name, set())
    got = rows_of([tuple(r) for r in df.collect()], columns, ordered)
    res = duck.execute(SQL[name])
    want_cols = [d[0] for d in res.description]
    assert want_cols == columns
    want = rows_of(res.fetchall(), columns, ordered)
    assert len(got) == len(want)
    assert got == want
