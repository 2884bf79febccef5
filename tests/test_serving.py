"""Request serving: decoys are appended after the real keys, only for past days."""

from __future__ import annotations

from tekflow.plans import serving


def test_day_requests_with_decoys_extend_real_answers(spark, sf001):
    plain = {r.request_id: r for r in serving.serve_day_requests(spark, sf001).collect()}
    padded = {r.request_id: r for r in serving.serve_day_requests(spark, sf001, decoys=True).collect()}
    assert plain.keys() == padded.keys()
    grew = 0
    for rid, p in plain.items():
        q = padded[rid]
        assert q.published_until_ms == p.published_until_ms and q.expires_ms == p.expires_ms
        if p.keys is None:
            assert q.keys is None and q.status == p.status
            continue
        assert list(q.keys[: len(p.keys)]) == list(p.keys)
        extra = q.keys[len(p.keys):]
        assert not set(extra) & set(p.keys)
        grew += bool(extra)
    assert grew > 0


def test_salted_windows_give_the_same_answers(spark, sf001):
    from tekflow.operators import retrieval as R
    from tekflow.sources.tables import distinct_rows, load

    keys, visits = load(spark, sf001, "exposed_keys"), load(spark, sf001, "key_visits")
    req = distinct_rows(load(spark, sf001, "cursor_requests"), "request_id")
    base = {r.request_id: (r.status, r.n_keys, tuple(r.keys or ())) for r in R.serve_requests(keys, visits, req).collect()}
    tight = R.serve_requests(keys, visits, req, max_keys_per_task=5_000, max_requests_per_task=1)
    assert {r.request_id: (r.status, r.n_keys, tuple(r.keys or ())) for r in tight.collect()} == base
    days = load(spark, sf001, "day_requests")
    d1 = {r.request_id: tuple(r.keys or ()) for r in R.serve_day_requests(keys, days).collect()}
    d2 = {r.request_id: tuple(r.keys or ()) for r in R.serve_day_requests(keys, days, max_requests_per_task=1).collect()}
    assert d1 == d2


def test_answers_are_counted_without_sending_keys_to_requests(spark, sf0001, capsys):
    from tekflow.operators import retrieval as R
    from tekflow.sources.tables import distinct_rows, load

    keys, visits = load(spark, sf0001, "exposed_keys"), load(spark, sf0001, "key_visits")
    req = distinct_rows(load(spark, sf0001, "cursor_requests"), "request_id")
    counts = R.count_answers(keys, visits, R.resolve_cursor_requests(req).filter("status = 200"))
    served = R.serve_requests(keys, visits, req).filter("status < 300")
    assert {r.request_id: r.n_keys for r in counts.collect()} == {r.request_id: r.n_keys for r in served.collect()}
    counts.explain()
    assert "CoGroup" not in capsys.readouterr().out


def test_copies_of_keys_do_not_grow_with_the_requests_of_a_day(spark):
    from tekflow.operators import retrieval as R

    assert [spark.range(n).agg(R._tasks(10)).first()[0] for n in (5, 20, 1_000, 100_000)] == [1, 2, 4, 4]


def test_one_copy_of_a_days_keys_answers_all_its_windows():
    import pyarrow as pa

    from tekflow.operators import retrieval as R

    rows = [{"exposed_id": n, "key_data": f"k{n}", "received_at_ms": n, "_free": 0} for n in range(5)]
    rows += [{"request_id": n, "_ra": n or None, "_ru": 4} for n in range(4)]
    names = ["exposed_id", "key_data", "received_at_ms", "_free", "request_id", "_ra", "_ru"]
    batch = pa.RecordBatch.from_pylist([{c: row.get(c) for c in names} for row in rows])
    answers = {r["request_id"]: r["_keys"] for b in R._answer_day(iter([batch])) for r in b.to_pylist()}
    assert answers == {0: ["k3", "k2", "k1", "k0"], 1: ["k3", "k2", "k1"], 2: ["k3", "k2"], 3: ["k3"]}
