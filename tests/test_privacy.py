"""What onlookers can learn from upload sizes and published keys, against plain counting."""

from __future__ import annotations

import random
from collections import defaultdict

from builders import D, HOUR, token, upload_row, uploads_df
from tekflow.operators import privacy
from tekflow.plans import uploads


def plain_gap(fake: list[int], real: list[int]) -> float:
    share = lambda sizes, s: sum(x <= s for x in sizes) / len(sizes)
    return max(abs(share(fake, s) - share(real, s)) for s in fake + real)


def test_fake_uploads_told_by_size(spark, tmp_path):
    # Made-up uploads: bodies are padding of random length, with characters of one, two and three bytes.
    rnd = random.Random(5)
    rows, sizes = [], defaultdict(lambda: ([], []))
    for i in range(120):
        kind, fake = rnd.choice(["v1", "v2", "device"]), rnd.choice(["0", "1", None, 1])
        row = upload_row(i, D, kind, token(D, fake=fake), rnd.choice("xü€ ") * rnd.randrange(12), agent="é" * (i % 3))
        rows += [row] * rnd.choice([1, 1, 3])
        sizes[kind][str(fake) != "1"].append(sum(len(row[c].encode()) for c in (3, 5, 6)))
    rows.append(upload_row(900, D, "next_day", token(D, fake="1"), "only fake ones"))
    rows.append(upload_row(901, D, "v1", token(D, signature=""), "unsigned" * 100))
    rows.append(upload_row(902, D, "v1", None, "no token" * 100))
    uploads_df(spark, rows).write.parquet(f"{tmp_path}/upload_requests.parquet")
    got = {r.kind: r for r in uploads.fake_upload_gap(spark, str(tmp_path)).collect()}
    assert set(got) == {"v1", "v2", "device"}
    for kind, (fake, real) in sizes.items():
        r = got[kind]
        assert (r.n_fake, r.n_real) == (len(fake), len(real))
        assert abs(r.mean_fake - sum(fake) / len(fake)) < 1e-9 and abs(r.mean_real - sum(real) / len(real)) < 1e-9
        assert abs(r.gap - plain_gap(fake, real)) < 1e-12


def test_gap_is_0_for_equal_and_1_for_separate_sizes(spark):
    rows = [("same", True, 5), ("same", True, 9), ("same", False, 9), ("same", False, 5),
            ("apart", True, 1), ("apart", True, 2), ("apart", False, 3)]
    got = privacy.size_gap(spark.createDataFrame(rows, "kind string, fake boolean, size long")).collect()
    assert {r.kind: r.gap for r in got} == {"same": 0.0, "apart": 1.0}


def test_linkable_uploads_match_plain_grouping(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(600):
        rows.append((rnd.choice([None, *range(40)]), rnd.choice([HOUR, 2 * HOUR]), rnd.choice([None, 0, 1]),
                     rnd.choice([None, "ES", "ES ", "es", ""]), rnd.choice([[], ["IT", "PT"], ["PT ", "IT", "IT"], ["it"]]),
                     144 * rnd.randrange(4) + rnd.randrange(144), rnd.choice([None, 0, -1, 2])))
    rows.append((50, HOUR, 1, "FR", [], 0, 0))
    rows += [(51, HOUR, 1, "DE", [], 0, 0)] * 3
    groups, n_keys = defaultdict(list), defaultdict(int)
    for upload, release, report, origin, visited, start, onset in rows:
        look = (release, report or 0, origin if origin is None else origin.rstrip(" "),
                frozenset(v.rstrip(" ") for v in visited), start // 144 + (onset or 0))
        groups[look].append(upload)
        if upload is not None:
            n_keys[upload] += 1
    tied = defaultdict(list)
    for owners in groups.values():
        if len(owners) > 1 and set(owners) != {None} and len(set(owners)) == 1:
            tied[owners[0]].append(len(owners))
    want = {(u, n, sum(tied[u]), max(tied[u], default=0)) for u, n in n_keys.items()}
    keys = spark.createDataFrame(rows, "upload_id long, release_ms long, report_type int, country_origin string, "
                                       "visited_countries array<string>, rolling_start_number int, days_since_onset int")
    assert {tuple(r) for r in privacy.linkable_uploads(keys).collect()} == want
    assert (51, 3, 3, 3) in want and (50, 1, 0, 0) in want
    assert privacy.linkable_uploads(keys.limit(0)).collect() == []
