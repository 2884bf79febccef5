"""Repeated ids, clashing columns, very long texts and whole steps, on documents made up for the tests."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from tekflow.llm import queries
from tekflow.llm.mixing import mix_sources, mixed_texts
from tekflow.llm.packing import pack_documents
from tekflow.llm.passage_dedup import cut_repeats
from tekflow.llm.secret_scan import find_secrets, hide_secrets
from tekflow.llm.simhash import keep_one_of_each, near_duplicates
from tekflow.llm.url_filter import judge_urls

CLASHING = ["size", "source_size", "target", "taken", "_shard", "_text", "n_words", "kept", "base_failed", "fp", "component_id", "ids", "secrets"]


def prose(seed, n):
    made = random.Random(seed)
    return " ".join(f"word{made.randrange(10**6)}" for _ in range(n))


def test_rows_that_share_an_id_keep_their_own_text(spark):
    shared = prose(1, 40)
    rows = [(1, shared), (2, "intro " + shared), (2, "intro only here " + prose(2, 40)), (None, prose(3, 35)), (None, prose(3, 35) + " end"),
            (2, "intro " + shared), (5, None), (6, "")]
    got = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = Counter((r.doc_id, r.text) for r in got)
    assert kept[(1, shared)] == 1 and kept[(2, "intro ")] == 2 and kept[rows[2]] == 1 and kept[rows[6]] == kept[rows[7]] == 1
    # Of the two rows without an id, the passage stays in one.
    assert sorted(len((r.text or "").split()) for r in got if r.doc_id is None) in ([0, 36], [1, 35])
    assert {s.kept_doc_id for r in got if r.doc_id == 2 for s in r.removed or []} == {1}


def test_pipeline_stages_keep_columns_of_any_name(spark, tmp_path):
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(n % 9 or None, prose(n, 30), f"s{n % 2}", 1, *[f"{c}{n}" for c in CLASHING]) for n in range(40)] + [(1, None, None, 0, *CLASHING)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING))
    whole = {r[1]: tuple(r)[4:] for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        got = out.collect()
        assert out.columns == docs.columns and got, name
        assert all(tuple(r)[4:] == whole[r.text] for r in got if r.text in whole), name
        assert not stage(spark, docs.limit(0), str(tmp_path)).collect(), name


def test_rows_that_share_an_id_are_mixed_alike_in_every_run(spark):
    docs = spark.createDataFrame([(n % 2 or None, prose(n, 20), f"s{n % 3}") for n in range(90)], "doc_id long, text string, source string")
    taken = [sorted(r.text for r in mixed_texts(docs.repartition(n), block_words=8, shard_words=100).collect()) for n in (1, 5)]
    assert taken[0] == taken[1]


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 10, 10, 10], [5, 500, 40, 1, 7]])
def test_targets_share_what_capped_sources_leave(spark, sizes):
    docs = spark.createDataFrame([(n, "w " * size, f"s{n}") for n, size in enumerate(sizes)], "doc_id long, text string, source string")
    weights, free, want = [1 + n % 3 for n in range(len(sizes))], set(range(len(sizes))), {}
    while free:
        left = sum(sizes) - sum(want.values())
        share = {n: left * weights[n] / sum(weights[m] for m in free) for n in free}
        over = {n for n in free if share[n] > 3 * sizes[n]}
        want |= {n: 3.0 * sizes[n] for n in over} if over else share
        free = free - over if over else set()
    assert {r.doc_id: r.target for r in mix_sources(docs).collect()} == pytest.approx(want)


def test_steps_hold_equal_tokens(spark):
    docs = spark.createDataFrame([(n, prose(n, random.Random(n).randrange(1, 900))) for n in range(600)], "doc_id long, text string")
    steps = defaultdict(int)
    for r in pack_documents(docs.coalesce(1), queries.tokenizer_file(), 2, tiers=(64, 256, 1024), step_tokens=4096).collect():
        steps[r.window, r.step_id >= 1 << 62, r.step_id] += r.length
    by_length = defaultdict(list)
    for (window, rest, step), tokens in sorted(steps.items()):
        by_length[window, rest].append(tokens)
    assert len(by_length) > 3 and max(map(len, by_length.values())) > 9
    assert all(tokens == 4096 for some in by_length.values() for tokens in some[:-1])


def test_long_runs_of_token_characters_are_read_once(spark):
    text = "eyJ" * 400_000 + " eyJhbGci.eyJqdGki.c2ln eyJa.eyJb"
    start = time.time()
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().secrets
    assert [text[s.start : s.end] for s in found if s.kind == "web_token"] == ["eyJhbGci.eyJqdGki.c2ln"]
    assert time.time() - start < 60


def test_fingerprints_and_groups_match_a_plain_version(spark):
    texts = [prose(n // 3, 60) + (" changed" if n % 3 == 1 else "") for n in range(30)] + ["a b", "A  b", "", None]

    def plain(text):
        words = (text or "").encode().lower().decode().split()
        runs = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[m] for m, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = near_duplicates(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 3, 2).collect()
    assert {r.doc_id: (r.fp % (1 << 64), r.component_id) for r in got} == {n: (p, group[n]) for n, p in enumerate(prints)}


def test_longest_rule_of_a_host_and_its_parents_decides(spark):
    made = random.Random(5)
    hosts, paths = ["a.org", "b.a.org", "org", "c.net", "xa.org"], ["/", "/x", "/x/y", "/x/yz", "/q"]
    rules = [(h, p, made.choice(["allow", "block"])) for h in hosts[:4] for p in made.sample(paths, 3)]
    urls = [f"https://{h.upper() if n % 2 else h}{p}{end}" for n, h in enumerate(hosts) for p in paths for end in ("", "z", "?x", "#/x/y")]
    got = judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string"),
                     spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    for r in got:
        fits = [(len(h) + len(p), h + p, v) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        longest = [(rule, verdict) for size, rule, verdict in fits if size == max(fits)[0]]
        assert (r.rule, r.verdict) in longest if fits else r.rule is None


def test_more_jobs_accept_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    for out in (hide_secrets(none), keep_one_of_each(none, 3, 2), judge_urls(pages, rules), cut_repeats(none)):
        assert not out.collect()
