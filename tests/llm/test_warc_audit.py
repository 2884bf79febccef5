"""The WARC audit finds damage, by descending only where hashes differ."""

from __future__ import annotations

from tekflow.llm.warc_audit import damaged_records


def test_finds_changed_missing_and_cut_records(spark, tmp_path):
    # Records and damage made up for the test.
    index = [(f"f{k}.warc", 100 * n, 100) for k in range(4) for n in range(50)]
    data = {f"f{k}.warc": b"".join(bytes([65 + (n + k) % 50]) * 100 for n in range(50)) for k in range(4)}
    for side in ("a", "b"):
        (tmp_path / side).mkdir()
        for name, content in data.items():
            (tmp_path / side / name).write_bytes(content)
    assert damaged_records(spark.createDataFrame(index, "file string, start long, length long"),
                           str(tmp_path / "a"), str(tmp_path / "b")).count() == 0
    changed = bytearray(data["f1.warc"])
    changed[1234] ^= 1
    (tmp_path / "b" / "f1.warc").write_bytes(changed)
    (tmp_path / "b" / "f2.warc").write_bytes(data["f2.warc"][:4850])
    (tmp_path / "b" / "f4.warc").write_bytes(b"not in the index")
    rows = spark.createDataFrame(index + index[:3] + [(None, 0, 1), ("f9.warc", 0, 5)], "file string, start long, length long")
    found = damaged_records(rows, str(tmp_path / "a"), str(tmp_path / "b"), range_bytes=300, fan_out=3).collect()
    assert sorted(map(tuple, found)) == [("f1.warc", 1200, 100, "changed"), ("f2.warc", 4800, 100, "missing"), ("f2.warc", 4900, 100, "missing")]


def test_finds_damage_outside_the_records(spark, tmp_path):
    # Files and damage made up for the test.
    index = spark.createDataFrame([(f"f{k}.warc", start, 100) for k in range(5) for start in (50, 150, 300)], "file string, start long, length long")
    data = bytes(range(200)) * 2 + b"tail"
    copies = [data, b"!" + data[1:], data[:260] + b"!" + data[261:], data + b"more", data[:400]]
    for side in ("a", "b"):
        (tmp_path / side).mkdir()
        for k, copy in enumerate(copies):
            (tmp_path / side / f"f{k}.warc").write_bytes(data if side == "a" else copy)
    found = damaged_records(index, str(tmp_path / "a"), str(tmp_path / "b"), range_bytes=100, fan_out=2).collect()
    assert sorted(map(tuple, found)) == [("f1.warc", 0, 50, "changed"), ("f2.warc", 250, 50, "changed"),
                                         ("f3.warc", 400, None, "changed"), ("f4.warc", 400, None, "missing")]
