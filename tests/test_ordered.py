"""Block-wise ordered scans against brute force, with tiny blocks so every block boundary is crossed."""

import random

from pyspark.sql import functions as F

from ridegrid.operators.ordered import missing_ranges, row_numbers, running_max_before


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for part in range(3):
        offsets = sorted(rng.sample(range(0, 200), 60))
        rows += [(part, o, rng.randint(0, 1000)) for o in offsets]
    df = spark.createDataFrame(rows, "p int, o bigint, v bigint")
    got = {(r.p, r.o): r.m for r in running_max_before(df, ["p"], "o", "v", out="m", block_bits=2).collect()}
    for part in range(3):
        best = None
        for _, o, v in sorted(r for r in rows if r[0] == part):
            assert got[(part, o)] == best
            best = v if best is None else max(best, v)


def test_missing_ranges_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for part in range(3):
        rows += [(part, o) for o in sorted(rng.sample(range(5, 120), 70))]
    df = spark.createDataFrame(rows, "p int, o bigint")
    got = sorted((r.p, r.gap_start, r.gap_end) for r in missing_ranges(df, ["p"], "o", block_bits=2).collect())
    want = []
    for part in range(3):
        present = sorted(o for p, o in rows if p == part)
        for a, b in zip(present, present[1:]):
            if b - a > 1:
                want.append((part, a + 1, b - 1))
    assert got == sorted(want)


def test_row_numbers_are_dense_in_order(spark):
    rows = [(f"f{f}", n) for f in range(4) for n in range(2, 40, 3)]
    df = spark.createDataFrame(rows, "file string, line bigint")
    block = F.struct(F.col("file"), F.shiftright(F.col("line"), 2))
    got = {(r.file, r.line): r.n for r in row_numbers(df, ["file", "line"], block).collect()}
    assert [got[k] for k in sorted(rows)] == list(range(len(rows)))


def test_row_numbers_over_many_small_files(spark, monkeypatch):
    monkeypatch.setattr("ridegrid.operators.ordered.RANGES", 7)
    rows = [(f"f{f:03}", n) for f in range(300) for n in range(f % 4)]
    df = spark.createDataFrame(rows, "file string, line bigint")
    numbered = row_numbers(df, ["file", "line"], F.struct("file", F.shiftright("line", 1)))
    assert [r.n for r in sorted(numbered.collect())] == list(range(len(rows)))


def test_scans_tolerate_repeated_positions(spark):
    rows = [(0, 1, 5), (0, 2, 9), (0, 2, 9), (0, 4, 1), (0, 7, 3), (0, 7, 3)]
    df = spark.createDataFrame(rows, "p int, o bigint, v bigint")
    got = {(r.o, r.m) for r in running_max_before(df, ["p"], "o", "v", out="m", block_bits=1).collect()}
    assert got == {(1, None), (2, 5), (4, 9), (7, 9)}
    gaps = sorted((r.gap_start, r.gap_end) for r in missing_ranges(df.select("p", "o"), ["p"], "o", block_bits=1)
                  .collect())
    assert gaps == [(3, 3), (5, 6)]
